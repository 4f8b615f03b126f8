"""Fingerprints, quality measures, personal data, tiles and packing against plain Python."""

import random
import re

import numpy as np
import pytest
import xxhash

from farewell.llm import decontamination, packing, privacy, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def made_up_texts(seed, n=150):
    """Random texts with repeats, odd white space, symbols and characters outside the BMP."""
    rng = random.Random(seed)
    words = ["a", "The", "é", "ß#", "<b>", "x|y", "🙂", " ", "\x1c", "und", "of", "$5", "long-word."]
    texts = [None, "", " \t", "\n\n", "one"]
    for _ in range(n):
        own = rng.choices(words, k=rng.randint(1, 60))
        own += own[:rng.randint(0, 20)]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\n\n", "\t", "\x0b"]) for w in own))
    return texts


def test_fingerprints_bit_by_bit():
    for text in made_up_texts(1):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text) == want


def test_quality_measures_like_plain_counts(spark):
    texts = made_up_texts(2)
    found = {r.doc_id: r for r in quality_rules.quality_measures(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        got = found[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)), repr(text)
        assert got.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got.kept and got.base_failed)


@pytest.mark.parametrize("n", [3, 255, 256, 257, 1500])
def test_many_matches_in_one_text(spark, n):
    # Made-up addresses; an IP address inside an e-mail address overlaps it.
    rng = random.Random(n)
    text = "🙂 " + " ".join(rng.choice([f"é{i}", f"u{i}@example.org", f"10.0.{i % 300}.1", f"1.2.3.{i % 9}@b.org"])
                           for i in range(n)) + " 🙂"
    emails = [(m.start(), m.end()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
           if all(int(x) < 256 for x in m[0].split("."))]
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    found = privacy.personal_spans(docs).first()
    assert [(s.start, s.end) for s in found.email] == emails and [(s.start, s.end) for s in found.ip] == ips
    out, at = "", 0
    for start, end, kind in sorted([(*s, "email") for s in emails] + [(*s, "ip") for s in ips],
                                   key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += f"{text[at:start]}[{kind}]"
        at = max(at, end)
    assert privacy.sanitise_rows(docs).first().text == out + text[at:]


def test_tiles_like_exhaustive_search():
    rng = random.Random(3)
    for _ in range(200):
        doc, item = (rng.choices("abc", k=rng.randint(4, 30)) for _ in range(2))
        used_doc, used_item, want = set(), set(), 0
        while True:
            best = max(((n, -i, -j) for i in range(len(doc)) for j in range(len(item))
                        for n in range(3, min(len(doc) - i, len(item) - j) + 1)
                        if doc[i:i + n] == item[j:j + n] and not used_doc & set(range(i, i + n))
                        and not used_item & set(range(j, j + n))), default=None)
            if best is None:
                break
            n, i, j = best[0], -best[1], -best[2]
            used_doc |= set(range(i, i + n))
            used_item |= set(range(j, j + n))
            want += n
        seeds = [(i, j) for i in range(len(doc) - 2) for j in range(len(item) - 2) if doc[i:i + 3] == item[j:j + 3]]
        found = decontamination.tiles(np.array(doc), np.array(item), seeds, 3)
        assert sum(n for *_, n in found) == want


@pytest.mark.parametrize("seed", range(30))
def test_bins_like_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    lengths = sorted((rng.choice([rng.randint(1, 64), 5, 16, 33]) for _ in range(rng.randint(0, 300))), reverse=True)
    want: list[int] = []
    for length in lengths:
        fullest = max((b for b in range(len(want)) if want[b] + length <= 64), key=want.__getitem__, default=None)
        if fullest is None:
            want.append(length)
        else:
            want[fullest] += length
    plan = packing.plan_bins({n: lengths.count(n) for n in lengths}, (64,))
    used: dict[int, int] = {}
    for piece, length in enumerate(lengths):
        run = packing.Run(*plan.runs[np.searchsorted(plan.runs[:, 0], piece, side="right") - 1].tolist())
        bin_id = run.first_bin + (piece - run.first_piece) // run.per_bin
        used[bin_id] = used.get(bin_id, 0) + length
    assert sorted(used.values()) == sorted(want)

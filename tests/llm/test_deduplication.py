"""Passage, string and near-duplicate removal against brute force on random texts."""

import random

import numpy as np
import pytest

from farewell.llm import repeats, simhash, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, start string"


def texts(pieces, joint, n=120, most=80, seed=5):
    """Random documents that quote each other, with odd rows among them."""
    rng, made = random.Random(seed), []
    for _ in range(n):
        own = [rng.choice(pieces) for _ in range(rng.randint(0, most))]
        for _ in range(rng.randint(0, 2)):
            if made:
                other = rng.choice(made)
                cut, at = rng.randint(0, len(other)), rng.randint(0, len(own))
                own[at:at] = other[cut:cut + rng.randint(5, 60)]
        made.append(own)
    rows = [(i, joint.join(t), "x") for i, t in enumerate(made)]
    rows += [(n, None, None), (n + 1, "", None), (n + 2, " \t\n", "x"), (n + 3, rows[0][1], "x"),
             (n + 4, joint.join(pieces[:1] * 3000), None)]
    rng.shuffle(rows)
    return rows


def covered(items, width, repeated):
    """Positions under a window of ``width`` items for which ``repeated`` holds."""
    marked = set()
    for i in range(len(items) - width + 1):
        if repeated(items[i:i + width]):
            marked.update(range(i, i + width))
    return marked


@pytest.mark.parametrize("max_group", [repeats.MAX_GROUP, 2])
@pytest.mark.parametrize("pieces", [["a", "b"], [f"w{i}" for i in range(200)]])
def test_passages_like_brute_force(spark, monkeypatch, pieces, max_group):
    monkeypatch.setattr(repeats, "MAX_GROUP", max_group)
    rows, width, first = texts(pieces, " "), 12, {}
    words = {i: (t or "").split() for i, t, _ in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA), width)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()}
    for i, own in words.items():
        out = covered(own, width, lambda w: first[tuple(w)] < i)
        kept = [w for k, w in enumerate(own) if k not in out]
        assert found[i] == (len(own), len(out), " ".join(kept))


@pytest.mark.parametrize("max_group", [repeats.MAX_GROUP, 2])
@pytest.mark.parametrize("pieces", [["a", "b"], list("abcdefghijklmné")])
def test_strings_like_brute_force(spark, monkeypatch, pieces, max_group):
    monkeypatch.setattr(repeats, "MAX_GROUP", max_group)
    rows, width, times = texts(pieces, ""), 40, {}
    data = {i: (t or "").encode() for i, t, _ in rows}
    for own in data.values():
        for k in range(len(own) - width + 1):
            times[own[k:k + width]] = times.get(own[k:k + width], 0) + 1
    got = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, SCHEMA), width)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()}
    for i, own in data.items():
        out = covered(own, width, lambda w: times[w] > 1)
        spans = sum(k - 1 not in out for k in out)
        kept = bytes(b for k, b in enumerate(own) if k not in out)
        assert found[i] == (len(own), len(out), spans, kept)


def test_near_duplicates_like_all_pairs(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {s ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3)))
              & (1 << 64) - 1 for s in seeds for _ in range(12)}
    groups = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if groups[a] is not groups[b] and (a ^ b).bit_count() <= 2:
                groups[a] |= groups[b]
                for p in groups[b]:
                    groups[p] = groups[a]
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    joined = {p: {p} for p in prints}
    for a, b in ((r.src % (1 << 64), r.dst % (1 << 64)) for r in links):
        assert (a ^ b).bit_count() <= 2
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert joined == groups


def test_near_duplicates_of_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(400))
    rows = [(5, words, "x"), (3, words.upper(), None), (9, None, "x"), (8, "", "x"), (1, "other", "x")]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 3, 3: 3, 9: 8, 8: 8, 1: 1}
    assert found[9].fingerprint == "0" * 16
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert substring_dedup.without_repeated_passages(empty).count() == 0
    assert suffix_dedup.without_repeated_strings(empty).count() == 0

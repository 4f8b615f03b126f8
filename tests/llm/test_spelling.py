"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from farewell.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """Form, root, count and near words of each word, by comparing all pairs."""
    uses = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered = Counter()
    for word, n in uses.items():
        lowered[word.translate({i: i + 32 for i in range(65, 91)})] += n
    known = {w: n for w, n in lowered.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if is_near(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: b if b and known[b] >= 5 * known[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known}


@pytest.mark.parametrize("task_words", [spelling.TASK_WORDS, 10])
def test_variants_like_all_pairs(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "BOX_WORDS", 3)
    rng = random.Random(4)
    letters = "abcEé×"
    # Made-up words and misspellings of them, some several steps away.
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(60)]
    for _ in range(240):
        word, i = rng.choice(words), rng.randrange(5)
        words.append(word[:i] + rng.choice(["", rng.choice(letters)]) + word[i + rng.randint(0, 1):])
    texts = [" ".join([w] * rng.choice([1, 5, 6, 30, 200])) for w in words]
    texts += [None, "", "short", "aaaaaa" * 300, " ".join(["ab" * 200, "ab" * 200 + "a"] * 9), texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    want = variants(texts)
    assert got == want and any(f and r != f for f, r, *_ in want.values())


def test_tables_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0

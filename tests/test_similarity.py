"""Near-duplicate quotes against all pairs compared exactly."""


import pytest
from pyspark.sql import functions as F

from farewell.functions import normalize_text, words
from farewell.operators.similarity import recall, similar_pairs
from farewell.plans import quotes


def test_recall_of_default_bands():
    assert recall(0.8) > 0.99
    assert recall(0.3) < 0.15


def test_similar_pairs_small_sets(spark):
    rows = [("a", ["x", "y", "z", "w"]), ("b", ["x", "y", "z", "w"]), ("c", ["x", "y", "z", "v"]),
            ("d", ["p", "q", "r"]), ("e", ["x", "y", "z", "w", "u"])]
    df = spark.createDataFrame(rows, "k string, ws array<string>")
    got = {(r.key_a, r.key_b): r.similarity for r in similar_pairs(df, "k", "ws", 0.6).collect()}
    assert got[("a", "b")] == 1.0
    assert got[("a", "e")] == 0.8
    assert ("a", "d") not in got
    assert all(v >= 0.6 for v in got.values())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_near_duplicates_against_all_pairs(spark, request, which):
    base = request.getfixturevalue(which)
    texts = spark.read.parquet(f"{base}/reaction_sheet.parquet").select(
        normalize_text("ack_quote").alias("t")).distinct().select(
        "t", F.array_distinct(words("t")).alias("ws")).collect()
    sets = [(r.t, frozenset(r.ws)) for r in texts if len(r.ws) >= 3]
    truth = {}
    for i, (ta, wa) in enumerate(sets):
        for tb, wb in sets[i + 1:]:
            sim = len(wa & wb) / len(wa | wb)
            if sim >= 0.8:
                truth[tuple(sorted((ta, tb)))] = sim
    got = quotes.near_duplicate_quotes(spark, base).collect()
    pairs = [(r.text_a, r.text_b) for r in got]
    assert len(pairs) == len(set(pairs))
    exact = dict(zip(pairs, (r.similarity for r in got)))
    for (a, b), sim in exact.items():
        assert a < b and sim >= 0.6
    found = sum(1 for p in truth if p in exact)
    assert found >= 0.95 * len(truth)
    for p, sim in truth.items():
        if p in exact:
            assert abs(exact[p] - sim) < 1e-12

"""Operators on small rows built here, including nulls and skewed groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farewell.operators import distinct_first, enrich, has_match, latest_per_key, sequence_within
from farewell.operators.sequence import global_row_number, next_within
from tests.conftest import rows_of


def test_sequence_within_matches_row_number_across_ranges(spark):
    # One hot group spread over many ranges, a small group, and a null group.
    rows = [("hot", i) for i in range(0, 5000, 3)] + [("cold", 7), ("cold", 2)] + \
           [(None, 11), (None, 4)]
    df = spark.createDataFrame(rows, "g string, pos long")
    got = sequence_within(df, ["g"], "pos", "n", span=64)
    want = df.withColumn("n", F.when(F.col("g").isNotNull(), F.row_number().over(
        Window.partitionBy("g").orderBy("pos")).cast("long")))
    assert rows_of(got) == rows_of(want)


def test_distinct_first_keeps_first_position_with_nulls(spark):
    df = spark.createDataFrame([("a", None, 5), ("a", None, 2), ("b", "x", 9), ("a", None, 7)],
                               "k string, v string, pos long")
    got = {(r.k, r.v): r.first for r in distinct_first(df, ["k", "v"], "pos", "first").collect()}
    assert got == {("a", None): 2, ("b", "x"): 9}


def test_enrich_null_matches_null_and_duplicates_multiply(spark):
    events = spark.createDataFrame([(1, "X1"), (2, None), (3, "X9")], "e long, who string")
    dim = spark.createDataFrame([("X1", "a"), ("X1", "b"), (None, "n")], "id string, name string")
    got = sorted((r.e, r.name) for r in enrich(events, dim, "who", "id").collect())
    assert got == [(1, "a"), (1, "b"), (2, "n")]
    with pytest.raises(ValueError):
        enrich(events.withColumn("name", F.lit("z")), dim, "who", "id")


def test_has_match_anti_and_null_safe(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "k long, v string")
    right = spark.createDataFrame([(None,), ("a",)], "v string")
    plain = sorted(r.k for r in has_match(left, right, [("v", "v")], negate=True).collect())
    safe = sorted(r.k for r in has_match(left, right, [("v", "v")], null_safe=True,
                                         negate=True).collect())
    assert plain == [1, 3] and safe == [3]


def test_latest_per_key_ties_and_null_keys(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, t, 10, "old"), (1, 1, t, 12, "tie-larger-row"), (1, 1, t.replace(year=2019), 99, "older"),
            (None, 1, t, 5, "null-key"), (2, 1, t, 3, "only")]
    df = spark.createDataFrame(rows, "s long, v long, at timestamp, row long, x string")
    got = {(r.s, r.v): r.x for r in latest_per_key(df, ["s", "v"], ["at", "row"]).collect()}
    assert got == {(1, 1): "tie-larger-row", (2, 1): "only"}


def test_global_row_number(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("k")).repartition(7)
    got = global_row_number(df, ["k"], "n")
    assert got.where(F.col("n") != F.col("k") + 1).count() == 0
    assert got.count() == 3000


def test_next_within_across_chunks(spark):
    # A hot key with rows over many chunks, ties inside a chunk, and a null key.
    rows = [("hot", t, r) for t in range(0, 300, 7) for r in (1, 2)] + [("cold", 5, 1)] + \
           [(None, 3, 1), (None, 9, 2)]
    df = spark.createDataFrame(rows, "k string, t long, r long")
    got = next_within(df, ["k"], ["t", "r"], "t", "nxt", F.floor(F.col("t") / 50))
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t", "r")))
    assert rows_of(got) == rows_of(want)


def test_sequence_within_many_ranges_on_the_vote_log(spark, small):
    from farewell.plans.lookup import distinct_eliminations
    tuples = distinct_eliminations(spark.read.parquet(f"{small}/vote_history.parquet"))
    got = sequence_within(tuples, ["season"], "first_line", "vote", span=50)
    want = tuples.withColumn("vote", F.row_number().over(
        Window.partitionBy("season").orderBy("first_line")).cast("long"))
    assert rows_of(got) == rows_of(want)
    # The range width really split seasons into many ranges.
    assert tuples.select(F.floor(F.col("first_line") / 50)).distinct().count() > 20

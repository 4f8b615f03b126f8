"""The parting-words cleaner and the other column functions, case by case."""

import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farewell.functions import (
    canonical_key, casefold, integer_text, last_word, normalize_text, rounded_mean,
    strip_whitespace, words,
)

# (input, cleaned) pairs; the awkward outputs are what the cleaner is meant to do.
CLEANER_CASES = [
    (None, ""),
    ("", ""),
    (" ", "."),
    ('""', "."),
    ("so long", "So long."),
    (' " so long " ', "So long."),
    ('" "hi" "', '"hi".'),
    ("WOW! NICE ONE", "Wow! nice one."),
    ("well, I told Pat. ask them?", "Well, i told pat. Ask them?"),
    ("wait... what", "Wait... What."),
    ("one.  two", "One.  two."),
    ("one.\ntwo", "One.\ntwo."),
    (" \thi ", "Hi."),
    ("'til then", "'til then."),
    ("“Hi.”", "“hi.”."),
    ("été. ÇA VA", "Été. Ça va."),
    ("fine,", "Fine,."),
    ("ßa", "Ssa."),
    ("ǆa", "ǅa."),
    ("ﬁn", "Fin."),
    ("-", "-."),
    ("　 ", "."),
]


def test_cleaner_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANER_CASES)], "i int, q string")
    got = {r.i: r.c for r in df.select("i", normalize_text("q").alias("c")).collect()}
    for i, (raw, want) in enumerate(CLEANER_CASES):
        assert got[i] == want, (raw, got[i], want)


def test_cleaner_is_not_idempotent(spark):
    df = spark.createDataFrame([('" "hi" "',)], "q string")
    once = df.select(normalize_text("q").alias("q"))
    twice = once.select(normalize_text("q").alias("q")).first().q
    assert once.first().q == '"hi".' and twice == 'Hi".'


def test_long_inner_whitespace_is_linear(spark):
    text = "a" + " " * 20000 + "b"
    df = spark.createDataFrame([(text,), ("  " + text + "  ",)], "q string")
    start = time.perf_counter()
    got = [r.s for r in df.select(strip_whitespace("q").alias("s")).collect()]
    assert got == [text, text]
    assert time.perf_counter() - start < 20


def test_non_empty_clean_quotes_end_a_sentence(spark, small):
    sheet = spark.read.parquet(f"{small}/reaction_sheet.parquet")
    bad = sheet.select(normalize_text("ack_quote").alias("c")).where(
        (F.col("c") != "") & ~F.col("c").rlike(r"[.!?]\z"))
    assert bad.count() == 0


def test_keys_truncate_and_fail_on_null(spark):
    df = spark.createDataFrame([("1.9",), ("-1.9",), ("47.0",), ("47",), ("x",)], "s string")
    assert [r.k for r in df.select(integer_text("s").alias("k")).collect()] == ["1", "-1", "47", "47", None]
    strict = spark.createDataFrame([("1.0",), (None,)], "s string").select(canonical_key("s"))
    with pytest.raises(PySparkException):
        strict.collect()


def test_rounded_mean_half_up(spark):
    df = spark.createDataFrame([(13, 8), (5, 3), (10, 6), (1, 200), (0, 0)], "t long, n long")
    got = [r.m for r in df.select(rounded_mean("t", "n").alias("m")).collect()]
    assert got == [1.63, 1.67, 1.67, 0.01, None]


def test_last_word(spark):
    df = spark.createDataFrame([("Site, Kessel Islands",), ("Utopia",), ("Port, Land ",), (None,)], "l string")
    assert [r.c for r in df.select(last_word("l").alias("c")).collect()] == ["Islands", "Utopia", "", None]


def test_words_and_casefold(spark):
    df = spark.createDataFrame([("It's ÉTÉ, 2024 -- ''' don't!",)], "t string")
    assert df.select(words("t").alias("w")).first().w == ["it's", "été", "2024", "don't"]
    df2 = spark.createDataFrame([("STRASSE", "straße")], "a string, b string")
    assert df2.select((casefold("a") == casefold("b")).alias("eq")).first().eq

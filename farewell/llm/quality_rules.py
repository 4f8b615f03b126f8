"""Rule-based quality filter: measures of a text and a table of thresholds,
compiled into one projection of built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.runtime import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be at by this from or have an they which "
    "der die das und ist von zu den mit sich des auf für nicht ein eine dem im als auch es an "
    "le la les des et est un une du dans que qui pour au sur par plus ce pas avec il elle en "
    "el los las y que de un una por con para su se no lo del al es"
).split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between ``least`` and ``most`` (null: no bound)."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.04, None),
    Rule("dup_line_share", None, 0.5),
)


def window_hashes(word_hashes: str, width: int = REPEAT_WINDOW) -> Column:
    """One 64-bit hash for each run of ``width`` words, in text order."""
    words = F.col(word_hashes)
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, width)]))


def covered_words(starts: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words the runs of ``width`` words at these sorted positions cover."""
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
                       lambda a, s: F.struct(
                           (a["n"] + F.least(F.lit(width), s - a["last"])).alias("n"),
                           s.alias("last")))["n"]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts behind every rule.

    The steps are separate projections, so that arrays used more than once are
    computed once. Only texts that hold some run of words twice sort their runs."""
    text = F.coalesce("text", F.lit(""))
    stops = sorted(set(STOP_WORDS))
    split = docs.select(
        "doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
        .alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
        .alias("n_symbols"))
    hashed = split.select(
        "doc_id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.rtrim(F.lower(w), F.lit(".,")).isin(stops)))
        .alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = hashed.withColumn("runs", window_hashes("hashes")).drop("hashes")
    ordered = runs.withColumn("ordered", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    pairs = F.col("ordered")
    twice = ordered.withColumn("twice", F.filter(pairs, lambda x, i: (
        (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"]))))
    starts = F.sort_array(F.transform("twice", lambda x: x["i"]))
    return twice.withColumn("n_repeat_words", F.coalesce(covered_words(starts), F.lit(0))
                            .cast("long")).drop("runs", "ordered", "twice")


def passes(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one boolean expression over the measure columns."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            verdict &= F.col(rule.measure) <= rule.most
    return verdict


def quality_measures(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures every text and judges it by ``rules``, one row per input row.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word runs that occur twice or more), the
    ratios that the rules name, ``base_failed`` (under ten words, or over a
    fifth of them repeated) and ``kept``. Nothing is shuffled."""
    counted = measure_texts(docs)
    per_word = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumns({
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "base_failed": failed,
    }).withColumn("kept", ~F.col("base_failed") & passes(rules))


def rule_based_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts for the whole ``documents`` table."""
    return quality_measures(read_table(spark, base_dir, "documents"))

"""Reports over the cleaned parting quotes: words, lengths, search, repeats,
and approximate summaries that keep memory bounded on large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import normalize_text, words
from farewell.operators.similarity import similar_pairs
from farewell.plans.reactions import cleaned_quotes
from farewell.plans.sql import QUOTES_CTE
from farewell.runtime import read_table

# The phrase searched for when none is given.
DEFAULT_TERM = "played"

# Word-pattern used by the DuckDB statements below; the same as functions.text.WORD.
_WORDS_SQL = "list_filter(regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}'']+'), lambda w: regexp_matches(w, '[^'']'))"


def word_uses(quotes: DataFrame, text: str = "ack_quote_clean") -> DataFrame:
    """Per word: ``uses`` (occurrences) and ``quotes`` (rows holding it).

    One explode carries both tallies (1 use per occurrence, 1 quote per
    distinct word of a row), so the rows are scanned once and one
    pre-aggregated shuffle by word follows; common words are combined map-side.
    """
    ws = quotes.select(words(text).alias("_w"))
    tallies = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("u"), F.lit(0).alias("q"))),
        F.transform(F.array_distinct("_w"),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("u"), F.lit(1).alias("q"))))
    exploded = ws.select(F.explode(tallies).alias("t")).select("t.*")
    return exploded.groupBy("word").agg(F.sum("u").cast("long").alias("uses"),
                                        F.sum("q").cast("long").alias("quotes"))


def quote_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of the parting quotes with its uses and the quotes holding it."""
    return word_uses(cleaned_quotes(spark, base_dir))


def quote_length_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: quotes, mean and longest cleaned length in code points."""
    q = cleaned_quotes(spark, base_dir).withColumn("_len", F.char_length("ack_quote_clean"))
    return q.groupBy("season").agg(F.count(F.lit(1)).alias("quotes"),
                                   F.avg("_len").alias("mean_chars"),
                                   F.max("_len").cast("long").alias("max_chars"))


def search_quotes(quotes: DataFrame, term: str) -> DataFrame:
    """Quotes containing ``term``, both sides lower-cased."""
    if not term:
        raise ValueError("the search term must not be empty")
    hit = F.lower("ack_quote_clean").contains(F.lower(F.lit(term)))
    return quotes.where(hit).select("season", "episode", "castaway_id", "castaway",
                                    "ack_quote_clean")


def quote_search(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Parting quotes that contain ``term`` regardless of case."""
    return search_quotes(cleaned_quotes(spark, base_dir), term)


def repeated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned quotes said by at least two different people."""
    q = cleaned_quotes(spark, base_dir).where(~F.col("ack_quote_clean").isin("", "."))
    grouped = q.groupBy("ack_quote_clean").agg(
        F.countDistinct("castaway_id").alias("speakers"), F.count(F.lit(1)).alias("uses"))
    return grouped.where(F.col("speakers") >= 2)


def approx_quote_length_quantiles(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per season: quote count and approximate median and 90th percentile of
    cleaned length, from a bounded-size quantile sketch per season (rank error
    at most n / accuracy)."""
    q = cleaned_quotes(spark, base_dir).withColumn("_len", F.char_length("ack_quote_clean"))
    grouped = q.groupBy("season").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("_len", [0.5, 0.9], accuracy).alias("_p"))
    return grouped.select("season", "quotes", F.col("_p")[0].cast("long").alias("median_chars"),
                          F.col("_p")[1].cast("long").alias("p90_chars"))


def top_words(uses: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of ``word`` that make up at least ``share`` of all rows, with their
    estimated count. The summary tracks ``tracked`` words, whatever their number."""
    found = uses.agg(F.expr(f"approx_top_k(word, {int(1 / share) + 20}, {tracked})").alias("top"),
                     F.count("word").alias("total"))
    return found.select("total", F.explode("top").alias("t")) \
        .where(F.col("t.count") >= F.lit(share) * F.col("total")) \
        .select(F.col("t.item").alias("word"), F.col("t.count").alias("est_uses"))


def approx_top_quote_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that make up at least 1% of all word uses in the cleaned quotes."""
    return top_words(cleaned_quotes(spark, base_dir).select(
        F.explode(words("ack_quote_clean")).alias("word")))


QUOTE_WORD_COUNTS_SQL = f"""WITH {QUOTES_CTE},
w AS (SELECT {_WORDS_SQL.format(x='ack_quote_clean')} AS ws FROM quotes),
u AS (SELECT unnest(ws) AS word, 1 AS u, 0 AS q FROM w
      UNION ALL SELECT unnest(list_distinct(ws)) AS word, 0 AS u, 1 AS q FROM w)
SELECT word, CAST(sum(u) AS BIGINT) AS uses, CAST(sum(q) AS BIGINT) AS quotes FROM u GROUP BY word"""

QUOTE_LENGTH_BY_SEASON_SQL = f"""WITH {QUOTES_CTE}
SELECT season, count(*) AS quotes, avg(length(ack_quote_clean)) AS mean_chars,
       max(length(ack_quote_clean)) AS max_chars
FROM quotes GROUP BY season"""

QUOTE_SEARCH_SQL = f"""WITH {QUOTES_CTE}
SELECT season, episode, castaway_id, castaway, ack_quote_clean FROM quotes
WHERE contains(lower(ack_quote_clean), lower('{DEFAULT_TERM}'))"""

REPEATED_QUOTES_SQL = f"""WITH {QUOTES_CTE}
SELECT ack_quote_clean, count(DISTINCT castaway_id) AS speakers, count(*) AS uses FROM quotes
WHERE ack_quote_clean NOT IN ('', '.') GROUP BY 1 HAVING count(DISTINCT castaway_id) >= 2"""


# Word sets at least this similar are reported as near duplicates.
NEAR_DUPLICATE_SIMILARITY = 0.8
# Texts with fewer words than this are too short to compare.
NEAR_DUPLICATE_MIN_WORDS = 3


def near_duplicate_quotes(spark: SparkSession, base_dir: str,
                          threshold: float = NEAR_DUPLICATE_SIMILARITY) -> DataFrame:
    """Pairs of distinct cleaned sheet quotes whose word sets have Jaccard
    similarity at least ``threshold``.

    Texts are reduced to their distinct word sets first, so candidate search
    (banded MinHash; a pair at 0.8 is missed with probability under 0.2%)
    only ever meets different sets. Texts sharing a word set are exact
    matches (similarity 1) and are paired directly; all other text pairs
    come from the similar set pairs. Sets travel and join by a digest."""
    sheet = read_table(spark, base_dir, "reaction_sheet")
    texts = sheet.select(normalize_text("ack_quote").alias("text")).distinct() \
        .withColumn("ws", F.array_sort(F.array_distinct(words("text")))) \
        .where(F.size("ws") >= NEAR_DUPLICATE_MIN_WORDS) \
        .withColumn("key", F.md5(F.array_join("ws", " ")))
    sets = texts.groupBy("key").agg(F.first("ws").alias("ws"))
    similar = similar_pairs(sets, "key", "ws", threshold)
    a = texts.select(F.col("text").alias("ta"), F.col("key").alias("key_a"))
    b = texts.select(F.col("text").alias("tb"), F.col("key").alias("key_b"))
    across = similar.join(a, "key_a").join(b, "key_b").select(
        F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "similarity")
    x, y = texts.alias("x"), texts.alias("y")
    within = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.text") < F.col("y.text"))) \
        .select(F.col("x.text").alias("text_a"), F.col("y.text").alias("text_b"),
                F.lit(1.0).alias("similarity"))
    return across.unionByName(within)

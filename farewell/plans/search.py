"""Ranked search in the parting quotes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewell.functions import words
from farewell.plans.reactions import quote_normalization
from farewell.plans.sql import clean_quote

DEFAULT_QUERY = "proud of the game"
DEFAULT_K = 20
# How soon further uses of a word stop counting, and how much long quotes are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def rank_quotes(quotes: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` ``quotes`` (``sheet_row``, ``ack_quote_clean``) that match the words of
    ``query`` best by the BM25 measure, in which rare words count more.

    One pass counts quotes, their mean length and the quotes that hold each word; a second
    scores them, keeping the best ``k`` of each task. Ties go to the smaller ``sheet_row``."""
    asked = quotes.sparkSession.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    split = quotes.select("sheet_row", "ack_quote_clean", words("ack_quote_clean").alias("_words")) \
        .where(F.size("_words") > 0)
    counted = split.select("sheet_row", "ack_quote_clean", F.size("_words").alias("_length"), *[
        (F.size("_words") - F.size(F.array_remove("_words", word))).alias(f"_uses{i}")
        for i, word in enumerate(asked)])
    total = counted.agg(F.count(F.lit(1)), F.avg("_length"), *[
        F.count_if(F.col(f"_uses{i}") > 0) for i in range(len(asked))]).first()
    n, mean_length, holders = total[0], total[1] or 1.0, total[2:]

    def part(i: int) -> Column:
        uses, rarity = F.col(f"_uses{i}"), F.log(F.lit(1 + (n - holders[i] + 0.5) / (holders[i] + 0.5)))
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / mean_length)
        return rarity * (SATURATION + 1) * uses / (uses + damping)

    score = F.round(reduce(lambda a, b: a + b, map(part, range(len(asked))), F.lit(0.0)), 9)
    best = counted.withColumn("score", score).where("score > 0").orderBy(F.desc("score"), "sheet_row").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "sheet_row")).cast("long").alias("rank"),
                       "sheet_row", "score", "ack_quote_clean")


def ranked_quote_search(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY,
                        k: int = DEFAULT_K) -> DataFrame:
    """The parting quotes on the sheet that match the words of ``query`` best."""
    return rank_quotes(quote_normalization(spark, base_dir), query, k)


RANKED_QUOTE_SEARCH_SQL = f"""
WITH q AS (
  SELECT sheet_row, ack_quote_clean, list_filter(regexp_extract_all(lower(ack_quote_clean), '[\\p{{L}}\\p{{Nd}}'']+'),
                                                 lambda w: regexp_matches(w, '[^'']')) AS ws
  FROM (SELECT sheet_row, {clean_quote('ack_quote')} AS ack_quote_clean FROM reaction_sheet)),
d AS (SELECT *, len(ws) AS l FROM q WHERE len(ws) > 0),
asked AS (SELECT DISTINCT unnest(string_split('{DEFAULT_QUERY}', ' ')) AS word),
hits AS (
  SELECT sheet_row, ack_quote_clean, l, word, len(list_filter(ws, lambda w: w = word)) AS f
  FROM d, asked WHERE list_contains(ws, word)),
held AS (SELECT word, count(*) AS m FROM hits GROUP BY word),
scored AS (
  SELECT sheet_row, ack_quote_clean,
         round(sum(ln(1 + ((SELECT count(*) FROM d) - m + 0.5) / (m + 0.5)) * 2.2 * f
                   / (f + 0.3 + 0.9 * l / (SELECT avg(l) FROM d))), 9) AS score
  FROM hits JOIN held USING (word) GROUP BY sheet_row, ack_quote_clean)
SELECT row_number() OVER (ORDER BY score DESC, sheet_row) AS rank, sheet_row, score, ack_quote_clean
FROM scored ORDER BY score DESC, sheet_row LIMIT {DEFAULT_K}"""

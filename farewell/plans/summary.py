"""Season means of the reaction score against the series baseline.

Means are rounded to two decimals with halves up, on integers, and the
baseline is taken over all scored rows before the season facts are joined, so
seasons without facts still count toward it. The difference is that of the
two rounded figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import deviation, half_up_hundredths, last_word
from farewell.plans import schemas
from farewell.plans.reactions import scored_reactions
from farewell.plans.sql import REACTIONS_CTE, SUMMARY_CTE, half_up
from farewell.runtime import read_table, shared_dir
from farewell.sources import replace_published

SUMMARY_COLUMNS = ["season", "season_name", "n_cast", "location", "country", "mean_ack_score",
                   "series_score", "season_score_diff"]


def season_totals(reactions: DataFrame) -> DataFrame:
    """Per integer season: ``reactions`` (rows) and ``score_sum``."""
    return reactions.groupBy(F.col("season").cast("long").alias("season")).agg(
        F.count(F.lit(1)).alias("reactions"), F.sum("ack_score").cast("long").alias("score_sum"))


def series_totals(totals: DataFrame) -> DataFrame:
    """One row totalling :func:`season_totals`."""
    return totals.agg(F.sum("reactions").cast("long").alias("reactions"),
                      F.sum("score_sum").cast("long").alias("score_sum"))


def series_scalar(totals: DataFrame) -> tuple:
    """The series totals as scalar subqueries (``reactions``, ``score_sum``),
    evaluated once by Spark and used as constants, so no join is needed to
    put the baseline on every row."""
    row = series_totals(totals).select(F.struct("reactions", "score_sum")).scalar()
    return row.getField("reactions"), row.getField("score_sum")


def summarize_seasons(reactions: DataFrame, seasons: DataFrame, version: str = "US") -> DataFrame:
    """One row per season with reactions and a ``seasons`` row of ``version``."""
    return summarize_totals(season_totals(reactions), seasons, version)


def summarize_totals(totals: DataFrame, seasons: DataFrame, version: str = "US",
                     keep: list[str] = ()) -> DataFrame:
    """:func:`summarize_seasons` from per-season totals; ``keep`` total
    columns follow the summary's."""
    n_all, sum_all = series_scalar(totals)
    season_h = half_up_hundredths("score_sum", "reactions")
    series_h = half_up_hundredths(sum_all, n_all)
    scored = totals.select(
        "season", *keep,
        (season_h / F.lit(100.0)).alias("mean_ack_score"),
        (series_h / F.lit(100.0)).alias("series_score"),
        deviation(season_h, series_h).alias("season_score_diff"))
    facts = seasons.where(F.col("version") == F.lit(version)) \
        .select("season", "season_name", "n_cast", "location")
    return scored.join(facts, "season", "inner") \
        .withColumn("country", last_word("location")).select(*SUMMARY_COLUMNS, *keep)


def summary_of_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each US season's rounded mean score against the rounded series mean,
    with season facts and the country of filming."""
    return summarize_seasons(scored_reactions(spark, base_dir), read_table(spark, base_dir, "seasons"))


def season_summary(spark: SparkSession, base_dir: str,
                   publish_base: str | None = None) -> DataFrame:
    """The :func:`summary_of_seasons`, published and returned as stored."""
    return replace_published(summary_of_seasons(spark, base_dir), publish_base or f"{shared_dir(spark)}/season-summary",
                             "season_summary", schemas.struct(schemas.SEASON_SUMMARY))


def season_mean_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: rows, score sum and the unrounded mean."""
    totals = season_totals(scored_reactions(spark, base_dir))
    return totals.withColumn("mean_ack_score",
                             F.try_divide(F.col("score_sum"), F.col("reactions")))


def series_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean over every scored row of every season, unrounded and rounded."""
    totals = series_totals(season_totals(scored_reactions(spark, base_dir)))
    return totals.select(
        "reactions", "score_sum", F.try_divide(F.col("score_sum"), F.col("reactions")).alias("series_mean"),
        (half_up_hundredths("score_sum", "reactions") / F.lit(100.0)).alias("series_score"))


SEASON_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM season_summary"

SEASON_MEAN_SCORES_SQL = f"""WITH {REACTIONS_CTE}
SELECT CAST(season AS BIGINT) AS season, count(*) AS reactions,
       CAST(sum(ack_score) AS BIGINT) AS score_sum, sum(ack_score) / count(*) AS mean_ack_score
FROM reactions GROUP BY 1"""

SERIES_BASELINE_SQL = f"""WITH {REACTIONS_CTE}
SELECT count(*) AS reactions, CAST(sum(ack_score) AS BIGINT) AS score_sum,
       sum(ack_score) / count(*) AS series_mean,
       CAST({half_up('sum(ack_score)', 'count(*)')} AS DOUBLE) / 100 AS series_score
FROM reactions"""

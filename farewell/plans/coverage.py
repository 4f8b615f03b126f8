"""How complete the numbered eliminations are: gaps from missing biographies,
eliminations not yet coded, sheet rows pointing nowhere, repeated exits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import numeric_value
from farewell.operators import has_match
from farewell.plans.lookup import distinct_eliminations, number_eliminations
from farewell.plans.sql import ELIMINATION_ORDER_CTE
from farewell.runtime import read_table


def _eliminations(spark: SparkSession, base_dir: str) -> DataFrame:
    return number_eliminations(read_table(spark, base_dir, "vote_history"))


def _keyed(eliminations: DataFrame) -> DataFrame:
    return eliminations.withColumn("_season_num", numeric_value("season"))


def _sheet_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (season, vote) of the sheet, as doubles and longs."""
    sheet = read_table(spark, base_dir, "reaction_sheet")
    return sheet.select(F.col("season").cast("double").alias("_s"), F.col("vote").alias("_v")) \
        .where(F.col("_s").isNotNull() & F.col("_v").isNotNull()).distinct()


def double_elimination_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes with two or more eliminations, with their first and last vote."""
    e = _eliminations(spark, base_dir)
    grouped = e.groupBy("season", "episode").agg(
        F.count(F.lit(1)).alias("eliminations"), F.min("vote").alias("first_vote"),
        F.max("vote").alias("last_vote"))
    return grouped.where(F.col("eliminations") >= 2)


def repeat_leavers(spark: SparkSession, base_dir: str) -> DataFrame:
    """People voted out more than once, with their exits and distinct seasons."""
    e = distinct_eliminations(read_table(spark, base_dir, "vote_history")) \
        .where(F.col("voted_out_id").isNotNull())
    grouped = e.groupBy("voted_out_id").agg(F.count(F.lit(1)).alias("exits"),
                                            F.countDistinct("season").alias("seasons"))
    return grouped.where(F.col("exits") >= 2)


def unmatched_eliminations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eliminations whose voted_out_id has no biography (null matches a null id)."""
    e = _eliminations(spark, base_dir)
    details = read_table(spark, base_dir, "castaway_details")
    return has_match(e, details, [("voted_out_id", "castaway_id")], null_safe=True, negate=True)


def unscored_eliminations(spark: SparkSession, base_dir: str) -> DataFrame:
    """US eliminations no sheet row has coded yet."""
    e = _keyed(_eliminations(spark, base_dir))
    sheet = read_table(spark, base_dir, "reaction_sheet").select(
        F.col("season").cast("double").alias("s"), "vote")
    left = has_match(e, sheet, [("_season_num", "s"), ("vote", "vote")], negate=True)
    return left.select("season", "vote", "episode", "voted_out", "voted_out_id")


def sheet_coverage_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season text: eliminations, how many are coded, and the share."""
    e = _keyed(_eliminations(spark, base_dir))
    keys = _sheet_keys(spark, base_dir).withColumn("_coded", F.lit(True))
    flagged = e.join(keys, (e["_season_num"] == keys["_s"]) & (e["vote"] == keys["_v"]), "left")
    return flagged.groupBy("season").agg(
        F.count(F.lit(1)).alias("eliminations"),
        F.count_if(F.col("_coded").isNotNull()).alias("coded"),
        (F.count_if(F.col("_coded").isNotNull()) / F.count(F.lit(1))).alias("coverage"))


def details_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season text: eliminations, how many have a biography, and the share."""
    e = distinct_eliminations(read_table(spark, base_dir, "vote_history"))
    ids = read_table(spark, base_dir, "castaway_details").select(
        F.col("castaway_id").alias("_id")).where(F.col("_id").isNotNull()).distinct() \
        .withColumn("_has", F.lit(True))
    flagged = e.join(ids, e["voted_out_id"] == ids["_id"], "left")
    return flagged.groupBy("season").agg(
        F.count(F.lit(1)).alias("eliminations"),
        F.count_if(F.col("_has").isNotNull()).alias("with_details"),
        (F.count_if(F.col("_has").isNotNull()) / F.count(F.lit(1))).alias("share"))


def orphan_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows that point at no US elimination (null keys always do)."""
    sheet = read_table(spark, base_dir, "reaction_sheet").withColumn(
        "_s", F.col("season").cast("double"))
    e = _keyed(_eliminations(spark, base_dir))
    orphans = has_match(sheet, e, [("_s", "_season_num"), ("vote", "vote")], negate=True)
    return orphans.select("sheet_row", "season", "vote", "castaway", "entered_at")


_E = f"WITH {ELIMINATION_ORDER_CTE}"

DOUBLE_ELIMINATION_EPISODES_SQL = f"""{_E}
SELECT season, episode, count(*) AS eliminations, min(vote) AS first_vote, max(vote) AS last_vote
FROM elimination_order GROUP BY season, episode HAVING count(*) >= 2"""

REPEAT_LEAVERS_SQL = f"""{_E}
SELECT voted_out_id, count(*) AS exits, count(DISTINCT season) AS seasons FROM elimination_order
WHERE voted_out_id IS NOT NULL GROUP BY voted_out_id HAVING count(*) >= 2"""

UNMATCHED_ELIMINATIONS_SQL = f"""{_E}
SELECT * FROM elimination_order e WHERE NOT EXISTS (
  SELECT 1 FROM castaway_details d WHERE d.castaway_id IS NOT DISTINCT FROM e.voted_out_id)"""

UNSCORED_ELIMINATIONS_SQL = f"""{_E}
SELECT season, vote, episode, voted_out, voted_out_id FROM elimination_order e WHERE NOT EXISTS (
  SELECT 1 FROM reaction_sheet s WHERE s.season = TRY_CAST(e.season AS DOUBLE) AND s.vote = e.vote)"""

SHEET_COVERAGE_BY_SEASON_SQL = f"""{_E},
f AS (SELECT e.season, EXISTS (SELECT 1 FROM reaction_sheet s
        WHERE s.season = TRY_CAST(e.season AS DOUBLE) AND s.vote = e.vote) AS coded FROM elimination_order e)
SELECT season, count(*) AS eliminations, count(*) FILTER (WHERE coded) AS coded,
       (count(*) FILTER (WHERE coded)) / count(*) AS coverage FROM f GROUP BY season"""

DETAILS_COVERAGE_SQL = f"""{_E},
f AS (SELECT e.season, EXISTS (SELECT 1 FROM castaway_details d WHERE d.castaway_id = e.voted_out_id) AS has
      FROM elimination_order e)
SELECT season, count(*) AS eliminations, count(*) FILTER (WHERE has) AS with_details,
       (count(*) FILTER (WHERE has)) / count(*) AS share FROM f GROUP BY season"""

ORPHAN_SHEET_ROWS_SQL = f"""{_E}
SELECT sheet_row, season, vote, castaway, entered_at FROM reaction_sheet s WHERE NOT EXISTS (
  SELECT 1 FROM elimination_order e WHERE s.season = TRY_CAST(e.season AS DOUBLE) AND s.vote = e.vote)"""

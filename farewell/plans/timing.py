"""Which season was the newest when a reaction was coded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions.time import utc_date
from farewell.operators.asof import newest_before
from farewell.runtime import read_table


def newest_season_at_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet entry with the US season that had ended last before the day of the entry,
    the larger number if several ended on one day, and how many seasons ``behind`` the
    coded one is. Entries made before any season ended have nulls."""
    seasons = read_table(spark, base_dir, "seasons").where("version = 'US'") \
        .select(F.col("ended").alias("day"), F.col("season").alias("newest"))
    entries = read_table(spark, base_dir, "reaction_sheet") \
        .select("sheet_row", "season", "entered_at", utc_date("entered_at").alias("day"))
    return newest_before(entries, seasons, "day", "known").select(
        "sheet_row", "season", "entered_at", F.col("known.newest").alias("newest_season"),
        F.col("known.day").alias("newest_ended"), (F.col("known.newest") - F.col("season")).alias("behind"))


NEWEST_SEASON_AT_ENTRY_SQL = """
WITH s AS (SELECT ended, max(season) AS newest FROM seasons WHERE version = 'US' AND ended IS NOT NULL GROUP BY 1)
SELECT r.sheet_row, r.season, r.entered_at, s.newest AS newest_season, s.ended AS newest_ended,
       s.newest - r.season AS behind
FROM reaction_sheet r ASOF LEFT JOIN s ON CAST(r.entered_at AS DATE) > s.ended"""

"""Repairs of hand-kept inputs: wrong elimination numbers on the reaction sheet,
a sheet numbered by an outdated vote log, and people with several biographies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import numeric_value
from farewell.functions.text import casefold, strip_whitespace
from farewell.plans.lookup import ELIMINATION, number_eliminations
from farewell.runtime import new_location, read_table
from farewell.sources import replace_null_tokens


def _name(c: str) -> Column:
    return casefold(strip_whitespace(c))


def suggest_votes(sheet: DataFrame, eliminations: DataFrame) -> DataFrame:
    """Sheet rows whose season, vote and name fit no elimination, each with the
    number of eliminations of that name in the season and, if there is exactly
    one, its vote. Names are compared without outer white space and case."""
    left = eliminations.select(numeric_value("season").alias("_season"), _name("voted_out").alias("_name"),
                               F.col("vote").alias("_vote"))
    typed = sheet.select("sheet_row", "season", "vote", "castaway",
                         F.col("season").cast("double").alias("_season"),
                         F.col("vote").alias("_vote"), _name("castaway").alias("_name"))
    named = left.groupBy("_season", "_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_vote").alias("_only"))
    return typed.join(left, ["_season", "_name", "_vote"], "left_anti") \
        .join(named, ["_season", "_name"], "left").select(
            "sheet_row", "season", "vote", "castaway",
            F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"),
            F.when(F.col("_n") == 1, F.col("_only")).alias("suggested_vote"))


def sheet_key_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested elimination numbers for sheet rows that name nobody or somebody else."""
    return suggest_votes(read_table(spark, base_dir, "reaction_sheet"),
                         number_eliminations(read_table(spark, base_dir, "vote_history")))


def renumber(sheet: DataFrame, old_log: DataFrame, new_log: DataFrame) -> DataFrame:
    """Sheet rows, numbered by ``old_log``, with their vote numbers in ``new_log``.

    A row for each sheet row and elimination that it matches, with the columns of
    the sheet, ``season_text`` (as the log writes the season), ``new_vote`` and
    ``status``: ``same``, ``moved``, ``withdrawn`` (not in the new log) or
    ``unmatched`` (not in the old one)."""
    old = number_eliminations(old_log).alias("old")
    new = number_eliminations(new_log).withColumn("kept", F.lit(True)).alias("new")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ELIMINATION])
    moves = old.join(new, same, "left").select(
        numeric_value("old.season").alias("_season"), F.col("old.vote").alias("_vote"),
        F.col("old.season").alias("season_text"), F.col("new.vote").alias("new_vote"), "kept")
    on = (sheet["season"].cast("double") == F.col("_season")) & (sheet["vote"] == F.col("_vote"))
    status = F.when(F.col("_vote").isNull(), "unmatched").when(F.col("kept").isNull(), "withdrawn") \
        .when(F.col("new_vote") == F.col("_vote"), "same").otherwise("moved")
    return sheet.join(moves, on, "left").select(
        *[sheet[c] for c in sheet.columns], "season_text", "new_vote", status.alias("status"))


def rekey_sheet(sheet: DataFrame, old_log: DataFrame, new_log: DataFrame, location: str) -> DataFrame:
    """Stores what :func:`renumber` finds under ``location``, as ``sheet`` (entries with
    their new vote numbers, once each) and ``set-aside`` (withdrawn and unmatched ones),
    and returns the decision on every entry."""
    spark = sheet.sparkSession
    renumber(sheet, old_log, new_log).write.parquet(f"{location}/decisions")
    decided = spark.read.parquet(f"{location}/decisions")
    found = F.col("status").isin("same", "moved")
    decided.where(found).withColumn("vote", F.col("new_vote")).select(*sheet.columns) \
        .dropDuplicates(["sheet_row", "vote"]).write.parquet(f"{location}/sheet")
    decided.where(~found).select(*sheet.columns, "status").write.parquet(f"{location}/set-aside")
    return decided.select("sheet_row", "season_text", "vote", "new_vote", "status")


def merge_details(details: DataFrame) -> DataFrame:
    """One row per ``castaway_id`` with the values on which the person's rows agree.

    Missing-value texts are no values. A column with several values is null and
    listed in ``conflicting``; ``rows`` counts the person's rows."""
    names = [c for c in details.columns if c != "castaway_id"]
    cleaned = replace_null_tokens(details, names)
    ends = cleaned.groupBy("castaway_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[f(c).alias(f"{f.__name__} {c}") for c in names for f in (F.min, F.max)])
    agreed = {c: F.col(f"min {c}") == F.col(f"max {c}") for c in names}
    return ends.select(
        "castaway_id", *[F.when(agreed[c], F.col(f"min {c}")).alias(c) for c in names], "rows",
        F.array_compact(F.array(*[F.when(~agreed[c], F.lit(c)) for c in names])).alias("conflicting"))


def conflicting_values(details: DataFrame, merged: DataFrame) -> DataFrame:
    """The different values (``castaway_id``, ``column_name``, ``value``) behind each conflict."""
    names = [c for c in details.columns if c != "castaway_id"]
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    values = replace_null_tokens(details, names) \
        .selectExpr("castaway_id", f"stack({len(names)}, {pairs}) AS (column_name, value)") \
        .where("value IS NOT NULL").alias("v")
    conflicts = merged.select("castaway_id", F.explode("conflicting").alias("column_name")).alias("c")
    return values.join(conflicts, F.col("v.castaway_id").eqNullSafe(F.col("c.castaway_id"))
                       & (F.col("v.column_name") == F.col("c.column_name")), "left_semi").distinct()


def details_consolidation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One biography per person, stored together with a table of conflicting values to review."""
    details = read_table(spark, base_dir, "castaway_details")
    location = new_location(spark, "merged-details")
    merge_details(details).write.parquet(f"{location}/details")
    merged = spark.read.parquet(f"{location}/details")
    conflicting_values(details, merged).write.parquet(f"{location}/review")
    return merged.select(*details.columns, "rows",
                         F.size("conflicting").cast("long").alias("conflicts"))


_VALUES = ("full_name", "castaway", "date_of_birth", "date_of_death", "gender", "personality_type",
           "occupation", "hometown")

DETAILS_CONSOLIDATION_SQL = f"""
WITH c AS (SELECT castaway_id, {', '.join(
    f"CASE WHEN {c} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', '<NA>') THEN {c} END AS {c}"
    for c in _VALUES)} FROM castaway_details)
SELECT castaway_id, {', '.join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in _VALUES)},
       count(*) AS rows,
       {' + '.join(f"CAST(count(DISTINCT {c}) > 1 AS BIGINT)" for c in _VALUES)} AS conflicts
FROM c GROUP BY castaway_id"""

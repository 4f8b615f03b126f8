"""Reports over the raw vote log: season keys, voters, council tallies,
revotes, votes received, voter accuracy and franchise totals.

Where a report counts lines, lines equal in every column but ``line_no`` (late
resends) count once; the duplicates are removed with a grouped distinct, which
pre-aggregates map-side and spreads a hot group of copies by its full content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.functions import integer_text
from farewell.runtime import read_table


def distinct_lines(history: DataFrame) -> DataFrame:
    """Vote-log lines with repeated content removed (nulls equal)."""
    return history.drop("line_no").dropDuplicates()


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vote_history")


def canonical_season_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw (version, season) pair with its integer season text and line count."""
    grouped = _log(spark, base_dir).groupBy("version", "season").agg(
        F.count(F.lit(1)).alias("lines"))
    return grouped.select("version", "season", integer_text("season").alias("canonical"), "lines")


def approx_distinct_voters(spark: SparkSession, base_dir: str, log_entries: int = 15) -> DataFrame:
    """Distinct voters per raw (version, season), from one theta sketch per group.

    A sketch keeps at most ``2 ** log_entries`` hashes, whatever the group's size.
    It is exact up to that many voters; beyond, its standard error is 0.6%."""
    return _log(spark, base_dir).groupBy("version", "season").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("castaway_id", log_entries))
        .cast("long").alias("voters"))


def council_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per council round: lines, votes, nullified votes, votes against the
    person who left and distinct targets."""
    lines = distinct_lines(_log(spark, base_dir))
    has_vote = F.col("vote_id").isNotNull()
    return lines.groupBy("council_id", "vote_order").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_vote).alias("votes"),
        F.count_if(has_vote & F.col("nullified")).alias("nullified_votes"),
        F.count_if((F.col("vote_id") == F.col("voted_out_id")) & ~F.col("nullified"))
        .alias("against_voted_out"),
        F.countDistinct("vote_id").alias("targets"))


def tie_councils(spark: SparkSession, base_dir: str) -> DataFrame:
    """Councils that went to a revote, with vote counts of both rounds."""
    lines = distinct_lines(_log(spark, base_dir))
    has_vote = F.col("vote_id").isNotNull()
    grouped = lines.groupBy("council_id").agg(
        F.bool_or(F.coalesce(F.col("tie"), F.lit(False))).alias("_tie"),
        F.max("season").alias("season"), F.max("episode").alias("episode"),
        F.max("voted_out_id").alias("voted_out_id"),
        F.count_if(has_vote & (F.col("vote_order") == 1)).alias("first_round"),
        F.count_if(has_vote & (F.col("vote_order") == 2)).alias("revote"),
        F.count_if((F.col("vote_order") == 2) & (F.col("vote_id") == F.col("voted_out_id")))
        .alias("revote_against"))
    return grouped.where("_tie").drop("_tie")


def votes_received(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted votes per target and season, councils targeted, and whether they left."""
    lines = distinct_lines(_log(spark, base_dir)).where(
        F.col("vote_id").isNotNull() & (F.col("nullified") == F.lit(False)))
    hit = F.coalesce(F.col("vote_id") == F.col("voted_out_id"), F.lit(False))
    return lines.groupBy("version_season", "vote_id").agg(
        F.count(F.lit(1)).alias("votes"), F.countDistinct("council_id").alias("councils"),
        F.bool_or(hit).alias("eliminated"))


def voter_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per voter and season: votes, votes for the person who left, and the share."""
    lines = distinct_lines(_log(spark, base_dir)).where(
        F.col("vote_id").isNotNull() & F.col("voted_out_id").isNotNull()
        & F.col("castaway_id").isNotNull())
    correct = F.count_if(F.col("vote_id") == F.col("voted_out_id"))
    return lines.groupBy("version_season", "castaway_id").agg(
        F.count(F.lit(1)).alias("votes"), correct.alias("correct"),
        (correct / F.count(F.lit(1))).alias("accuracy"))


def franchise_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per version text: country, seasons, councils, people voted out and lines."""
    grouped = _log(spark, base_dir).groupBy("version").agg(
        F.countDistinct("season").alias("seasons"), F.countDistinct("council_id").alias("councils"),
        F.countDistinct("voted_out_id").alias("eliminated"), F.count(F.lit(1)).alias("lines"))
    # One row per franchise, a fixed handful: safe to broadcast.
    franchises = read_table(spark, base_dir, "franchises").select("version", "country")
    return grouped.join(franchises, "version", "left").select(
        "version", "country", "seasons", "councils", "eliminated", "lines")


_COLS = ("version, version_season, season_name, season, episode, day, tribe_status, tribe, castaway, "
         "castaway_id, immunity, vote, vote_id, nullified, tie, voted_out, voted_out_id, vote_order, council_id")
_DISTINCT = f"d AS (SELECT DISTINCT {_COLS} FROM vote_history)"

CANONICAL_SEASON_KEYS_SQL = """
SELECT version, season, CAST(CAST(trunc(TRY_CAST(season AS DOUBLE)) AS BIGINT) AS VARCHAR) AS canonical,
       count(*) AS lines
FROM vote_history GROUP BY version, season"""

COUNCIL_TALLY_SQL = f"""WITH {_DISTINCT}
SELECT council_id, vote_order, count(*) AS lines, count(vote_id) AS votes,
       count(*) FILTER (WHERE vote_id IS NOT NULL AND nullified) AS nullified_votes,
       count(*) FILTER (WHERE vote_id = voted_out_id AND NOT nullified) AS against_voted_out,
       count(DISTINCT vote_id) AS targets
FROM d GROUP BY council_id, vote_order"""

TIE_COUNCILS_SQL = f"""WITH {_DISTINCT}
SELECT council_id, max(season) AS season, max(episode) AS episode, max(voted_out_id) AS voted_out_id,
       count(*) FILTER (WHERE vote_id IS NOT NULL AND vote_order = 1) AS first_round,
       count(*) FILTER (WHERE vote_id IS NOT NULL AND vote_order = 2) AS revote,
       count(*) FILTER (WHERE vote_order = 2 AND vote_id = voted_out_id) AS revote_against
FROM d GROUP BY council_id HAVING bool_or(coalesce(tie, false))"""

VOTES_RECEIVED_SQL = f"""WITH {_DISTINCT}
SELECT version_season, vote_id, count(*) AS votes, count(DISTINCT council_id) AS councils,
       bool_or(coalesce(vote_id = voted_out_id, false)) AS eliminated
FROM d WHERE vote_id IS NOT NULL AND nullified = false GROUP BY version_season, vote_id"""

VOTER_ACCURACY_SQL = f"""WITH {_DISTINCT}
SELECT version_season, castaway_id, count(*) AS votes,
       count(*) FILTER (WHERE vote_id = voted_out_id) AS correct,
       (count(*) FILTER (WHERE vote_id = voted_out_id)) / count(*) AS accuracy
FROM d WHERE vote_id IS NOT NULL AND voted_out_id IS NOT NULL AND castaway_id IS NOT NULL
GROUP BY version_season, castaway_id"""

FRANCHISE_SUMMARY_SQL = """
SELECT h.version, f.country, h.seasons, h.councils, h.eliminated, h.lines FROM (
  SELECT version, count(DISTINCT season) AS seasons, count(DISTINCT council_id) AS councils,
         count(DISTINCT voted_out_id) AS eliminated, count(*) AS lines
  FROM vote_history GROUP BY version) h
LEFT JOIN franchises f ON f.version = h.version"""


# The immunity value of a voter holding a hidden immunity idol.
HIDDEN_IMMUNITY = "Hidden"


def idol_councils(spark: SparkSession, base_dir: str) -> DataFrame:
    """Councils where someone held a hidden immunity idol: who left, how many
    people held one, and how many votes were nullified. Repeated lines count
    once; all franchises count."""
    lines = distinct_lines(_log(spark, base_dir))
    hidden = F.col("immunity") == F.lit(HIDDEN_IMMUNITY)
    grouped = lines.groupBy("council_id").agg(
        F.bool_or(F.coalesce(hidden, F.lit(False))).alias("_idol"),
        F.max("version_season").alias("version_season"), F.max("episode").alias("episode"),
        F.max("voted_out_id").alias("voted_out_id"),
        F.countDistinct(F.when(hidden, F.col("castaway_id"))).alias("idol_holders"),
        F.count_if(F.col("vote_id").isNotNull() & F.col("nullified")).alias("nullified_votes"))
    return grouped.where("_idol").drop("_idol")


IDOL_COUNCILS_SQL = f"""WITH {_DISTINCT}
SELECT council_id, max(version_season) AS version_season, max(episode) AS episode,
       max(voted_out_id) AS voted_out_id,
       count(DISTINCT CASE WHEN immunity = '{HIDDEN_IMMUNITY}' THEN castaway_id END) AS idol_holders,
       count(*) FILTER (WHERE vote_id IS NOT NULL AND nullified) AS nullified_votes
FROM d GROUP BY council_id HAVING bool_or(coalesce(immunity = '{HIDDEN_IMMUNITY}', false))"""

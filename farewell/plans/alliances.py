"""Who voted a person out: strangers, or people who had voted with them before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.plans.lookup import build_lookup
from farewell.plans.reactions import score_reactions
from farewell.plans.sheet import current_entries
from farewell.plans.sql import reactions_cte
from farewell.runtime import read_table, shared_dir

EXIT = ["council_id", "version_season", "castaway_id"]


def votes_against(exits: DataFrame, history: DataFrame) -> DataFrame:
    """For each of ``exits`` (a person leaving a season at a council) the number of
    others who voted against them there, ``voters_against``, and of those who
    had voted for the same target as them at an earlier council, ``allies_against``.

    Only pairs of a person and a voter at their exit are followed back, each
    through that person's own earlier votes, so the work grows with the log.
    Repeated votes are dropped from these pairs, which are far fewer than all votes."""
    cast = history.where(~F.col("nullified") & F.col("vote_id").isNotNull()).select(
        "council_id", "version_season", F.col("castaway_id").alias("voter"),
        F.col("vote_id").alias("target"))
    began = history.groupBy("council_id").agg(F.min("line_no").alias("began"))
    placed = cast.join(began, "council_id")
    against = exits.join(began.withColumnRenamed("began", "left_at"), "council_id").join(
        cast.select("council_id", "voter", F.col("target").alias("castaway_id")),
        ["council_id", "castaway_id"]).where("voter != castaway_id").distinct()
    own = placed.withColumnRenamed("voter", "castaway_id") \
        .withColumnRenamed("council_id", "earlier")
    shared = against.join(own, ["version_season", "castaway_id"]).where("began < left_at") \
        .join(cast.withColumnRenamed("council_id", "earlier"),
              ["version_season", "earlier", "target", "voter"], "left_semi") \
        .select(*EXIT, "voter").distinct().withColumn("ally", F.lit(1))
    return against.join(shared, [*EXIT, "voter"], "left").groupBy(*EXIT).agg(
        F.count(F.lit(1)).alias("voters_against"), F.count("ally").alias("allies_against"))


def betrayal_at_exit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current scored reaction with how many people, and how many former allies,
    voted against the person at the council where they left."""
    shared_dir(spark)
    history = read_table(spark, base_dir, "vote_history")
    lookup = build_lookup(history, read_table(spark, base_dir, "castaway_details"),
                          carry=["council_id", "version_season"])
    reactions = score_reactions(current_entries(read_table(spark, base_dir, "reaction_sheet")), lookup,
                                lookup_carry=["council_id", "version_season"]) \
        .select("season", "vote", "castaway_id", "ack_score", "council_id", "version_season") \
        .checkpoint()
    counts = votes_against(reactions.select(*EXIT).distinct(), history)
    return reactions.join(counts, EXIT, "left").select(
        "season", "vote", "castaway_id", "ack_score",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("voters_against", "allies_against")])


BETRAYAL_AT_EXIT_SQL = f"""
WITH current_sheet AS (
  SELECT * FROM reaction_sheet WHERE season IS NOT NULL AND vote IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, vote ORDER BY entered_at DESC, sheet_row DESC) = 1),
{reactions_cte('current_sheet')},
exits AS (
  SELECT CAST(trunc(TRY_CAST(e.season AS DOUBLE)) AS BIGINT) AS s, e.vote, h.council_id, h.version_season,
         e.voted_out_id AS person
  FROM elimination_order e JOIN vote_history h ON h.line_no = e.first_line),
began AS (SELECT council_id, min(line_no) AS began FROM vote_history GROUP BY council_id),
cast_votes AS (
  SELECT DISTINCT h.council_id, h.version_season, h.castaway_id AS voter, h.vote_id AS target, b.began
  FROM vote_history h JOIN began b USING (council_id) WHERE NOT h.nullified AND h.vote_id IS NOT NULL),
against AS (
  SELECT DISTINCT x.s, x.vote, x.version_season, x.person, c.voter, c.began
  FROM exits x JOIN cast_votes c ON c.council_id = x.council_id AND c.target = x.person AND c.voter <> x.person),
counted AS (
  SELECT s, vote, person, count(*) AS voters, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM cast_votes p JOIN cast_votes v USING (council_id, version_season, target)
    WHERE p.voter = a.person AND v.voter = a.voter AND p.version_season = a.version_season
      AND p.began < a.began)) AS allies
  FROM against a GROUP BY s, vote, person)
SELECT r.season, r.vote, r.castaway_id, r.ack_score, coalesce(c.voters, 0) AS voters_against,
       coalesce(c.allies, 0) AS allies_against
FROM reactions r LEFT JOIN counted c
  ON c.s = CAST(r.season AS BIGINT) AND c.vote = r.vote AND c.person = r.castaway_id"""

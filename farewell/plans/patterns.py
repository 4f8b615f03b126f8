"""Patterns across many reactions and votes: mean scores over all combinations of
groups, and orders in which several voters pick the same targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewell.plans.players import first_votes
from farewell.plans.reactions import scored_reactions
from farewell.plans.sql import REACTIONS_CTE
from farewell.runtime import read_table

GROUPS = ["season", "gender", "personality_type"]
MIN_VOTERS = 4
MAX_TARGETS = 4


def reaction_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions and mean score for every combination of season, gender and personality
    type, with and without each. ``grouped_by`` names the columns that count in a row; null
    in one of them is a group of its own."""
    counts = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return scored_reactions(spark, base_dir).cube(*GROUPS).agg(
        counts.alias("grouped_by"), F.count(F.lit(1)).alias("reactions"),
        F.avg("ack_score").alias("mean_ack_score"))


def frequent_orders(votes: DataFrame, min_voters: int = MIN_VOTERS, most: int = MAX_TARGETS) -> DataFrame:
    """Targets that at least ``min_voters`` people voted for in the same order, for two up
    to ``most`` targets, others in between or not.

    ``votes`` has ``version_season``, ``castaway_id``, ``vote_id`` and ``first``, the place of
    the first such vote. Each vote is sent once to where orders that start with its target are
    counted, as the list of its voter's later ones. A row there holds the lists of those who
    voted for one person in one season. An order can only be frequent if it is without its
    last target, so only frequent ones are made longer, row by row and without being sorted
    or sent again."""
    by_voter = votes.where("version_season IS NOT NULL AND castaway_id IS NOT NULL AND vote_id IS NOT NULL") \
        .groupBy("version_season", "castaway_id").agg(F.collect_list(F.struct("first", "vote_id")).alias("cast"))
    orders = by_voter.select("version_season", "cast", F.explode("cast").alias("picked")) \
        .select("version_season", F.col("picked.vote_id").alias("start"),
                F.filter("cast", lambda vote: vote["first"] > F.col("picked.first")).alias("later")) \
        .where(F.size("later") > 0).repartition("version_season", "start") \
        .groupBy("version_season", "start").agg(F.collect_list("later").alias("later")) \
        .select("version_season", F.array("start").alias("targets"), F.lit(0).cast("long").alias("voters"), "later")
    for _ in range(most - 1):
        # Nobody has a target twice, so a target occurs once for each voter.
        seen = orders.withColumn("seen", F.transform(F.flatten("later"), lambda vote: vote["vote_id"]))
        shared = F.filter(F.array_distinct("seen"), lambda target: _count("seen", target) >= min_voters)
        # Without a next target the order ends, and stays as it is from then on.
        ends = F.col("next").isNull()
        orders = seen.withColumn("next", F.explode(F.array_append(shared, F.lit(None)))).select(
            "version_season",
            F.when(ends, F.col("targets")).otherwise(F.array_append("targets", F.col("next"))).alias("targets"),
            F.when(ends, F.col("voters")).otherwise(_count("seen", F.col("next"))).cast("long").alias("voters"),
            F.when(~ends, F.filter(F.transform("later", _after_next), lambda votes: F.size(votes) > 0))
            .otherwise(F.slice("later", 1, 0)).alias("later"))
    return orders.where(F.size("targets") > 1).select("version_season", "targets", "voters")


def _count(values: str, value: F.Column) -> F.Column:
    return F.size(F.filter(values, lambda other: other == value))


def _after_next(votes: F.Column) -> F.Column:
    """Those of a voter's ``votes`` that came after the one for ``next``; none without it."""
    return F.filter(votes, lambda vote: F.exists(
        votes, lambda other: (other["vote_id"] == F.col("next")) & (other["first"] < vote["first"])))


def vote_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of targets that several voters of a season share, with their number."""
    return frequent_orders(first_votes(read_table(spark, base_dir, "vote_history")))


REACTION_CUBE_SQL = f"""WITH {REACTIONS_CTE}
SELECT season, gender, personality_type,
       concat_ws(',', CASE WHEN grouping(season) = 0 THEN 'season' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(personality_type) = 0 THEN 'personality_type' END) AS grouped_by,
       count(*) AS reactions, avg(ack_score) AS mean_ack_score
FROM reactions GROUP BY CUBE (season, gender, personality_type)"""

VOTE_PATTERNS_SQL = f"""
WITH RECURSIVE began AS (SELECT council_id, min(line_no) AS b FROM vote_history GROUP BY 1),
votes AS (SELECT version_season AS s, castaway_id AS p, vote_id AS t, min(b) AS f
          FROM vote_history JOIN began USING (council_id) WHERE vote_id IS NOT NULL GROUP BY 1, 2, 3),
orders AS (
  SELECT s, p, [t] AS targets, f FROM votes
  UNION ALL
  SELECT o.s, o.p, list_append(o.targets, v.t), v.f
  FROM orders o JOIN votes v ON v.s = o.s AND v.p = o.p AND v.f > o.f WHERE len(o.targets) < {MAX_TARGETS})
SELECT s AS version_season, targets, count(*) AS voters FROM orders WHERE len(targets) > 1
GROUP BY s, targets HAVING count(*) >= {MIN_VOTERS}"""

"""People linked through councils, and voting blocs within a season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.operators.graph import clustered_components
from farewell.runtime import read_table, shared_dir

# Voters who voted alike at this many distinct councils are linked.
BLOC_MIN_COUNCILS = 3
# Largest number of voters for one target at a council who are all paired off at once.
PAIRED_VOTERS = 50


def council_links(history: DataFrame) -> DataFrame:
    """Every id on a council's lines in any role (``src``) with the council's smallest id
    (``dst``) and a ``version_season`` in which they are linked so."""
    roles = ["castaway_id", "vote_id", "voted_out_id"]
    hubs = history.groupBy("council_id").agg(F.min(F.least(*roles)).alias("dst"))
    return history.select("version_season", "council_id", F.explode(F.array(*roles)).alias("src")) \
        .where(F.col("src").isNotNull()).join(hubs, "council_id") \
        .groupBy("src", "dst").agg(F.min("version_season").alias("version_season"))


def castaway_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person with the smallest id of the group linked to them through
    shared councils, and the group's size.

    A council links all its people, but instead of all pairs each member is
    linked to the council's smallest id, which connects the same people with
    one edge per member. Most people play one season, so seasons are grouped first."""
    labels = clustered_components(council_links(read_table(spark, base_dir, "vote_history")), "version_season")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("castaway_id"), "component", "component_size")


def bloc_links(history: DataFrame, min_councils: int = BLOC_MIN_COUNCILS,
               paired_voters: int = PAIRED_VOTERS) -> DataFrame:
    """Pairs of voters of one season who cast a counted vote for the same
    person at ``min_councils`` or more distinct councils.

    An event is a (council, target) a voter voted in. Voters are paired off in each event
    and their councils counted. That would grow with the square of a crowded event, one of
    over ``paired_voters``, so pairs of voters who were both in such events are left to
    :func:`crowded_links`. Councils are small, so there are few of them or none."""
    keys = ["version_season", "council_id", "vote_id"]
    votes = history.where(F.col("castaway_id").isNotNull() & F.col("vote_id").isNotNull()
                          & (F.col("nullified") == F.lit(False))) \
        .select(*keys, "castaway_id").distinct()
    shared_dir(history.sparkSession)
    crowds = votes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_voters")).where(F.col("_voters") > paired_voters)
    crowded = votes.join(crowds, keys, "left_semi").select("version_season", "castaway_id").distinct().checkpoint()
    if crowded.isEmpty():
        return _alike(votes.withColumn("_crowded", F.lit(False)), min_councils)
    voter = ["version_season", "castaway_id"]
    marked = votes.join(crowded.withColumn("_crowded", F.lit(True)), voter, "left") \
        .fillna(False, "_crowded").join(crowds, keys, "left_anti")
    return _alike(marked, min_councils).unionByName(
        crowded_links(votes.join(crowded, voter, "left_semi"), min_councils))


def _alike(votes: DataFrame, min_councils: int) -> DataFrame:
    # Links by pairing off each event, without pairs of two ``_crowded`` voters.
    keys = ["version_season", "council_id", "vote_id"]
    a, b = votes.alias("a"), votes.alias("b")
    return a.join(b, keys).where("a.castaway_id < b.castaway_id AND NOT (a._crowded AND b._crowded)") \
        .groupBy("version_season", F.col("a.castaway_id").alias("voter_a"), F.col("b.castaway_id").alias("voter_b")) \
        .agg(F.countDistinct("council_id").alias("councils")).where(F.col("councils") >= min_councils)


def crowded_links(votes: DataFrame, min_councils: int) -> DataFrame:
    """The links of :func:`bloc_links` among distinct ``votes``, however crowded events are.

    Two voters sharing k (``min_councils``) events must share one outside each voter's
    k - 1 globally most common events (prefix filtering), so candidates come only from each
    voter's rarer events and the most crowded events never pair their voters off.
    Candidates are then checked by counting their shared events exactly."""
    keys = ["version_season", "council_id", "vote_id"]
    sized = votes.join(votes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_voters")), keys)
    rank = F.struct("_voters", "council_id", "vote_id")
    per_voter = sized.groupBy("version_season", "castaway_id").agg(
        F.count(F.lit(1)).alias("_events"), F.max(rank).alias("_top"))
    common = [per_voter.select("version_season", "castaway_id", "_events",
                               F.col("_top").alias("_cut"))]
    # The voter's k - 1 most common events, found one at a time by grouped maxima.
    for _ in range(min_councils - 2):
        below = sized.join(common[-1].select("version_season", "castaway_id", "_cut"),
                           ["version_season", "castaway_id"]).where(rank < F.col("_cut"))
        common.append(below.groupBy("version_season", "castaway_id").agg(
            F.max(rank).alias("_cut")).join(per_voter.select(
                "version_season", "castaway_id", "_events"), ["version_season", "castaway_id"]))
    cut = common[-1].where(F.col("_events") >= min_councils)
    rarer = sized.join(cut, ["version_season", "castaway_id"]).where(rank < F.col("_cut"))
    prefix = (rarer if min_councils > 1 else votes).select(*keys, "castaway_id")
    a, b = prefix.alias("a"), prefix.alias("b")
    candidates = a.join(b, keys).where(F.col("a.castaway_id") < F.col("b.castaway_id")).select(
        "version_season", F.col("a.castaway_id").alias("voter_a"),
        F.col("b.castaway_id").alias("voter_b")).distinct()
    mine = votes.select(*keys, F.col("castaway_id").alias("voter_a"))
    theirs = votes.select(*keys, F.col("castaway_id").alias("voter_b"))
    shared = candidates.join(mine, ["version_season", "voter_a"]).join(
        theirs, ["version_season", "voter_b", "council_id", "vote_id"], "left_semi")
    together = shared.groupBy("version_season", "voter_a", "voter_b").agg(
        F.countDistinct("council_id").alias("councils"))
    return together.where(F.col("councils") >= min_councils)


def voting_blocs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voters linked by repeated joint votes, grouped transitively per season,
    with the bloc's smallest id and size."""
    links = bloc_links(read_table(spark, base_dir, "vote_history"))
    # Links never cross seasons. Nodes are texts of the season's length, the season and the
    # voter, so a component's smallest node is its smallest voter.
    size = F.length("version_season")
    edges = links.select("version_season", *[
        F.concat_ws(":", size, F.concat("version_season", voter)).alias(end)
        for voter, end in (("voter_a", "src"), ("voter_b", "dst"))])
    labels = clustered_components(edges, "version_season")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("bloc_size"))
    digits = F.substring_index("node", ":", 1)
    start = F.length(digits) + 2
    voter_at = start + digits.cast("int")
    return labels.join(sizes, "component").select(
        F.substr("node", start, digits.cast("int")).alias("version_season"),
        F.substr("node", voter_at).alias("castaway_id"), F.substr("component", voter_at).alias("bloc"), "bloc_size")

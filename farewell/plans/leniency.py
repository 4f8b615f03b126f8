"""Season levels of the reaction score, free of how leniently each coder scores.

Every score is taken as its season's level plus its coder's leniency, fitted by
least squares. Scores are first summed per season and coder. With the season
levels eliminated, one linear equation per coder is left, solved by conjugate
gradients: each round is two aggregations of those sums, so neither the seasons
nor the coders ever have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.operators.graph import connected_components
from farewell.plans.lookup import build_lookup
from farewell.plans.reactions import score_reactions
from farewell.runtime import read_table, shared_dir

# The fit stops when its (weighted, squared) residual has shrunk by this factor.
PRECISION = 1e-22


def _less_season_mean(cells: DataFrame, values: DataFrame) -> DataFrame:
    """Per coder, the sum over its scores of ``value`` less the value's season mean."""
    valued = cells.join(values, "coder")
    means = valued.groupBy("season").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    return valued.join(means, "season").groupBy("coder").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean"))).alias("q"))


def coder_leniency(cells: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``coder``, ``leniency`` and ``n`` scores, from ``cells`` (``season``, ``coder``, ``n``
    scores and their ``total``). Leniencies average 0 over the scores of each group of
    seasons and coders that are linked, directly or through others."""
    means = cells.groupBy("season").agg((F.sum("total") / F.sum("n")).alias("mean"))
    state = cells.join(means, "season").groupBy("coder").agg(
        F.sum("n").cast("double").alias("n"),
        F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("r")) \
        .select("coder", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("n")).alias("p")).checkpoint()
    size = F.sum(F.col("r") * F.col("r") / F.col("n"))
    first = left = state.agg(size).first()[0] or 0.0
    for _ in range(max_rounds):
        if left <= PRECISION * first:
            break
        applied = state.join(_less_season_mean(cells, state.select("coder", F.col("p").alias("value"))),
                             "coder").checkpoint()
        step = left / applied.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = applied.select("coder", "n", (F.col("x") + step * F.col("p")).alias("x"),
                               (F.col("r") - step * F.col("q")).alias("r"), "p")
        before, left = left, moved.agg(size).first()[0]
        state = moved.withColumn("p", F.col("r") / F.col("n") + left / before * F.col("p"))
    else:
        raise RuntimeError(f"coder leniency did not settle in {max_rounds} rounds")
    links = cells.select(F.concat(F.lit("coder "), "coder").alias("src"),
                         F.concat(F.lit("season "), F.col("season").cast("string")).alias("dst"))
    groups = connected_components(None, links).where(F.col("node").startswith("coder ")) \
        .select(F.substr("node", F.lit(len("coder ") + 1)).alias("coder"), "component")
    grouped = state.join(groups, "coder").checkpoint()
    centre = grouped.groupBy("component").agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("centre"))
    return grouped.join(centre, "component").select(
        "coder", (F.col("x") - F.col("centre")).alias("leniency"), "n")


def adjust_seasons(scores: DataFrame) -> DataFrame:
    """Per ``season`` of ``scores`` (``season``, ``coder``, ``ack_score``): the number of
    scores, their mean, and the season's level without its coders' leniency. A null
    coder is a coder of its own."""
    shared_dir(scores.sparkSession)
    coder = F.coalesce(F.concat(F.lit("="), "coder"), F.lit(""))
    cells = scores.groupBy("season", coder.alias("coder")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ack_score").alias("total")).checkpoint()
    return cells.join(coder_leniency(cells).drop("n"), "coder").groupBy("season").agg(
        F.sum("n").alias("reactions"), (F.sum("total") / F.sum("n")).alias("mean_ack_score"),
        ((F.sum("total") - F.sum(F.col("n") * F.col("leniency"))) / F.sum("n")).alias("adjusted_score"))


def coder_adjusted_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reaction score of each season beside its level without coder leniency."""
    lookup = build_lookup(read_table(spark, base_dir, "vote_history"),
                          read_table(spark, base_dir, "castaway_details"))
    scored = score_reactions(read_table(spark, base_dir, "reaction_sheet"), lookup, carry=["coder"])
    return adjust_seasons(scored.select(F.col("season").cast("long").alias("season"), "coder", "ack_score"))

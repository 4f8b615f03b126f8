"""Connected components of large graphs with DataFrame joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewell.runtime import shared_dir, ship_package

# Nodes that a task groups at once.
GROUPED_NODES = 1_000_000


def connected_components(nodes: DataFrame | None, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Labels every node with the smallest node of its connected component.

    ``nodes`` has one column ``node`` (``None``: the endpoints of the edges);
    ``edges`` has ``src`` and ``dst`` of the same type (direction is ignored).
    Labels form trees pointing toward smaller nodes. Each round every node
    takes the smallest label among itself and its neighbours, offers it to
    the root its label points at (hooking, so whole trees merge at once), and
    then jumps to its label's label (pointer jumping); chains of any length
    settle in a logarithmic number of rounds.

    Per round only the edge join and the offers to destinations (combined
    map-side) move edge-sized data; hooking and jumping work on node-sized
    tables. Labels are checkpointed each round with a changed flag: the
    lineage stays one round deep, a lost executor recomputes one round, and
    the convergence test reads only the checkpoint. Returns ``node`` and
    ``component``."""
    shared_dir(edges.sparkSession)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct().checkpoint()
    if nodes is None:
        nodes = both.select(F.col("src").alias("node"))
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        sent = both.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy("dst").agg(F.min("label").alias("offer"))
        mine = labels.join(sent.withColumnRenamed("dst", "node"), "node", "left") \
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("best"),
                    F.col("label").alias("old"))
        offers = mine.select("node", F.col("best").alias("label"), "old").unionByName(
            mine.select(F.col("old").alias("node"), F.col("best").alias("label"),
                        F.lit(None).alias("old")))
        best = offers.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")) \
            .where(F.col("old").isNotNull())
        pointers = best.select(F.col("node").alias("_to"), F.col("label").alias("_to_label"))
        jumped = best.join(pointers, F.col("label") == F.col("_to"), "left").select(
            "node", F.least("label", F.coalesce("_to_label", "label")).alias("label"), "old")
        labels = jumped.withColumn("changed", F.col("label") != F.col("old")).checkpoint()
        if labels.where("changed").limit(1).count() == 0:
            break
        labels = labels.drop("changed")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))


def _grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each ``node`` of a task's edges with the smallest node linked to it there, its ``root``."""
    above = {}

    def root(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def groups():
        return pd.DataFrame({"node": list(above), "root": [root(node) for node in list(above)]})

    for batch in batches:
        for src, dst in zip(batch["src"].tolist(), batch["dst"].tolist()):
            a, b = root(src), root(dst)
            above[max(a, b)] = min(a, b)
        if len(above) > GROUPED_NODES:
            yield groups()
            above.clear()
    if above:
        yield groups()


def clustered_components(edges: DataFrame, near: str) -> DataFrame:
    """:func:`connected_components` of edges that mostly link nodes of one ``near`` value.

    Edges (text or whole numbers, never null; a loop makes a single node) are dealt out by
    that column, and each task groups the nodes that its edges link. Only groups that share
    a node take part in the rounds, so these handle few nodes. A value with very many edges
    is split between tasks, which costs rounds but changes no result."""
    spark, kind = edges.sparkSession, edges.schema["src"].dataType
    shared_dir(spark)
    ship_package(spark)
    homes = edges.hint("rebalance", near).select("src", "dst") \
        .mapInPandas(_grouped, StructType().add("node", kind).add("root", kind)) \
        .groupBy("node").agg(F.min("root").alias("home"), F.collect_set("root").alias("roots")).checkpoint()
    links = homes.where(F.size("roots") > 1).select(F.col("home").alias("src"), F.explode("roots").alias("dst"))
    merged = connected_components(None, links).withColumnRenamed("node", "home")
    return homes.join(merged, "home", "left").select("node", F.coalesce("component", "home").alias("component"))

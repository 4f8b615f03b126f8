"""Finds vectors that point almost the same way, by counting collisions in projections.

All vectors are projected on many random lines. Two near vectors lie close together on
every line, but in its middle a window around a vector holds nearly all others. Far out
it holds few. So each vector keeps the lines on which it lies farthest out, and collides
with those that keep the same ends. Near pairs collide in at least a given number of
windows with a probability that is measured and set beforehand; the windows are taken
that many at a time as keys, so that a pair meets only once its count is reached. Each
pair that meets is verified. The more vectors there are, the more collisions are asked
for, or unrelated ones would meet ever more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.operators.graph import connected_components
from farewell.runtime import read_table, shared_dir, ship_package

LEAST_COSINE = 0.9
LINES = 1024
# Collisions asked for, and unrelated vectors that one may meet before it is one more.
COLLISIONS, MOST_COLLISIONS = 2, 4
CHANCE_MEETINGS = 100
# Share of pairs just at the least cosine that must meet, and vectors it is measured on.
RECALL = 0.95
MEASURED = 2_000
MOST_WINDOWS = 24
# Vectors of one list that are compared in one go, and rows that a task takes together.
BLOCK = 1_000
SHARD_ROWS = 10_000
USABLE = ("exists(embedding, c -> c != 0) AND forall(embedding, c -> c IS NOT NULL "
          "AND NOT isnan(c) AND abs(c) < double('infinity'))")


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with length 1, also if squares of their entries overflow or vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def far_windows(units: np.ndarray, windows: int) -> np.ndarray:
    """The ends of lines at which each vector lies farthest out, in ascending order."""
    lines = np.random.default_rng(units.shape[1]).standard_normal((units.shape[1], LINES))
    at = units @ lines
    far = np.argpartition(-np.abs(at), windows, axis=1)[:, :windows]
    return np.sort(2 * far + (np.take_along_axis(at, far, axis=1) > 0), axis=1)


def windows_needed(sample: np.ndarray, least: float, collisions: int = COLLISIONS,
                   recall: float = RECALL) -> int:
    """The fewest windows with which a share ``recall`` of the pairs made from ``sample``
    and a vector just ``least`` away from each have ``collisions`` or more."""
    rng = np.random.default_rng(0)
    units = unit_rows(sample)
    away = rng.standard_normal(units.shape)
    away -= (away * units).sum(axis=1, keepdims=True) * units
    if units.shape[1] == 1:
        return collisions
    others = least * units + np.sqrt(1 - least ** 2) * unit_rows(away)
    for windows in range(collisions, MOST_WINDOWS):
        a, b = far_windows(units, windows), far_windows(others, windows)
        shared = (a[:, :, None] == b[:, None, :]).sum(axis=(1, 2))
        if (shared >= collisions).mean() >= recall:
            return windows
    return MOST_WINDOWS


def meeting_rule(sample: np.ndarray, vectors: int, least: float) -> tuple[int, int]:
    """The collisions to ask for and the windows to keep among so many ``vectors``.

    The share of near pairs that meet is the same for every number of collisions."""
    collisions, windows = COLLISIONS, windows_needed(sample, least)
    while collisions < MOST_COLLISIONS and vectors * comb(windows, collisions) ** 2 \
            > CHANCE_MEETINGS * comb(2 * LINES, collisions):
        more = windows_needed(sample, least, collisions + 1)
        if more == MOST_WINDOWS:
            break
        collisions, windows = collisions + 1, more
    return collisions, windows


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a symmetric matrix that join all it joins, fewer than its rows."""
    left, links = np.ones(len(linked), dtype=bool), []
    for start in range(len(linked)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            i = ahead.pop()
            new = np.nonzero(linked[i] & left)[0].tolist()
            left[new] = False
            links += [(i, j) for j in new]
            ahead += new
    return links


def compare(units: np.ndarray, windows: np.ndarray, copies: np.ndarray, parts: np.ndarray,
            last: int, collisions: int, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links among the vectors of one list: how many each vector has, and spanning ones.

    A pair that meets in several lists is counted in the one whose key of ``collisions``
    windows, which ends with window ``last``, has the pair's first shared ones. If the vectors come from two
    ``parts`` of a list, only pairs across them count here."""
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    # Vectors with the same windows so far share as many with any other.
    alike, of = np.unique(np.where(windows <= last, windows, -1), axis=0, return_inverse=True)
    known, place = np.unique(alike, return_inverse=True)
    held = np.zeros((len(alike), len(known)), dtype=np.float32)
    held[np.arange(len(alike))[:, None], place.reshape(alike.shape)] = 1
    held[:, known < 0] = 0
    counts_here = linked & ((held @ held.T)[of][:, of] == collisions)
    if parts.min() != parts.max():
        counts_here &= parts[:, None] != parts
    return counts_here @ copies, spanning_links(linked)


def vector_links(distinct: DataFrame, least: float) -> DataFrame:
    """Links between ``distinct`` vectors (``node``, ``embedding``, ``copies``).

    Returns rows of two kinds: ``src`` with ``found``, vectors linked to it that one task
    counted, and ``src`` with ``dst``, links that join all that are joined."""
    # About MEASURED vectors, or all if there are no more.
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("embedding"), F.lit(max(total, 1))) < MEASURED
    samples = distinct.where(chosen).select(F.col("embedding").cast("array<double>")
                                            .alias("embedding")).toPandas()["embedding"]
    rules = {size: meeting_rule(np.stack(found.to_numpy()), total, least)
             for size, found in samples.groupby(samples.map(len))}
    default = max(rules.values(), default=(COLLISIONS, COLLISIONS))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, found in batch.groupby(batch["embedding"].map(len)):
                units = unit_rows(np.stack(found["embedding"].to_numpy()).astype(float))
                collisions, kept = rules.get(size, default)
                windows = far_windows(units, kept)
                keys = np.stack([sum(windows[:, w].astype(np.int64) << 16 * k for k, w in enumerate(c))
                                 for c in combinations(range(kept), collisions)], axis=1)
                yield pd.DataFrame({"node": found["node"].to_numpy(), "size": size,
                                    "windows": list(windows), "keys": list(keys)})

    placed = distinct.select("node", "embedding").mapInPandas(
        place, "node long, size int, windows array<int>, keys array<long>").checkpoint()
    listed = placed.select("node", "size", F.explode("keys").alias("key"))
    crowded = listed.groupBy("size", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # A list of many vectors is cut into parts, and every two parts are compared somewhere.
    parts = F.ceil(F.col("members") / BLOCK)
    met = listed.join(crowded, ["size", "key"]) \
        .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))) \
        .select("node", "size", "key", "part", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high")).checkpoint()
    # Lists with the same first window go to one task as long as it can hold them, so that a
    # vector travels once for all of them.
    shards = met.count() // SHARD_ROWS + 1
    spread = F.lit(shards // LINES + 1)
    shard = F.pmod(F.xxhash64("size", "low", "high", F.col("key") % (1 << 16),
                              F.shiftright("key", 16) % spread), F.lit(shards))
    visits = met.groupBy(shard.alias("shard"), "node").agg(
        F.collect_list(F.struct("key", "low", "high", "part")).alias("lists")) \
        .select("shard", "node", *[F.col(f"lists.{c}").alias(c) for c in ("key", "low", "high", "part")])

    def verify(shard: pd.DataFrame) -> pd.DataFrame:
        sizes = shard["embedding"].map(len).to_numpy()
        of = np.repeat(np.arange(len(shard)), shard["key"].map(len))
        listed = np.stack([sizes[of], *(np.concatenate(shard[c].to_numpy()) for c in
                                        ("key", "low", "high"))])
        part, order = np.concatenate(shard["part"].to_numpy()), np.lexsort(listed)
        units = {size: unit_rows(np.stack(shard["embedding"][sizes == size].to_numpy()).astype(float))
                 for size in np.unique(sizes)}
        within = np.zeros(len(shard), dtype=np.int64)
        for size in units:
            within[sizes == size] = np.arange((sizes == size).sum())
        windows, nodes, copies = shard["windows"].to_numpy(), shard["node"].to_numpy(), \
            shard["copies"].to_numpy()
        turns = np.nonzero((np.diff(listed[:, order]) != 0).any(axis=0))[0] + 1
        links, counts = set(), np.zeros(len(shard), dtype=np.int64)
        for found in np.split(order, turns):
            if len(found) > 1:
                rows, (size, key) = of[found], listed[:2, found[0]].tolist()
                collisions, _ = rules.get(size, default)
                counted, joined = compare(
                    units[size][within[rows]], np.stack(windows[rows]), copies[rows], part[found],
                    key >> 16 * (collisions - 1), collisions, least)
                counts[rows] += counted
                links.update((int(nodes[rows[i]]), int(nodes[rows[j]])) for i, j in joined)
        rows = [(i, j, None) for i, j in links] + [
            (i, None, n) for i, n in zip(nodes.tolist(), counts.tolist()) if n]
        return pd.DataFrame(rows, columns=["src", "dst", "found"], dtype="Int64")

    return visits.join(distinct.select("node", "copies", "embedding"), "node") \
        .join(placed.select("node", "windows"), "node") \
        .groupBy("shard").applyInPandas(verify, "src long, dst long, found long")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links ``vectors`` (``vec_id``, ``embedding``) whose cosine is ``least`` or more.

    Returns for each input row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept``, true for one row of each
    component. Pairs below ``least`` are never linked; of those above, at least about
    ``RECALL`` are found, and nearly all that are closer. Vectors that are null, zero or hold
    a null or a number that isn't finite link with nothing, like rows without an id, which
    are kept. Vectors of different lengths never link. Equal vectors are compared once."""
    shared_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.expr(f"vec_id IS NOT NULL AND {USABLE}")
    # Ids may repeat, so each distinct vector gets a number of its own.
    distinct = rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")) \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    links = vector_links(distinct, least).checkpoint()
    counts = links.where("found IS NOT NULL").groupBy(F.col("src").alias("node")) \
        .agg(F.sum("found").alias("found"))
    labels = connected_components(None, links.where("dst IS NOT NULL").select("src", "dst").distinct())
    labelled = distinct.join(counts, "node", "left").join(labels, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    known = labelled.join(smallest, "component").select(
        "embedding", "component_id", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    compared = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    others = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))

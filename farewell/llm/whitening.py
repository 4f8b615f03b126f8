"""Whitens embedding vectors with an exactly counted covariance.

Entries become whole numbers. Each task packs the bits of its vectors into words, one
row of words for each dimension and bit. The product of two dimensions, summed over all
vectors, is then a weighted sum of the ones that their words have in common, so no
rounding happens before the eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.runtime import read_table, ship_package

# Steps to which an entry is rounded down, for each unit.
STEPS = 64
COMPONENTS = 32
# Entries must stay whole numbers in double precision.
USABLE = f"size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND abs(c) < {2 ** 53 // STEPS})"


class Whitening(NamedTuple):
    """What turns vectors of whole numbers into whitened components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of ``values`` (not negative)."""
    n, size = values.shape
    planes = max(int(values.max()).bit_length(), 1)
    words = np.zeros((planes, size, -(-n // 64)), dtype=np.uint64)
    for bit in range(planes):
        packed = np.packbits((values.T >> bit & 1).astype(bool), axis=1, bitorder="little")
        words[bit].view(np.uint8)[:, :packed.shape[1]] = packed
    # Pairs of bits with the same weight are counted together.
    counts = np.zeros((2 * planes - 1, size, size), dtype=np.int64)
    for bit in range(planes):
        for i in range(size):
            counts[bit:bit + planes, i] += np.bitwise_count(words[bit, i] & words).sum(
                axis=2, dtype=np.int64)
    return sum(c.astype(object) << weight for weight, c in enumerate(counts))


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * STEPS).astype(np.int64)


def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number, sums and cross-products of a task's vectors, for each vector length."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, vectors in batch["embedding"].groupby(batch["embedding"].map(len)):
            x = whole_numbers(vectors)
            least = x.min(axis=0)
            shifted, least = x - least, least.astype(object)
            sums = shifted.sum(axis=0).astype(object)
            crossed = cross_products(shifted) + np.outer(least, sums) + np.outer(sums, least) \
                + len(x) * np.outer(least, least)
            found = np.concatenate(([len(x)], sums + len(x) * least, crossed[np.triu_indices(size)]))
            totals[size] = totals.get(size, 0) + found
    for size, found in totals.items():
        yield pd.DataFrame({"size": size, "place": np.arange(len(found)),
                            "total": [Decimal(int(v)) for v in found]})


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Finds the whitening of usable ``vectors`` (``embedding``) of the commonest length.

    Only sums over all vectors reach the driver, about half as many as a vector has pairs
    of entries. Returns None if there are no vectors."""
    totals = vectors.select("embedding").mapInPandas(
        gather, "size int, place int, total decimal(38, 0)") \
        .groupBy("size", "place").agg(F.sum("total").alias("total")).toPandas()
    if totals.empty:
        return None
    size = max(zip(totals.loc[totals["place"] == 0, "total"], totals.loc[totals["place"] == 0, "size"]))[1]
    found = totals[totals["size"] == size].sort_values("place")["total"].map(int).to_numpy(dtype=object)
    n, sums = found[0], found[1:size + 1]
    crossed = np.zeros((size, size), dtype=object)
    crossed[np.triu_indices(size)] = found[size + 1:]
    crossed = np.triu(crossed) + np.triu(crossed, 1).T
    # Centred as whole numbers, then divided once.
    covariance = ((n * crossed - np.outer(sums, sums)) / n ** 2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = variances > trace * size * np.finfo(float).eps
    with np.errstate(invalid="ignore", divide="ignore"):
        directions = np.where(varied, axes / np.sqrt(np.abs(variances)), np.nan)
    kept = directions[:, varied]
    error = np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max(initial=0.0)
    explained = np.where(varied, variances, 0.0) / (trace or 1.0)
    return Whitening(int(n), sums, directions, explained, float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``vectors`` (``vec_id``, ``embedding``), a row for each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` vectors fitted,
    ``deviation`` (the sum over entries of ``(n * x - sum)**2``, null if it exceeds a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``, how far the
    whitened covariance is from the identity. Rows are left out if their vector is null or
    empty, holds a null, a number that isn't finite or one too large to be rounded
    exactly, or has another length than most (the longer, if tied). A component without
    variance has a null ``whitened``. Rows that repeat an id or a vector count each."""
    ship_package(vectors.sparkSession)
    usable = vectors.select("vec_id", "embedding").where(USABLE)
    fitted = fit(usable, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, "
                "explained double, identity_error double")
    n, size = fitted.n, len(fitted.sums)
    quotient = np.array([s // n for s in fitted.sums], dtype=np.int64)
    rest = np.array([s % n for s in fitted.sums], dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = whole_numbers(batch["embedding"]) - quotient
            centred = x - rest / n
            # Whole-number arithmetic wraps around, so a sum that fits is exact.
            deviation = ((x * n - rest) ** 2).sum(axis=1)
            fits = (centred ** 2).sum(axis=1) * float(n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].to_numpy(),
                "deviation": pd.Series(deviation, dtype="Int64").where(pd.Series(fits)),
                "whitened": list(centred @ fitted.directions)})

    shares = F.array(*[F.lit(float(v)) for v in fitted.explained])
    return usable.where(F.size("embedding") == size) \
        .mapInPandas(run, "vec_id long, deviation long, whitened array<double>") \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                "deviation", F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
                F.element_at(shares, F.col("place") + 1).alias("explained"),
                F.lit(fitted.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitened components of the whole ``embeddings`` table."""
    return whiten(read_table(spark, base_dir, "embeddings"))

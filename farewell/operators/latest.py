"""The current entry per key of an append-only, corrected log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per non-null key: the row with the largest ``order`` tuple.

    A grouped ``max`` over a struct led by the order columns, so rows are
    reduced map-side before the shuffle and a key with many corrections never
    has to be sorted in one task. ``order`` must be unique within a key for
    the result to be deterministic."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    cleaned = df.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) \
        if len(keys) > 1 else df.where(F.col(keys[0]).isNotNull())
    best = cleaned.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)

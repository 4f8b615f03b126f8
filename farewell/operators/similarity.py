"""Near-duplicate detection over sets with MinHash and banded LSH.

Each set gets ``bands * rows`` MinHash values computed in the JVM with
higher-order functions (no Python). Two sets become candidates when all
``rows`` values of some band agree, which happens with probability
``1 - (1 - J**rows)**bands`` for Jaccard similarity ``J``; candidates are
then checked exactly. Only sets that agree on a whole band meet, so no
group of unrelated sets is ever paired off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BANDS = 12
DEFAULT_ROWS = 4


def recall(similarity: float, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> float:
    """Probability that a pair with this Jaccard similarity becomes a candidate."""
    return 1 - (1 - similarity ** rows) ** bands


def minhash(items: F.Column, n: int) -> F.Column:
    """``n`` MinHash values of a non-empty array, one per seeded 64-bit hash."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.array_min(F.transform(items, lambda x: F.xxhash64(x, i))))


def similar_pairs(sets: DataFrame, key: str, items: str, threshold: float,
                  bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Pairs ``key_a < key_b`` of rows whose ``items`` arrays (distinct values)
    have Jaccard similarity at least ``threshold``, found by banded MinHash.
    Returns ``key_a``, ``key_b`` and the exact ``similarity``."""
    signed = sets.select(key, items, minhash(F.col(items), bands * rows).alias("_sig"))
    banded = signed.select(key, F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("_sig", b * rows + 1, rows)))).alias("_band"))
    banded = banded.distinct()
    left = banded.select(F.col(key).alias("key_a"), "_band")
    right = banded.select(F.col(key).alias("key_b"), "_band")
    candidates = left.join(right, "_band").where(F.col("key_a") < F.col("key_b")) \
        .select("key_a", "key_b").distinct()
    a = sets.select(F.col(key).alias("key_a"), F.col(items).alias("_a"))
    b = sets.select(F.col(key).alias("key_b"), F.col(items).alias("_b"))
    scored = candidates.join(a, "key_a").join(b, "key_b").select(
        "key_a", "key_b",
        (F.size(F.array_intersect("_a", "_b")) / F.size(F.array_union("_a", "_b")))
        .alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(threshold))

"""Deduplicate an ordered event log and number its events within groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewell.runtime import shared_dir

# Width, in positions of the order column, of the ranges a group is numbered
# in. A range holds at most this many rows when the order column is unique, so
# one task never sorts more than that, however large the group.
DEFAULT_SPAN = 1 << 20


def distinct_first(df: DataFrame, cols: list[str], order: str, name: str,
                   carry: list[str] = ()) -> DataFrame:
    """Distinct tuples of ``cols`` (nulls equal), each with the smallest
    ``order`` value at which it occurs, named ``name``, and that row's ``carry`` columns.

    A grouped ``min`` rather than ``dropDuplicates``: that keeps an arbitrary
    row, while this keeps the first position, and it pre-aggregates map-side
    so repeated lines collapse before the shuffle."""
    return df.groupBy(*cols).agg(F.min(order).alias(name),
                                 *[F.min_by(c, order).alias(c) for c in carry])


def sequence_within(df: DataFrame, keys: list[str], order: str, name: str,
                    span: int = DEFAULT_SPAN) -> DataFrame:
    """Numbers rows 1, 2, 3... within each group of ``keys`` by the integral
    column ``order``; the number is null when any key is null.

    A plain ``row_number`` window sorts a whole group in one task, which fails
    when one group holds a large share of all rows. Instead each group is cut
    into ranges of ``span`` order positions: rows are numbered within
    (group, range) in parallel, and the count of rows in earlier ranges of the
    group is added. The count table has one row per non-empty range, so it
    stays small next to the data and can be broadcast when AQE measures it so.
    """
    chunk = F.floor(F.col(order) / F.lit(span)).alias("_range")
    ranged = df.withColumn("_range", chunk)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order))) \
        .alias("l")
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n").alias("o")
    on = reduce(lambda a, b: a & b,
                [F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys + ["_range"]])
    joined = local.join(offsets, on, "inner")
    # Keys are read from both (equal) sides, so a filter on them that a later
    # join infers stays above this join instead of reaching only one branch;
    # both branches then keep one plan and share one scan and shuffle.
    key = {k: F.coalesce(F.col(f"l.{k}"), F.col(f"o.{k}")) for k in keys}
    any_null = reduce(lambda a, b: a | b, [key[k].isNull() for k in keys])
    number = F.when(any_null, F.lit(None)).otherwise(
        (F.col("l._local") + F.col("o._base")).cast("long"))
    out = [key[c].alias(c) if c in keys else F.col(f"l.{c}") for c in df.columns]
    return joined.select(*out, number.alias(name))


def global_row_number(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Numbers all rows 1, 2, ... by ``order`` without gathering them on one task.

    Rows are range-partitioned and sorted by ``order``; each row's place in
    its partition comes from ``monotonically_increasing_id``, and the counts
    of earlier partitions (one row per partition, so their number is bounded
    by the partition count) are added. The sorted rows are checkpointed first
    so the counts and the rows come from the same partitioning. Ties in
    ``order`` are broken arbitrarily."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_id")).checkpoint()
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_base") + F.col("_id") - F.col("_first") + 1)
                           .cast("long").alias(name))


def next_within(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                chunk: F.Column) -> DataFrame:
    """Adds ``name``: ``value`` of the next row of the same ``keys`` group in
    ``order`` (null for the last row).

    ``chunk`` must never decrease along ``order`` within a group (for example
    the day of a timestamp leading ``order``). Rows are ordered within
    (group, chunk) in parallel, so a group with very many rows is spread over
    many tasks; the last row of a chunk takes the first value of the group's
    next chunk, from a table of one row per (group, chunk)."""
    chunked = df.withColumn("_chunk", chunk)
    local = chunked.withColumn(
        "_next", F.lead(value).over(Window.partitionBy(*keys, "_chunk").orderBy(*order))) \
        .alias("l")
    firsts = chunked.groupBy(*keys, "_chunk").agg(
        F.min(F.struct(*order, F.col(value).alias("_v"))).alias("_first"))
    after = firsts.withColumn("_after", F.lead("_first._v").over(
        Window.partitionBy(*keys).orderBy("_chunk"))).drop("_first").alias("o")
    on = reduce(lambda a, b: a & b,
                [F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys + ["_chunk"]])
    joined = local.join(after, on, "inner")
    # Keys from both sides, as in sequence_within, so both branches keep one plan.
    out = [F.coalesce(F.col(f"l.{c}"), F.col(f"o.{c}")).alias(c) if c in keys
           else F.col(f"l.{c}") for c in df.columns]
    return joined.select(*out, F.coalesce(F.col("l._next"), F.col("o._after")).alias(name))

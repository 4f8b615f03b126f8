"""Joins rows to the newest fact at their time, without a key that is equal on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewell.runtime import shared_dir


def newest_before(rows: DataFrame, facts: DataFrame, at: str, name: str) -> DataFrame:
    """``rows`` with ``name``, a struct of the ``facts`` row whose ``at`` is the largest below
    their own, or null. Both have the column ``at``; of facts with the same one, the
    largest in the order of the columns counts.

    Each time is looked up once, however many rows have it. Times are cut into ranges
    that are filled up in parallel, each from its own facts and the last one of the ranges
    before it."""
    shared_dir(rows.sparkSession)
    # With the time in front, the largest fact is the newest.
    fact = F.struct(at, *[c for c in facts.columns if c != at])
    known = facts.where(F.col(at).isNotNull()).groupBy(at).agg(F.max(fact).alias("_fact"))
    asked = rows.where(F.col(at).isNotNull()).select(at).distinct()
    times = known.join(asked.withColumn("_asked", F.lit(True)), at, "full")
    # Checkpointed, so that a time stays in its range.
    ranged = times.repartitionByRange(at).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_range").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_range").agg(F.max("_fact").alias("_end")).withColumn(
        "_earlier", F.max("_end").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
    # One row for each range, whose number is that of the partitions.
    found = ranged.withColumn("_own", F.max("_fact").over(before)).where("_asked") \
        .join(F.broadcast(ends.select("_range", "_earlier")), "_range") \
        .select(at, F.coalesce("_own", "_earlier").alias(name))
    return rows.join(found, at, "left")

"""The numbered elimination lookup, extended as new vote-log lines arrive.

A batch's US eliminations that were not numbered before are numbered after the
largest number already given in their season, in order of their first line, and
appended; earlier numbers never change, and repeated or late-resent lines add
nothing. Files may arrive in any order: what counts as new is decided by comparing
with the eliminations already numbered, of which there is one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farewell.operators import enrich, sequence_within
from farewell.plans import schemas
from farewell.plans.lookup import BIOGRAPHY, ELIMINATION, LOOKUP_COLUMNS, ORDER_COLUMNS
from farewell.streaming.common import file_stream, read_epochs, write_epoch

_NUMBERED_DDL = ("season STRING, season_name STRING, episode STRING, voted_out STRING, "
                 "voted_out_id STRING, version STRING, vote BIGINT")


def extend_lookup(new: DataFrame, tops: DataFrame) -> DataFrame:
    """Numbers newly seen eliminations per season after the season's ``top``."""
    ranked = sequence_within(new, ["season"], "first_line", "_rank")
    numbered = ranked.join(tops, "season", "left").withColumn(
        "vote", F.col("_rank") + F.coalesce(F.col("top"), F.lit(0)))
    return numbered.select(*ORDER_COLUMNS)


def start_lookup_stream(spark: SparkSession, source: str, details: DataFrame, table: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        version: str = "US", available_now: bool = True) -> StreamingQuery:
    """Streams vote-log files (named in line order) into the numbered
    eliminations (``{table}/eliminations``) and the lookup (``{table}/lookup``).

    Batch N reads only what earlier epochs numbered, so a replayed batch numbers
    the same eliminations again and overwrites its own epoch."""
    lines = file_stream(spark, source, schemas.struct(schemas.VOTE_HISTORY), files_per_batch)
    seen = lines.where(F.col("version") == F.lit(version)).groupBy(*ELIMINATION).agg(
        F.min("line_no").alias("first_line"))
    root = table.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        numbered = read_epochs(spark, f"{root}/eliminations", schemas.struct(_NUMBERED_DDL),
                               required=epoch_id > 0).where(F.col("epoch") < epoch_id)
        known = numbered.select(*[F.col(c).alias(f"_{c}") for c in ELIMINATION])
        new = batch.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ELIMINATION],
                         "left_anti")
        tops = numbered.groupBy("season").agg(F.max("vote").alias("top"))
        write_epoch(extend_lookup(new, tops), f"{root}/eliminations", epoch_id)
        added = spark.read.parquet(f"{root}/eliminations/epoch={epoch_id}")
        write_epoch(enrich(added.drop("first_line"), details.select(*BIOGRAPHY),
                           "voted_out_id", "castaway_id").select(*LOOKUP_COLUMNS),
                    f"{root}/lookup", epoch_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_incremental_lookup(spark: SparkSession, table: str) -> DataFrame:
    """The lookup built so far."""
    return read_epochs(spark, f"{table.rstrip('/')}/lookup",
                       schemas.struct(schemas.LOOKUP)).drop("epoch")

"""Monitoring streams over sheet entries: daily counts, and scores in
event-time windows with a lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farewell.functions import decode_flag, flag_score
from farewell.functions.time import utc_date
from farewell.plans import schemas
from farewell.plans.reactions import SCORED_FLAGS
from farewell.streaming.common import file_stream, read_epochs, write_epoch

_KEY_DAYS = "season long, vote long, entry_day date, entries long"


def start_daily_entries_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Streams sheet files into the number of entries of each sheet key and UTC day. Each
    batch writes the numbers that it changed; :func:`read_daily_entries` adds them up by
    day. Late rows are never dropped."""
    sheet = file_stream(spark, source, schemas.struct(schemas.REACTION_SHEET), files_per_batch)
    counts = sheet.groupBy("season", "vote", utc_date("entered_at").alias("entry_day")) \
        .agg(F.count(F.lit(1)).alias("entries"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table, epoch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_entries(spark: SparkSession, table: str) -> DataFrame:
    """Per UTC day: entries, distinct keys entered and corrections. Every entry of a key but
    its earliest, which is on its first day, is a correction; rows with a null key count as
    entries only."""
    key = ["season", "vote"]
    # Numbers of entries only grow, so the largest is the newest.
    days = read_epochs(spark, table, schemas.struct(_KEY_DAYS)).groupBy(*key, "entry_day") \
        .agg(F.max("entries").alias("entries"))
    has_key = F.col("season").isNotNull() & F.col("vote").isNotNull()
    first = F.col("entry_day") == F.min("entry_day").over(Window.partitionBy(*key))
    return days.select("entry_day", "entries", has_key.cast("long").alias("keys"),
                       F.when(has_key, F.col("entries") - first.cast("long")).otherwise(0).alias("corrections")) \
        .groupBy("entry_day").agg(F.sum("entries").alias("entries"), F.sum("keys").alias("distinct_keys"),
                                  F.sum("corrections").alias("corrections"))


def start_windowed_scores_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 window: str = "7 days", lateness: str = "30 days",
                                 files_per_batch: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Streams sheet files into per-window entry counts and mean scores by
    ``entered_at``. The watermark trails the newest entry seen by
    ``lateness``; an entry behind it is dropped (Spark applies a batch's
    watermark to input from the next batch but one, and never drops an entry
    within the bound). Each batch writes the windows that it changed, open ones
    included, so :func:`read_windowed_scores` never lacks the newest entries."""
    sheet = file_stream(spark, source, schemas.struct(schemas.REACTION_SHEET), files_per_batch)
    scored = sheet.withColumn("ack_score", flag_score([decode_flag(c) for c in SCORED_FLAGS]))
    windows = scored.withWatermark("entered_at", lateness).groupBy(
        F.window("entered_at", window)).agg(
        F.count(F.lit(1)).alias("entries"), F.avg("ack_score").alias("mean_ack_score"))
    out = windows.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "entries", "mean_ack_score")

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table, epoch_id)

    writer = out.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_windowed_scores(spark: SparkSession, table: str) -> DataFrame:
    """All windows, each as its last change left it."""
    written = read_epochs(spark, table, schemas.struct(
        "window_start timestamp, window_end timestamp, entries long, mean_ack_score double"))
    return written.groupBy("window_start", "window_end").agg(
        F.max_by("entries", "epoch").alias("entries"),
        F.max_by("mean_ack_score", "epoch").alias("mean_ack_score"))

"""Coding sessions: how long and how much each coder works in one go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farewell.functions import strip_whitespace
from farewell.plans import schemas
from farewell.plans.sql import strip_ws
from farewell.streaming.common import file_stream, read_epochs, write_epoch

DEFAULT_GAP_HOURS = 2.0
SESSION = "coder string, started timestamp, ended timestamp, entries long"


def merge_sessions(parts: DataFrame, gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """Joins ``parts`` of sessions (``coder``, ``started``, ``ended``, ``entries``) of one
    coder that are less than ``gap_hours`` apart.

    All that begins within one slot as long as the gap is one session anyway and is added
    up first, so a coder with very many entries has only a few rows a day to put in order.
    Parts can come in any order and be merged again with later ones."""
    gap = int(gap_hours * 3_600_000_000)
    slots = parts.groupBy("coder", F.floor(F.unix_micros("started") / F.lit(gap)).alias("_slot")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("entries").alias("entries"))
    in_order = Window.partitionBy("coder").orderBy("started")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart: Column = F.unix_micros("started") - F.unix_micros(before) >= gap
    return slots.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("_session", F.sum("_new").over(in_order)) \
        .groupBy("coder", "_session").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            F.sum("entries").cast("long").alias("entries")).drop("_session")


def entry_sessions(sheet: DataFrame, gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """The sessions in ``sheet``. Coders are compared without outer white space and case;
    entries without a coder belong to a coder of their own."""
    return merge_sessions(sheet.select(
        F.lower(strip_whitespace("coder")).alias("coder"), F.col("entered_at").alias("started"),
        F.col("entered_at").alias("ended"), F.lit(1).alias("entries")), gap_hours)


def start_sessions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          gap_hours: float = DEFAULT_GAP_HOURS, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Streams sheet files into sessions. Each batch writes the sessions among its own
    entries; :func:`read_sessions` joins those that go on from batch to batch. So no entry
    is too late, and the newest session is there before it ends."""
    sheet = file_stream(spark, source, schemas.struct(schemas.REACTION_SHEET), files_per_batch)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(entry_sessions(batch, gap_hours), table, epoch_id)

    writer = sheet.select("coder", "entered_at").writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sessions(spark: SparkSession, table: str, gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """All sessions so far: ``coder``, ``started``, ``ended`` and ``entries``."""
    return merge_sessions(read_epochs(spark, table, schemas.struct(SESSION)).drop("epoch"), gap_hours)


CODING_SESSIONS_SQL = f"""
WITH e AS (SELECT lower({strip_ws('coder')}) AS coder, entered_at FROM reaction_sheet),
s AS (SELECT *, coalesce(date_diff('microsecond', lag(entered_at) OVER w, entered_at)
                         >= {int(DEFAULT_GAP_HOURS * 3_600_000_000)}, true) AS fresh
      FROM e WINDOW w AS (PARTITION BY coder ORDER BY entered_at)),
n AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY coder ORDER BY entered_at
                                              ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT coder, min(entered_at) AS started, max(entered_at) AS ended, count(*) AS entries
FROM n GROUP BY coder, session"""

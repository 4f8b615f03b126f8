"""Scored reactions and season means kept current while sheet entries stream in.

Only the latest entry of each (season, vote) counts (ties to the larger
sheet_row), whatever order entries arrive in, and late entries are never
dropped, so the streams keep per-key state without a watermark (use the
RocksDB state store for large key counts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farewell.functions import decode_flag, flag_score, numeric_value
from farewell.plans import schemas
from farewell.runtime import ship_package
from farewell.plans.reactions import REACTION_COLUMNS, SCORED_FLAGS, score_reactions
from farewell.streaming.common import file_stream, read_epochs, write_epoch

KEY = ["season", "vote"]
_VERSION = ["entered_at", "sheet_row"]
# Sheet key and entry version stored beside each scored row.
_CARRY = ["_key_season", "_key_vote", "_entered_at", "_sheet_row"]


def start_reactions_stream(spark: SparkSession, source: str, lookup: DataFrame, table: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Streams sheet files from ``source`` into the current-reactions table.

    A streaming aggregation keeps, per key, the entry with the largest
    (entered_at, sheet_row); each micro-batch emits the keys it changed, and
    those are scored against ``lookup`` (a fixed table) and written as the
    batch's epoch of ``table``."""
    sheet = file_stream(spark, source, schemas.struct(schemas.REACTION_SHEET), files_per_batch)
    rest = [c for c in sheet.columns if c not in KEY + _VERSION]
    latest = sheet.where(F.col("season").isNotNull() & F.col("vote").isNotNull()) \
        .groupBy(*KEY).agg(F.max(F.struct(*_VERSION, *rest)).alias("_e"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        entries = batch.select(*KEY, *[F.col(f"_e.{c}").alias(c) for c in _VERSION + rest])
        tagged = entries.withColumns({
            "_key_season": F.col("season"), "_key_vote": F.col("vote"),
            "_entered_at": F.col("entered_at"), "_sheet_row": F.col("sheet_row")})
        write_epoch(score_reactions(tagged, lookup, carry=_CARRY), table, epoch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_reactions(spark: SparkSession, table: str) -> DataFrame:
    """The current reactions: per sheet key, the rows of its latest entry."""
    ddl = schemas.REACTIONS + (", _key_season BIGINT, _key_vote BIGINT, _entered_at TIMESTAMP,"
                               " _sheet_row BIGINT")
    rows = read_epochs(spark, table, schemas.struct(ddl))
    # A key is written again whenever it receives entries, even if its latest
    # entry stays the same, so take one epoch: the last holding the newest entry.
    version = F.struct("_entered_at", "_sheet_row", "epoch")
    newest = rows.groupBy("_key_season", "_key_vote").agg(F.max(version).alias("_newest"))
    current = rows.join(newest, ["_key_season", "_key_vote"], "inner").where(
        version == F.col("_newest"))
    return current.select(*REACTION_COLUMNS)


_DELTA_SCHEMA = "season long, d_sum long, d_count long"
# Sheet keys share this many states: a call for each key would take far longer than its work.
KEY_GROUPS = 1 << 9
# The current entry of each key of a group, as 64-bit integers in the order of _ENTRY.
_STATE_SCHEMA = "entries binary"
_ENTRY = [*KEY, "entered_us", "sheet_row", "ack_score", "matches"]


def _season_deltas(group: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
    """For a group of sheet keys: the changes that newer entries make to their
    seasons' score sums and row counts (the old entries' shares are taken back)."""
    old = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(_ENTRY))
    rows = np.concatenate([*[pdf[_ENTRY].to_numpy(np.int64) for pdf in batches], old])
    # An entry that is already held stays when it is delivered again, so it sorts last.
    held = np.arange(len(rows)) >= len(rows) - len(old)
    season, vote, entered, sheet_row = rows.T[:4]
    rows = rows[np.lexsort((held, sheet_row, entered, vote, season))]
    current = rows[np.append((rows[1:, :2] != rows[:-1, :2]).any(axis=1), True)[:len(rows)]]
    state.update((current.tobytes(),))
    seasons, place = np.unique(np.concatenate([current[:, 0], old[:, 0]]), return_inverse=True)
    score, matches = np.concatenate([current[:, 4:], old[:, 4:] * [1, -1]]).T
    changes = np.zeros((2, len(seasons)), np.int64)
    np.add.at(changes[0], place, score * matches)
    np.add.at(changes[1], place, matches)
    yield pd.DataFrame({"season": seasons, "d_sum": changes[0], "d_count": changes[1]})[changes.any(axis=0)]


def start_season_scores_stream(spark: SparkSession, source: str, lookup: DataFrame, table: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Streams sheet files into per-season score changes.

    Each entry is matched to the number of lookup rows of its key (a fixed,
    pre-aggregated table, so the stream-static join never multiplies rows);
    state remembers each key's current entry and its contribution, and a newer
    entry emits the difference. Each batch's changes are one epoch of
    ``table``; :func:`read_season_scores` adds them up."""
    ship_package(spark)
    sheet = file_stream(spark, source, schemas.struct(schemas.REACTION_SHEET), files_per_batch)
    matches = lookup.groupBy(numeric_value("season").alias("_s"), F.col("vote").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("matches"))
    scored = sheet.where(F.col("season").isNotNull() & F.col("vote").isNotNull()).select(
        "season", "vote", "sheet_row", F.unix_micros("entered_at").alias("entered_us"),
        flag_score([decode_flag(c) for c in SCORED_FLAGS]).alias("ack_score"))
    joined = scored.join(matches, (F.col("season").cast("double") == F.col("_s"))
                         & (F.col("vote") == F.col("_v")), "inner") \
        .drop("_s", "_v").fillna(-1 << 63, ["entered_us", "sheet_row"]) \
        .withColumn("group", F.pmod(F.hash(*KEY), F.lit(KEY_GROUPS)))
    deltas = joined.groupBy("group").applyInPandasWithState(
        _season_deltas, _DELTA_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy("season").agg(F.sum("d_sum").alias("d_sum"),
                                                F.sum("d_count").alias("d_count")),
                    table, epoch_id)

    writer = deltas.writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_season_scores(spark: SparkSession, table: str) -> DataFrame:
    """Per season: reactions, score sum and mean, from the stored changes."""
    changes = read_epochs(spark, table, schemas.struct(_DELTA_SCHEMA))
    totals = changes.groupBy("season").agg(F.sum("d_count").cast("long").alias("reactions"),
                                           F.sum("d_sum").cast("long").alias("score_sum"))
    return totals.where(F.col("reactions") > 0).withColumn(
        "mean_ack_score", F.col("score_sum") / F.col("reactions"))

"""Candidates for repeated passages, found without comparing whole texts.

A passage repeats if a window of ``width`` symbols (words or bytes) occurs twice.
Each window is named by its anchor: of the short grams in it, the one with the
smallest hash, leftmost if tied. Equal windows have equal anchors, and
neighbouring windows mostly share one, so a text has few anchors. Only anchors
that occur more than once lead to an exact comparison; :func:`cut_segments`
gives the text around them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewell.runtime import shared_dir, ship_package

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 28
# Symbols looked at together; longer texts are taken in overlapping parts.
PART = 1 << 20
# Anchors in more documents than this are compared window by window instead.
MAX_GROUP = 50_000


class Unit(NamedTuple):
    """How a text is cut into symbols: ``symbols`` gives their 64-bit values."""

    symbols: Callable[[bytes], np.ndarray]
    width: int
    gram: int


class Runs(NamedTuple):
    """Consecutive windows with one anchor: its key and place, first and last window."""

    key: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Mixed hashes of all runs of ``gram`` symbols (a power of two)."""
    hashes, size = symbols, 1
    while size < gram:
        hashes = hashes[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from minima within blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def anchor_runs(symbols: np.ndarray, width: int, gram: int) -> Runs:
    """The anchors of all windows of ``width`` symbols."""
    parts = []
    for begin in range(0, max(len(symbols) - width + 1, 0), PART):
        hashes = gram_hashes(symbols[begin:begin + PART + width - 1], gram)
        shift = np.uint64(PLACE_BITS)
        ranked = hashes >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
        place = (sliding_min(ranked, width - gram + 1)
                 & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        turns = np.nonzero(np.diff(place))[0] + 1
        first = np.concatenate(([0], turns))
        last = np.concatenate((turns - 1, [len(place) - 1]))
        anchor = place[first]
        parts.append((hashes[anchor].view(np.int64), anchor + begin, first + begin, last + begin))
    if not parts:
        return Runs(*[np.empty(0, dtype=np.int64)] * 4)
    return Runs(*map(np.concatenate, zip(*parts)))


def repeated_anchors(docs: DataFrame, unit: Unit, repeats: Column) -> DataFrame:
    """Each document with its anchors that may repeat: ``doc_id``, ``keys``, ``hot``.

    ``repeats`` decides by the columns ``first_doc``, ``last_doc`` and ``times`` of an
    anchor. ``hot`` are the anchors in over ``MAX_GROUP`` documents."""
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchor_runs(unit.symbols(to_bytes(t)), unit.width, unit.gram).key,
                               return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({
                "key": np.concatenate([k for k, _ in found] or [np.empty(0, np.int64)]),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(k) for k, _ in found]),
                "n": np.concatenate([n for _, n in found] or [np.empty(0, np.int64)])})

    keys = docs.mapInPandas(run, "key long, doc_id long, n long").checkpoint()
    repeated = keys.groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        F.sum("n").alias("times"), F.count(F.lit(1)).alias("docs")).where(repeats) \
        .select("key", (F.col("docs") > MAX_GROUP).alias("hot"))
    return keys.join(repeated, "key").groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("hot"), F.col("key"))).alias("keys"),
        F.collect_list(F.when(F.col("hot"), F.col("key"))).alias("hot")).checkpoint()


def chosen_runs(symbols: np.ndarray, unit: Unit, keys: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Key, anchor, first and last window of the runs whose key is in ``keys``."""
    runs = anchor_runs(symbols, unit.width, unit.gram)
    yield from zip(*(a[np.isin(runs.key, keys)].tolist() for a in runs))


def common_windows(docs: DataFrame, anchors: DataFrame, unit: Unit, repeats: Column) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``end``) of repeated windows at hot anchors.

    One anchor may stand in a large share of all documents. Its windows are told
    apart by a digest of their symbols instead, counted with partial aggregation
    before any shuffle, so no task gathers the anchor's documents. ``repeats``
    decides by ``first_doc``, ``times`` and the document's own ``doc_id``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, keys in zip(batch["doc_id"], batch["text"], batch["hot"]):
                symbols = unit.symbols(to_bytes(text))
                for _, _, first, last in chosen_runs(symbols, unit, keys):
                    rows += [(doc_id, x, hashlib.blake2b(symbols[x:x + unit.width].tobytes(),
                                                         digest_size=16).digest())
                             for x in range(first, last + 1)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "digest"])

    windows = docs.join(anchors.where(F.size("hot") > 0), "doc_id") \
        .mapInPandas(run, "doc_id long, start long, digest binary").checkpoint()
    counted = windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc"),
                                            F.count(F.lit(1)).alias("times"))
    return windows.join(counted, "digest").where(repeats) \
        .select("doc_id", "start", (F.col("start") + unit.width).alias("end"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans, in order, that cover what ``spans`` cover; touching ones join."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with an array column ``spans`` of ``start`` and ``end``, null if none."""
    listed = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(listed, "doc_id", "left")

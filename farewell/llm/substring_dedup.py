"""Removes passages of 50 words or more that an earlier document already holds.

Passages that may repeat are dealt to shards by their anchors, so equal windows
meet in one shard. Each shard builds a compressed full-text index of its distinct
passages: the Burrows-Wheeler transform of the words in a wavelet matrix of
packed bits. The documents' passages then stream through it by backward search,
one word further left in each step for all of them at once. The index rows of a
window give the smallest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm.repeats import (
    Unit, chosen_runs, common_windows, merge_spans, repeated_anchors, to_bytes, with_spans,
)
from farewell.runtime import read_table, ship_package

WINDOW_WORDS = 50
GRAM_WORDS = 4
SHARD_ANCHORS = 30_000


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.array([xxhash.xxh64_intdigest(w) for w in data.split()], dtype=np.uint64)


class BitRank:
    """Packed bits that count the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words)
        self.before = np.concatenate(([0], np.cumsum(counts[:-1], dtype=np.int64))).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low).astype(np.int64)


class FullTextIndex:
    """Backward search over texts of small positive integers, each ended by a 0.

    Patterns have up to ``width`` symbols. Rows are the suffixes in order of their
    first ``width + 1`` symbols, which is as far as a search looks."""

    def __init__(self, text: np.ndarray, width: int):
        rank, size = text, 1
        while size * 2 <= width:
            rank = np.unique(self._pair(rank, size), return_inverse=True)[1]
            size *= 2
        self.suffixes = np.argsort(self._pair(rank, width + 1 - size), kind="stable")
        column = text[self.suffixes - 1]
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            bits = (column >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(bits)))
            column = np.concatenate((column[~bits], column[bits]))
        starts = np.nonzero(np.diff(column, prepend=-1))[0]
        self.run = np.zeros(len(self.first_row), dtype=np.int64)
        self.run[column[starts]] = starts
        # Rows that agree in ``width`` symbols form a block.
        same = self._pair(rank, width - size)[self.suffixes]
        self.block_start = np.nonzero(np.diff(same, prepend=-1))[0]
        self.block = np.repeat(np.arange(len(self.block_start)),
                               np.diff(self.block_start, append=len(text)))

    @staticmethod
    def _pair(rank: np.ndarray, ahead: int) -> np.ndarray:
        """Orders positions by their rank, then by the rank ``ahead`` symbols further."""
        after = np.zeros_like(rank)
        after[:len(rank) - ahead] = rank[ahead:]
        return rank * (int(rank.max()) + 1) + after

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) \
            -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with ``symbol`` and then the pattern of the rows [low, high)."""
        for bit, level in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = level.ones(low), level.ones(high)
            low = np.where(one, level.zeros + a, low - a)
            high = np.where(one, level.zeros + b, high - b)
        shift = self.first_row[symbol] - self.run[symbol]
        return low + shift, high + shift


def first_holders(passages: list[np.ndarray], docs: np.ndarray, width: int) -> list[np.ndarray]:
    """For each window of ``width`` words of each passage, the smallest of ``docs``
    (one for each passage) whose passage holds the window.

    All passages are searched together from their ends. A pattern that grows past
    ``width`` words is cut back to them by taking its rows' whole block."""
    lengths = np.array([len(p) for p in passages])
    ends = np.cumsum(lengths + 1) - 1
    text = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[ends] = False
    text[inside] = np.unique(np.concatenate(passages), return_inverse=True)[1] + 1
    index = FullTextIndex(text, width)
    smallest = np.minimum.reduceat(np.repeat(docs, lengths + 1)[index.suffixes], index.block_start)
    holder = np.zeros(len(text), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    ends_by_length, lengths_left = ends[order], lengths[order]
    low, high = np.zeros(len(order), dtype=np.int64), np.full(len(order), len(text))
    for step in range(1, int(lengths.max()) + 1):
        active = int(np.searchsorted(-lengths_left, -step, side="right"))
        at = ends_by_length[:active] - step
        low, high = index.extend(text[at], low[:active], high[:active])
        if step >= width:
            block = index.block[low]
            holder[at] = smallest[block]
            low = index.block_start[block]
            high = np.append(index.block_start, len(text))[block + 1]
    return [holder[e - n:e - width + 1] for e, n in zip(ends, lengths)]


def shard_spans(shard: pd.DataFrame, width: int) -> pd.DataFrame:
    """Spans of the windows in a shard that a document with a smaller id holds too."""
    known: dict[bytes, int] = {}
    of = np.array([known.setdefault(p, len(known)) for p in shard["words"]])
    docs = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(docs, of, shard["doc_id"].to_numpy())
    holders = first_holders([word_hashes(p) for p in known], docs, width)
    rows = []
    for doc_id, starts, k in zip(shard["doc_id"], shard["starts"], of):
        edges = np.diff((holders[k] < doc_id).astype(np.int8), prepend=0, append=0)
        for a, b in zip(np.nonzero(edges > 0)[0].tolist(), np.nonzero(edges < 0)[0].tolist()):
            rows += [(doc_id, s + a, s + b + width - 1) for s in starts.tolist()]
    return pd.DataFrame(rows, columns=["doc_id", "start", "end"])


def repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words (``doc_id``, ``start``, ``end``) under windows of ``width`` words
    that also start in a document with a smaller id. Spans may overlap. Rows without
    an id neither give nor get spans; rows that repeat an id count as one document."""
    unit = Unit(word_hashes, width, GRAM_WORDS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .where("doc_id IS NOT NULL")
    anchors = repeated_anchors(texts, unit, F.col("first_doc") < F.col("last_doc"))
    size = anchors.agg(F.sum(F.size("keys")).alias("keys"), F.sum(F.size("hot")).alias("hot")).first()
    shards = (size["keys"] or 0) // SHARD_ANCHORS + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, keys in zip(batch["doc_id"], batch["text"], batch["keys"]):
                data = to_bytes(text)
                words = data.split()
                passages: dict[tuple[int, bytes], list[int]] = {}
                for key, _, first, last in chosen_runs(word_hashes(data), unit, keys):
                    passage = b" ".join(words[first:last + width])
                    passages.setdefault((key % shards, passage), []).append(first)
                rows += [(shard, doc_id, starts, p) for (shard, p), starts in passages.items()]
            yield pd.DataFrame(rows, columns=["shard", "doc_id", "starts", "words"])

    spans = texts.join(anchors.where(F.size("keys") > 0), "doc_id") \
        .mapInPandas(cut, "shard long, doc_id long, starts array<long>, words binary") \
        .groupBy("shard").applyInPandas(lambda s: shard_spans(s, width),
                                        "doc_id long, start long, end long")
    if size["hot"]:
        spans = spans.unionByName(
            common_windows(texts, anchors, unit, F.col("first_doc") < F.col("doc_id")))
    return spans


def without_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Takes every word of :func:`repeated_passages` out of its text.

    Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words that stay, joined by single blanks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = to_bytes(text).split()
                kept, last = [], 0
                for start, end in merge_spans([(s["start"], s["end"]) for s in spans]
                                              if spans is not None else []):
                    kept += words[last:start]
                    last = end
                kept += words[last:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(texts, repeated_passages(docs, width)).mapInPandas(
        run, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the digest of what stays of every text in ``documents``."""
    return without_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

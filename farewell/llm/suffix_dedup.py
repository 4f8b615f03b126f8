"""Removes strings of 400 bytes or more that occur more than once in the corpus.

A distributed merge sort of suffixes: tasks cut out the text around anchors that
repeat, sort what follows each anchor, and send the sorted runs front-coded, each
suffix without the prefix it shares with the one before. A shard merges its runs
with a loser tree that knows how much every head shares with the last output, so no
known prefix is compared again. In the merged order the longest matches of a suffix
are its neighbours; the text before the anchors tells how far they reach back.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm.repeats import (
    Unit, chosen_runs, common_windows, merge_spans, repeated_anchors, to_bytes, with_spans,
)
from farewell.runtime import read_table, ship_package

WINDOW_BYTES = 400
GRAM_BYTES = 32
SHARD_ANCHORS = 60_000
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


class Suffix(NamedTuple):
    """Text from an anchor on, text before it backwards, and where it stands."""

    right: bytes
    left: bytes
    doc_id: int
    anchors: list[int]


def byte_symbols(data: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merges sorted runs of (bytes shared with the one before, suffix) into one.

    Each loser in the tree keeps the length it shares with the suffix that beat it.
    Of two heads, the one that shares more with the last output is smaller; bytes
    are compared only if both share the same length, and only behind it."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[Suffix | None] = [None] * size
    shared = [-1] * size
    losers: list[int | None] = [None] * size

    def advance(i: int) -> None:
        shared[i], heads[i] = next(runs[i], (-1, None)) if i < len(runs) else (-1, None)

    def play(player: int) -> int | None:
        node = (player + size) >> 1
        while node:
            other = losers[node]
            if other is None:
                losers[node] = player
                return None
            beaten = shared[player] < shared[other]
            if shared[player] == shared[other] >= 0:
                a, b = heads[player].right, heads[other].right
                n = common(a, b, shared[player])
                beaten = a[n:n + 1] > b[n:n + 1]
                shared[player if beaten else other] = n
            if beaten:
                losers[node], player = player, other
            node >>= 1
        return player

    winner = None
    for i in range(size):
        advance(i)
        winner = play(i)
    while heads[winner] is not None:
        yield shared[winner], heads[winner]
        advance(winner)
        winner = play(winner)


def reaches(shared: list[int], lefts: list[bytes], width: int) -> list[tuple[int, int]]:
    """How far repeated strings of ``width`` bytes reach before and behind each anchor.

    The suffixes come in sorted order; ``shared[i]`` is what suffix ``i`` has in common
    with the one before. All strings around an anchor hold it, so together they cover
    one stretch. Suffixes are joined by the length their left sides share, longest
    first: among those joined, the nearest in order match furthest to the right. The
    smaller set is put into the larger, so each suffix moves a logarithmic number of
    times."""
    n = len(lefts)
    back, ahead = [0] * n, [0] * n
    minima = [np.array(shared)]
    while 1 << len(minima) <= n:
        half = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))

    def match(i: int, j: int) -> int:
        level = (j - i).bit_length() - 1
        return int(min(minima[level][i + 1], minima[level][j + 1 - (1 << level)]))

    order = sorted(range(n), key=lefts.__getitem__)
    joins = sorted(((common(lefts[a], lefts[b]), k) for k, (a, b) in enumerate(pairwise(order))),
                   reverse=True)
    members = [[i] for i in order]
    root = list(range(n))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for left, k in joins:
        small, large = sorted((find(k), find(k + 1)), key=lambda r: len(members[r]))
        into = members[large]
        for i in members[small]:
            at = bisect_left(into, i)
            for j in into[max(at - 1, 0):at + 1]:
                right = match(min(i, j), max(i, j))
                if left + right >= width:
                    for x in (i, j):
                        back[x], ahead[x] = max(back[x], left), max(ahead[x], right)
            into.insert(at, i)
        members[small], root[small] = [], large
    return list(zip(back, ahead))


def front_code(suffixes: Iterable[Suffix]) -> dict[str, list]:
    """A sorted run as columns; ``rest`` leaves out the ``shared`` prefix."""
    run: dict[str, list] = {"shared": [], "rest": [], "before": [], "doc_ids": [], "anchors": []}
    last = b""
    for right, left, doc_id, anchors in sorted(suffixes):
        n = common(last, right)
        for column, value in zip(run.values(), (n, right[n:], left, doc_id, anchors)):
            column.append(value)
        last = right
    return run


def read_run(row: tuple) -> Iterator[tuple[int, Suffix]]:
    """The inverse of :func:`front_code`."""
    last = b""
    for n, rest, left, doc_id, anchors in zip(*row):
        last = last[:n] + rest
        yield int(n), Suffix(last, left, int(doc_id), anchors.tolist())


def shard_spans(shard: pd.DataFrame, width: int) -> pd.DataFrame:
    """Spans of repeated strings from the sorted runs of one shard."""
    runs = [read_run(r) for r in zip(*(shard[c] for c in (
        "shared", "rest", "before", "doc_ids", "anchors")))]
    rows: list[tuple[int, int, int]] = []

    def close(shared: list[int], group: list[Suffix]) -> None:
        alone = len(group) == 1
        found = [(0, 0)] if alone else reaches(shared, [s.left for s in group], width)
        for (back, ahead), s in zip(found, group):
            if len(s.anchors) > 1:
                back, ahead = len(s.left), len(s.right)
            if ahead:
                rows.extend((s.doc_id, a - back, a + ahead) for a in s.anchors)

    shared: list[int] = []
    group: list[Suffix] = []
    for n, suffix in merge_runs(runs):
        if n < GRAM_BYTES and group:
            close(shared, group)
            shared, group = [], []
        shared.append(n)
        group.append(suffix)
    if group:
        close(shared, group)
    return pd.DataFrame(rows, columns=["doc_id", "start", "end"])


def repeated_strings(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Spans of bytes (``doc_id``, ``start``, ``end``) under strings of ``width`` bytes
    that also start anywhere else. Spans may overlap. Rows without an id neither
    give nor get spans; rows that repeat an id are further places."""
    unit = Unit(byte_symbols, width, GRAM_BYTES)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .where("doc_id IS NOT NULL")
    anchors = repeated_anchors(texts, unit, F.col("times") > 1)
    size = anchors.agg(F.sum(F.size("keys")).alias("keys"), F.sum(F.size("hot")).alias("hot")).first()
    shards = (size["keys"] or 0) // SHARD_ANCHORS + 1

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts: dict[int, list[Suffix]] = {}
            for doc_id, text, keys in zip(batch["doc_id"], batch["text"], batch["keys"]):
                data = to_bytes(text)
                places: dict[tuple[int, bytes, bytes], list[int]] = {}
                for key, anchor, first, last in chosen_runs(byte_symbols(data), unit, keys):
                    around = (key % shards, data[anchor:last + width], data[first:anchor][::-1])
                    places.setdefault(around, []).append(anchor)
                for (shard, right, left), found in places.items():
                    parts.setdefault(shard, []).append(Suffix(right, left, doc_id, found))
            yield pd.DataFrame([{"shard": s, **front_code(p)} for s, p in parts.items()],
                               columns=["shard", "shared", "rest", "before", "doc_ids", "anchors"])

    spans = texts.join(anchors.where(F.size("keys") > 0), "doc_id").mapInPandas(
        sort, "shard long, shared array<int>, rest array<binary>, before array<binary>, "
              "doc_ids array<long>, anchors array<array<long>>") \
        .groupBy("shard").applyInPandas(lambda s: shard_spans(s, width),
                                        "doc_id long, start long, end long")
    if size["hot"]:
        spans = spans.unionByName(common_windows(texts, anchors, unit, F.col("times") > 1))
    return spans


def without_repeated_strings(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Takes every byte of :func:`repeated_strings` out of its text.

    Returns, for each input row, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed) and ``kept``, the UTF-8 bytes that stay."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = to_bytes(text)
                cuts = merge_spans([(s["start"], s["end"]) for s in spans]
                                   if spans is not None else [])
                edges = [0, *(x for cut in cuts for x in cut), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(cuts), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(texts, repeated_strings(docs, width)).mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte counts and the digest of what stays of every text in ``documents``."""
    return without_repeated_strings(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

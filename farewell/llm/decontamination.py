"""Finds benchmark passages in a corpus by greedy string tiling.

A document and a benchmark item are compared if they share a seed, a run of
``MIN_TILE`` tokens. Tiling then repeatedly marks the longest match of unmarked
tokens, so that a passage whose sentences were put in another order is still
covered. The share of the item's tokens under tiles decides. An item too short for a
seed counts where it makes up a whole line of the document.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.runtime import read_table, ship_package

MIN_TILE = 5
MIN_COVERAGE = 0.5
# Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000
TOKEN = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` ids, modulo 2**64."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * BASE + ids[i:i + n]
    return out


def tiles(doc: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]],
          least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two token arrays.

    ``seeds`` holds all places (in doc, in item) of equal runs of ``least``
    tokens. Returns tiles (start in doc, start in item, length) that don't
    overlap in either; the longest match comes first, then the earliest."""
    runs: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}
    for i, j in sorted(seeds):
        k = last.get(i - j)
        if k is not None and runs[k][0] + runs[k][2] - least + 1 == i:
            runs[k] = (*runs[k][:2], runs[k][2] + 1)
        else:
            last[i - j] = len(runs)
            runs.append((i, j, least))
    heap = [(-n, i, j) for i, j, n in runs]
    heapq.heapify(heap)
    used_doc, used_item = set(), np.zeros(len(item), dtype=bool)
    found = []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [k for k in range(-n) if i + k not in used_doc and not used_item[j + k]]
        if len(free) == -n:
            found.append((i, j, -n))
            used_doc.update(range(i, i - n))
            used_item[j:j - n] = True
            if used_item.all():
                break
            continue
        for part in np.split(free, np.nonzero(np.diff(free) > 1)[0] + 1):
            if len(part) >= least:
                heapq.heappush(heap, (-len(part), i + int(part[0]), j + int(part[0])))
    return found


class Benchmark:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, items: list[tuple[int, str | None]], least: int = MIN_TILE):
        self.least = least
        self.words: dict[str, int] = {}
        self.short: dict[tuple[str, ...], list[int]] = {}
        self.ids, self.tokens = [], []
        hashes, places = [], []
        for item_id, text in items:
            words = tuple(TOKEN.findall((text or "").lower()))
            if len(words) < least:
                if words:
                    self.short.setdefault(words, []).append(item_id)
                continue
            tokens = np.array([self.words.setdefault(w, len(self.words) + 1) for w in words],
                              dtype=np.uint64)
            own = rolling_hashes(tokens, least)
            hashes.append(own)
            places.append(np.stack([np.full(len(own), len(self.ids)), np.arange(len(own))], 1))
            self.ids.append(item_id)
            self.tokens.append(tokens)
        every = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.places = np.concatenate(places)[order] if places else np.empty((0, 2), dtype=np.int64)

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item id, its tokens, its covered tokens and the number of tiles, for
        each item that shares a seed with ``text`` or is one of its lines."""
        known = self.words.get
        tokens = np.array([known(w, 0) for w in TOKEN.findall((text or "").lower())], dtype=np.uint64)
        hashes = rolling_hashes(tokens, self.least)
        low = np.searchsorted(self.hashes, hashes, side="left")
        hits = np.nonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)[0] \
            if len(self.hashes) else ()
        seeds: dict[int, list[tuple[int, int]]] = {}
        for i in hits:
            k = int(low[i])
            while k < len(self.hashes) and self.hashes[k] == hashes[i]:
                item, j = self.places[k].tolist()
                if np.array_equal(tokens[i:i + self.least], self.tokens[item][j:j + self.least]):
                    seeds.setdefault(item, []).append((int(i), j))
                k += 1
        for item, places in seeds.items():
            found = tiles(tokens, self.tokens[item], places, self.least)
            yield self.ids[item], len(self.tokens[item]), sum(n for *_, n in found), len(found)
        if self.short:
            lines = {tuple(TOKEN.findall(line)) for line in (text or "").lower().split("\n")}
            for line in lines & self.short.keys():
                for item_id in self.short[line]:
                    yield item_id, len(line), len(line), 1


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, least: int = MIN_TILE,
                      coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's tokens.

    Tokens are lower-cased runs of letters and digits. Returns ``doc_id``,
    ``item_id``, ``item_tokens``, ``covered_tokens``, ``n_tiles`` and ``coverage``,
    a row for each such pair. The benchmark (``item_id``, ``text``) is the query
    set: blocks of about ``block_chars`` characters are sent to all tasks, with
    one pass over the documents for each block. An item with fewer than ``least``
    tokens, which common phrases would match everywhere, is found if a line of the
    document holds its tokens and no others. Texts without a token, null texts and
    empty tables give no rows."""
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def passes(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(
            Benchmark(sorted({tuple(r) for r in rows}, key=str), least))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for match in sent.value.matches(text) if match[2] >= coverage * match[1]],
                    columns=["doc_id", "item_id", "item_tokens", "covered_tokens", "n_tiles"])

        return texts.mapInPandas(run, "doc_id long, item_id long, item_tokens long, "
                                      "covered_tokens long, n_tiles long")

    found = reduce(DataFrame.unionByName, [passes(b) for b in range(blocks)])
    return found.withColumn("coverage", F.col("covered_tokens") / F.col("item_tokens"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the whole ``documents`` table that leak ``benchmark`` items."""
    return benchmark_overlap(read_table(spark, base_dir, "documents"),
                             read_table(spark, base_dir, "benchmark"))

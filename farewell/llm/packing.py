"""Packs documents into training sequences of several permitted lengths.

Best fit, longest piece first: each piece goes to the open bin that it leaves
the least room in. If none has room, the capacity with the least expected cost
for each token is opened, and at the end every bin shrinks to the smallest
permitted length that holds its contents.

The decisions depend on the lengths alone, so they are taken on the histogram of
lengths (at most one entry per length up to the largest capacity, whatever the
number of documents) and cover whole runs of equal pieces at once. The plan maps
a piece's place in the global length order to its bin; Spark numbers the pieces
and looks them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm.tokens import Tokenizer, read_ranks
from farewell.operators.sequence import global_row_number
from farewell.runtime import read_table, shared_dir, ship_package

CAPACITIES = (1024, 2048, 4096, 8192)


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a part for each token, one for
    each pair of tokens (attention), and a fixed part."""
    return capacity + capacity * capacity / 32_768 + 64


class Run(NamedTuple):
    """Consecutive equal pieces: ``per_bin`` of them go to each bin from
    ``first_bin`` on, the first of them at ``offset``."""

    first_piece: int
    length: int
    first_bin: int
    per_bin: int
    offset: int


class Plan(NamedTuple):
    """Runs by first piece, and the bins' final capacities as ranges of bin ids."""

    runs: np.ndarray
    first_bins: np.ndarray
    capacities: np.ndarray
    used: np.ndarray


def plan_bins(histogram: dict[int, int], capacities: tuple[int, ...] = CAPACITIES,
              cost: Callable[[int], float] = sequence_cost) -> Plan:
    """Best-fit decreasing over ``{length: count}`` with lengths up to the largest capacity.

    Pieces are numbered from 0, longest first. Open bins in the same state are
    kept as one group, so the work follows the number of distinct lengths."""
    sizes = sorted(capacities)
    lengths = np.array(sorted((n for n in histogram if histogram[n]), reverse=True), dtype=np.int64)
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    tokens_after = np.concatenate((np.cumsum((lengths * counts)[::-1])[::-1], [0]))
    smaller = {c: int(np.searchsorted(-lengths, -c, side="left")) for c in range(sizes[-1] + 1)}
    groups: list[list[tuple[int, int, int]]] = [[] for _ in range(sizes[-1] + 1)]
    filled = np.zeros(sizes[-1] + 2, dtype=bool)
    runs: list[Run] = []
    closed: list[tuple[int, int]] = []
    piece = bins = 0

    def put(free: int, group: tuple[int, int, int]) -> None:
        groups[free].append(group)
        filled[free] = True

    for k, (length, left) in enumerate(zip(lengths.tolist(), counts.tolist())):
        while left:
            free = length + int(np.argmax(filled[length:]))
            if filled[free]:
                first, n, capacity = groups[free].pop()
                filled[free] = bool(groups[free])
            else:
                def per_token(size: int) -> float:
                    stacked = min(left, size // length) * length
                    room = size - stacked
                    later = tokens_after[max(k + 1, smaller[min(room, sizes[-1])])]
                    return cost(size) / (stacked + min(room, int(later)))

                capacity = min((c for c in sizes if c >= length), key=per_token)
                free, first, n = capacity, bins, -(-left // (capacity // length))
                bins += n
            per_bin = free // length
            full = min(n, left // per_bin)
            rest = min(left - full * per_bin, per_bin) if full < n else 0
            runs.append(Run(piece, length, first, per_bin, capacity - free))
            if full:
                put(free - per_bin * length, (first, full, capacity))
            if rest:
                put(free - rest * length, (first + full, 1, capacity))
            if n > full + bool(rest):
                put(free, (first + full + bool(rest), n - full - bool(rest), capacity))
            piece += full * per_bin + rest
            left -= full * per_bin + rest
    for free, same in enumerate(groups):
        closed += [(first, capacity - free) for first, _, capacity in same]
    first_bins, used = np.array(sorted(closed), dtype=np.int64).reshape(-1, 2).T
    final = np.array(sizes)[np.searchsorted(sizes, used)] if len(used) else used
    return Plan(np.array(runs, dtype=np.int64).reshape(-1, 5), first_bins, final, used)


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Places every document of ``lengths`` (``doc_id``, ``n_tokens``) in bins.

    A document longer than the largest capacity is cut into pieces of that
    capacity and a rest. Returns a row for each piece: ``doc_id``, ``start`` and
    ``length`` in the document's tokens, ``bin_id``, ``offset`` in the bin and the
    bin's ``capacity`` and ``used`` tokens. Documents without tokens (null or 0)
    take no room: their row has ``length`` 0 and null bin columns. Rows that
    repeat an id are packed each."""
    spark = lengths.sparkSession
    shared_dir(spark)
    ship_package(spark)
    most = max(capacities)
    n = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    pieces = lengths.select(F.col("doc_id").cast("long").alias("doc_id"), n.alias("n")).select(
        "doc_id", "n", F.explode(F.sequence(
            F.lit(0).cast("long"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(most).cast("long")))
        .alias("start")).select(
        "doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(most)).alias("length"),
        (-F.least(F.col("n") - F.col("start"), F.lit(most))).alias("longest_first")).checkpoint()
    histogram = {r["length"]: r["count"] for r in
                 pieces.where("length > 0").groupBy("length").count().collect()}
    plan = plan_bins(histogram, capacities, cost)
    numbered = global_row_number(pieces, ["longest_first", "doc_id", "start"], "number")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = plan.runs[:, 0]
        for batch in batches:
            out = batch[["doc_id", "start", "length"]].copy()
            for name in ("bin_id", "offset", "capacity", "used"):
                out[name] = pd.array([None] * len(out), dtype="Int64")
            some = (out["length"] > 0).to_numpy()
            number = batch["number"].to_numpy()[some] - 1
            run = plan.runs[np.searchsorted(starts, number, side="right") - 1] \
                if len(number) else plan.runs[:0]
            within = number - run[:, 0]
            bin_id = run[:, 2] + within // np.maximum(run[:, 3], 1)
            group = np.searchsorted(plan.first_bins, bin_id, side="right") - 1
            out.loc[some, "bin_id"] = bin_id
            out.loc[some, "offset"] = run[:, 4] + within % np.maximum(run[:, 3], 1) * run[:, 1]
            out.loc[some, "capacity"] = plan.capacities[group]
            out.loc[some, "used"] = plan.used[group]
            yield out

    return numbered.mapInPandas(place, "doc_id long, start long, length long, bin_id long, "
                                       "offset long, capacity long, used long")


def token_counts(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text, one row per input row."""
    ship_package(docs.sparkSession)
    tokenizer = Tokenizer(ranks or read_ranks())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [tokenizer.count(t or "") for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": counts})

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInPandas(run, "doc_id long, n_tokens long")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the whole ``documents`` table in sequences of 1,024 to 8,192 tokens."""
    return pack(token_counts(read_table(spark, base_dir, "documents")))

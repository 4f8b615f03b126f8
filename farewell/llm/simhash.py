"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints at most ``max_bits`` bits apart differ in at most
``max_bits`` of their eight bytes, so they share at least ``8 - max_bits``
bytes at the same positions. The inverted index therefore has one posting list
for each choice of that many byte positions and their values: two fingerprints
meet in a list exactly if their tally of shared positional bytes reaches the
guaranteed minimum. Only the remaining bytes can differ inside a list, which
bounds its length (65,536 fingerprints for two bits) whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.operators.graph import connected_components
from farewell.runtime import read_table, shared_dir, ship_package

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit integer, one row per input row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInPandas(run, "doc_id long, fingerprint long")


def spanning_links(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Pairs of distinct values at most ``max_bits`` bits apart that join every
    two values connected through such pairs; at most one pair per value."""
    values = sorted(set(values))
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    free = 0
    for v in values:
        free |= v ^ values[0]
    bits = [1 << i for i in range(64) if free >> i & 1]
    flips = [sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)]
    if len(values) <= len(flips):
        near = ((a, b) for i, a in enumerate(values) for b in values[i + 1:]
                if (a ^ b).bit_count() <= max_bits)
    else:
        near = ((a, a ^ f) for a in values for f in flips if a ^ f > a and a ^ f in parent)
    links = []
    for a, b in near:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            links.append((a, b))
    return links


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints of ``distinct``
    (one column, ``fingerprint``, no repeats) at most ``max_bits`` bits apart."""
    ship_package(distinct.sparkSession)
    masks = [sum(0xFF << 8 * p for p in places) for places in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)])).alias("k")) \
        .groupBy("k.places", "k.bytes").agg(F.collect_list("fingerprint").alias("posting")) \
        .where(F.size("posting") > 1).select("posting")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for posting in batch["posting"]
                     for link in spanning_links([int(v) & (1 << 64) - 1 for v in posting], max_bits)]
            yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64),
                               columns=["src", "dst"])

    return lists.mapInPandas(run, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns, for each input row, ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of its group. Texts without
    words have fingerprint 0 and are linked like any other. Rows that repeat an
    id are returned each; a null id is never the smallest. Only distinct
    fingerprints are compared, so copies cost nothing beyond their own row."""
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = linked_fingerprints(first.select("fingerprint"), max_bits).checkpoint()
    labels = connected_components(None, links)
    labelled = first.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))

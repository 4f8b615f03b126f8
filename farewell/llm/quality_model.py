"""A quality classifier: gradient-boosted trees on statistics of each text.

Training bins every statistic by quantiles and grows the trees from histograms
of gradients. The finished trees are complete, so they are stored as plain
arrays (node ``i`` has children ``2i + 1`` and ``2i + 2``) and a whole batch of
texts walks down a tree with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.runtime import read_table, ship_package

# Labelled rows used for training at most: those with the smallest hash of their id.
MAX_LABELLED = 20_000
THRESHOLD = 0.3
FOLDS = 5
FEATURES = (
    "log_words", "log_lines", "mean_word_bytes", "upper_share", "digit_share", "symbol_share",
    "mark_share", "exclamation_share", "non_ascii_share", "distinct_words", "commonest_word",
    "repeated_word",
)
BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
    "symbol": b"#*$%&|<>", "mark": b".,;:?'\"()-", "exclamation": b"!", "high": range(128, 256),
}
CLASS_OF_BYTE = np.array([[b in c for b in range(256)] for c in BYTE_CLASSES.values()], dtype=float).T


class Forest(NamedTuple):
    """Split features, thresholds (right if above) and leaf values, a row for each tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    upper, lower, digit, symbol, mark, exclamation, high = \
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASS_OF_BYTE
    size = sum(map(len, words))
    counts = Counter(words)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    n = len(words)
    return [np.log1p(n), np.log1p(data.count(b"\n")), size / n, upper / max(1, upper + lower),
            digit / size, symbol / n, mark / n, exclamation / n, high / size, len(counts) / n,
            max(counts.values()) / n, repeated / n]


def train(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
          rate: float = 0.2, least_weight: float = 2.0) -> Forest:
    """Boosts ``trees`` trees for the log loss of 0/1 labels ``y`` on features ``x``."""
    inner = (1 << depth) - 1
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    margin = np.full(len(y), np.log(mean / (1 - mean)))
    forest = Forest(float(np.log(mean / (1 - mean))), np.zeros((trees, inner), dtype=np.int64),
                    np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(y) == 0 or y.min() == y.max():
        return forest
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(edges):
                slot = (node - first) * bins + binned[:, f]
                g = np.bincount(slot, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(slot, weight, width * bins).reshape(width, bins).cumsum(axis=1)
                gs, hs = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + 1) + (gs - g) ** 2 / (hs - h + 1) - gs ** 2 / (hs + 1)
                gain[(h < least_weight) | (hs - h < least_weight)] = 0
                cut = gain[:, :len(cuts)].argmax(axis=1) if len(cuts) else np.zeros(width, int)
                for i in np.nonzero(gain[np.arange(width), cut] > best)[0] if len(cuts) else ():
                    best[i] = gain[i, cut[i]]
                    forest.feature[t, first + i] = f
                    forest.threshold[t, first + i] = cuts[cut[i]]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]]
                                   > forest.threshold[t, node])
        leaf = node - inner
        forest.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) \
            / (np.bincount(leaf, weight, inner + 1) + 1)
        margin += forest.leaf[t, leaf]
    return forest


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of ``x``."""
    margin = np.full(len(x), forest.base)
    inner, rows = forest.feature.shape[1], np.arange(len(x))
    for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
        node = np.zeros(len(x), dtype=np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        margin += leaf[node - inner]
    return 1 / (1 + np.exp(-margin))


def score_texts(forest: Forest, texts: list[str | None]) -> np.ndarray:
    """Probability of good quality for each text."""
    return predict(forest, np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES)))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Forest:
    """Learns ``labels.quality`` (0 or 1; other rows are ignored) from the texts
    of ``docs``, leaving out the held-out fifth of ids. At most ``most`` labelled
    rows are used, which bounds what reaches the driver: a few numbers for each."""
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"],
                                "values": [statistics(t) for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .join(F.broadcast(chosen), "doc_id") \
        .mapInPandas(run, "quality double, values array<double>").toPandas()
    x = np.array(rows["values"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((rows["quality"], *x.T))
    return train(x[order], rows["quality"].to_numpy(dtype=float)[order])


def quality_scores(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``score`` from 0 to 1
    (higher: better quality likelier) and ``predicted``, 1 from ``THRESHOLD`` up."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": score_texts(forest, batch["text"].tolist())})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInPandas(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, forest: Forest, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(forest, batch.column(text).to_pylist()) >= threshold))

    # Plain names on the way, as any others may have a meaning in SQL.
    numbered = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def classified_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, base_dir, "documents")
    return quality_scores(docs, train_on_labels(docs, read_table(spark, base_dir, "labels")))

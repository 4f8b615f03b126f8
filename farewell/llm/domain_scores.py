"""Scores how much a text reads like a target domain, by cross-entropy difference.

Two bigram models over one token vocabulary, with the same smoothing, learn from
the target documents and from the whole corpus. A text's score is its mean loss
for each token under the corpus model minus that under the target model: above 0,
the target model expects the text more. A document's own tokens are taken out of
both models before it is scored, so that target documents have no advantage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm.tokens import Tokenizer, read_ranks
from farewell.runtime import read_table, shared_dir, ship_package

# Ids of the tokenizer, of which the last opens every text.
VOCABULARY = 50_257
# Pairs of tokens that make up one part in this many of the corpus, so at most as many
# pairs, are known to every task. Counts of all others are joined to the documents.
COMMON_PAIRS = 1 << 20
# Rows that a task gathers before it passes them on.
GATHERED = 1_000_000
# Weight of the single-token model in the bigram model, in tokens.
BACKOFF = 8.0


class Counts(NamedTuple):
    """Counts of all tokens, and of the common pairs in order, for both models."""

    tokens: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray


def opened_pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens behind an opening one, and a number for each pair of neighbours in them."""
    opened = np.concatenate(([VOCABULARY - 1], tokens))
    return opened, opened[:-1] * VOCABULARY + tokens


def encoded(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) with ``ids``, two bytes for each token,
    in place of the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [tokenizer.encode(text).astype(np.uint16).tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(ids=ids, doc_id=batch["doc_id"].astype("Int64"))

    return texts.mapInPandas(run, "doc_id long, ids binary")


def token_ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=np.uint16).astype(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``ngram`` and its counts ``target`` and ``corpus`` over all ``docs`` (``ids``,
    ``in_target``). Pairs have their number, token ``t`` has ``-1 - t``."""
    def counted(found: list[np.ndarray], chosen: list[np.ndarray]) -> pd.DataFrame:
        ngrams, places = np.unique(np.concatenate(found), return_inverse=True)
        return pd.DataFrame({
            "ngram": ngrams,
            "target": np.bincount(places, np.concatenate(chosen), len(ngrams)).astype(np.int64),
            "corpus": np.bincount(places, minlength=len(ngrams))})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, chosen, size = [], [], 0
        for batch in batches:
            for ids, in_target in zip(batch["ids"], batch["in_target"]):
                tokens = token_ids(ids)
                if not len(tokens):
                    continue
                opened, pairs = opened_pairs(tokens)
                found += [-1 - opened, pairs]
                chosen.append(np.full(len(opened) + len(pairs), in_target, dtype=bool))
                size += len(chosen[-1])
                if size >= 4 * GATHERED:
                    yield counted(found, chosen)
                    found, chosen, size = [], [], 0
        if found:
            yield counted(found, chosen)

    return docs.select("ids", "in_target") \
        .mapInPandas(run, "ngram long, target long, corpus long") \
        .groupBy("ngram").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))


def fetch(ngrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of ``ngrams`` in order, and their counts in a row for each model."""
    rows = ngrams.toArrow().sort_by("ngram")
    return rows["ngram"].to_numpy(), np.array(
        [rows["target"].to_numpy(), rows["corpus"].to_numpy()], dtype=float)


class Scorer:
    """Scores token sequences under both models, as far as the common pairs go."""

    def __init__(self, counts: Counts):
        self.counts = counts
        self.totals = counts.tokens.sum(axis=1)
        self.own = np.zeros(VOCABULARY)

    def losses(self, tokens: np.ndarray, in_target: bool) -> tuple[list[float], list[np.ndarray]]:
        """The negative log2 probability of ``tokens`` under the target and the corpus
        model, without their own part in the counts, and what it lacks: pairs that are
        not common, how often each occurs here, and what either model adds to its count."""
        opened, found = opened_pairs(tokens)
        pairs, times = np.unique(found, return_counts=True)
        first, second = np.divmod(pairs, VOCABULARY)
        np.add.at(self.own, opened, 1.0)
        own_first, own_second = self.own[first], self.own[second]
        self.own[opened] = 0
        places = np.searchsorted(self.counts.pairs, pairs)
        common = np.zeros(len(pairs), dtype=bool)
        inside = places < len(self.counts.pairs)
        common[inside] = self.counts.pairs[places[inside]] == pairs[inside]
        losses, added = [], []
        for model, own in enumerate((in_target, True)):
            single = self.counts.tokens[model]
            alone = (single[second] - own * own_second + 1) \
                / (self.totals[model] - own * len(opened) + VOCABULARY)
            both = self.counts.pair_counts[model][places[common]] - own * times[common]
            losses.append(float(
                (times * np.log2(single[first] - own * own_first + BACKOFF)).sum()
                - (times[common] * np.log2(both + BACKOFF * alone[common])).sum()))
            added.append(BACKOFF * alone[~common])
        return losses, [pairs[~common], times[~common], *added]


def domain_scores(docs: DataFrame, targets: DataFrame, ranks: bytes | None = None,
                  common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Scores ``docs`` (``doc_id``, ``text``), a row each. ``targets`` has the ``doc_id`` of
    those in the target domain.

    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``corpus_loss`` in bits for
    each token, and ``score``, their difference. Texts without tokens score 0.
    ``common_pairs`` bounds what tasks keep in memory and changes no result."""
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    tokenizer = Tokenizer(ranks or read_ranks())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    chosen = targets.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("in_target")).distinct()
    # Texts are encoded once; everything after that, the join too, moves and reads two
    # bytes for each token. The join is the same for short and long lists of targets.
    stored = encoded(texts, tokenizer).join(chosen.hint("merge"), "doc_id", "left") \
        .withColumn("in_target", F.coalesce("in_target", F.lit(False))) \
        .withColumn("row", F.xxhash64("doc_id", "ids", "in_target")).checkpoint()
    ngrams = count_ngrams(stored).checkpoint()
    found, token_counts = fetch(ngrams.where("ngram < 0"))
    tokens = np.zeros((2, VOCABULARY))
    tokens[:, -1 - found] = token_counts
    is_common = F.col("corpus") * common_pairs >= int(tokens[1].sum())
    pairs = ngrams.where("ngram >= 0")
    sent = spark.sparkContext.broadcast(Counts(tokens, *fetch(pairs.where(is_common))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(sent.value)

        def parts(heads: list[tuple], rare: list[list[np.ndarray]]) -> Iterator[pd.DataFrame]:
            head = pd.DataFrame(heads, columns=["row", "doc_id", "n_tokens", "target", "corpus"])
            # Below 0 there are no pairs; any such number finds no count.
            yield head.assign(ngram=-1 - (head["row"] & (1 << 62) - 1), times=0, times_target=0) \
                .astype({"doc_id": "Int64", "n_tokens": "Int64"})
            if rare:
                names = ["row", "ngram", "times", "times_target", "target", "corpus"]
                rows = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rare)))))
                yield rows.assign(doc_id=pd.array([None], "Int64").repeat(len(rows)),
                                  n_tokens=pd.array([None], "Int64").repeat(len(rows)))

        for batch in batches:
            heads, rare, size = [], [], 0
            for row, doc_id, encoding, chosen in zip(
                    batch["row"], batch["doc_id"].astype("Int64"), batch["ids"], batch["in_target"]):
                ids = token_ids(encoding)
                losses = (0.0, 0.0)
                if len(ids):
                    losses, (pair, times, *added) = scorer.losses(ids, chosen)
                    if len(pair):
                        rare.append([np.full(len(pair), row), pair, times, times * chosen, *added])
                        size += len(pair)
                heads.append((row, doc_id, len(ids), *losses))
                if size >= GATHERED:
                    yield from parts(heads, rare)
                    heads, rare, size = [], [], 0
            if heads:
                yield from parts(heads, rare)

    # Rows alike in all columns are summed together, and returned as often as they came.
    scored = stored.mapInPandas(
        run, "row long, doc_id long, n_tokens long, ngram long, times int, times_target int, "
             "target double, corpus double")
    counts = pairs.where(~is_common).select(
        "ngram", F.col("target").alias("in_target"), F.col("corpus").alias("in_corpus"))

    def loss(model: str, count: str, own: str) -> Column:
        rest = -F.col("times") * F.log2(F.col(count) - F.col(own) + F.col(model))
        return F.sum(F.when(F.col(count).isNull(), F.col(model)).otherwise(rest)) \
            / F.count("n_tokens") / F.greatest(F.max("n_tokens"), F.lit(1))

    # A pair that is not common has few rows, so no task gets many of one pair.
    return scored.join(counts, "ngram", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        loss("target", "in_target", "times_target").alias("target_loss"),
        loss("corpus", "in_corpus", "times").alias("corpus_loss"),
        F.count("n_tokens").alias("copies")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select("doc_id", "n_tokens", "target_loss", "corpus_loss",
                (F.col("corpus_loss") - F.col("target_loss")).alias("score"))


def good_text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores the whole ``documents`` table against those labelled good and harmless."""
    good = read_table(spark, base_dir, "labels").where("quality = 1 AND toxic = 0")
    return domain_scores(read_table(spark, base_dir, "documents"), good)

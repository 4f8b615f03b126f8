"""Groups spelling variants: words that differ by one letter from a much commoner one.

One edit changes the letter counts of a word by two at most: a replaced letter is one
more and one less, an inserted one is one more. Words of one length therefore lie in a
k-d tree over their letter counts, and a word looks for its variants only in the boxes of
that tree, and of the tree of words one longer, that such a change can reach. The order
of the letters is checked afterwards. The top of each tree deals the words to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewell.runtime import shared_dir, ship_package

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = 26 + 64
MIN_LENGTH = 6
MIN_USES = 5
# A word counts as a variant of one that is at least this many times as frequent.
TIMES = 5
# Words that a task takes, words in a box, and words that the top of the trees is built from.
TASK_WORDS = 4_000
BOX_WORDS = 16
TOP_SAMPLE = 50_000
# Pairs of a word and a box that are looked at together.
AT_ONCE = 200_000


def word_uses(docs: DataFrame, min_length: int = MIN_LENGTH, min_uses: int = MIN_USES) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words that are long and common
    enough. Only A to Z are lower-cased."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(F.filter(found, lambda w: F.length(w) >= min_length)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_uses)


def code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row; counts above 120 stay there, which brings
    no two words further apart."""
    letter = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + 26).astype(np.int64)
    flat = letter + np.arange(len(codes))[:, None] * LETTERS
    counts = np.bincount(flat.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS)
    return np.minimum(counts, 120).astype(np.int8)


class CountTree:
    """A k-d tree over letter counts, cut until ``leaf`` points or equal ones are left.

    Boxes reach as far as their cuts (so that any word has one) or, if ``tight``, only as
    far as their points."""

    def __init__(self, points: np.ndarray, leaf: int, tight: bool):
        self.members: list[np.ndarray] = []
        low, high, children, axis, cut, box = [], [], [], [], [], []

        def grow(index: np.ndarray, least: np.ndarray, most: np.ndarray) -> int:
            own, node = points[index], len(low)
            ends = (own.min(axis=0), own.max(axis=0)) if len(own) else (least, most)
            low.append(ends[0] if tight else least)
            high.append(ends[1] if tight else most)
            children.append((0, 0))
            axis.append(0), cut.append(0), box.append(-1)
            if len(index) <= leaf or (ends[0] == ends[1]).all():
                box[node] = len(self.members)
                self.members.append(index)
                return node
            # The letter and count that cut the points most evenly.
            shares = np.stack([(own <= c).mean(axis=0) for c in range(4)])
            c, a = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if not 0 < shares[c, a] < 1:
                a = int((ends[1] - ends[0]).argmax())
                c = int(ends[0][a])
            left = own[:, a] <= c
            below, above = most.copy(), least.copy()
            below[a], above[a] = c, c + 1
            axis[node], cut[node] = int(a), int(c)
            children[node] = (grow(index[left], least, below), grow(index[~left], above, most))
            return node

        grow(np.arange(len(points)), np.zeros(LETTERS, np.int8), np.full(LETTERS, 120, np.int8))
        self.low, self.high = np.stack(low), np.stack(high)
        self.children, self.box = np.array(children), np.array(box)
        self.axis, self.cut = np.array(axis), np.array(cut)

    def home(self, points: np.ndarray) -> np.ndarray:
        """The box in which each point lies."""
        node = np.zeros(len(points), dtype=np.int64)
        while (inner := self.box[node] < 0).any():
            at = node[inner]
            right = points[inner, self.axis[at]] > self.cut[at]
            node[inner] = self.children[at, right.astype(np.int64)]
        return self.box[node]

    def reached(self, points: np.ndarray, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Points and boxes, by their places, between which one letter more and ``fewer``
        (0 or 1) letters less can lie."""
        open_pairs = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        while open_pairs:
            point, node = open_pairs.pop()
            if len(point) > AT_ONCE:
                half = len(point) // 2
                open_pairs += [(point[:half], node[:half]), (point[half:], node[half:])]
                continue
            own = points[point]
            near = (np.maximum(self.low[node] - own, 0).sum(axis=1) <= 1) \
                & (np.maximum(own - self.high[node], 0).sum(axis=1) <= fewer)
            point, node = point[near], node[near]
            leaf = self.box[node] >= 0
            if leaf.any():
                yield point[leaf], self.box[node[leaf]]
            if not leaf.all():
                below = self.children[node[~leaf]]
                open_pairs.append((np.repeat(point[~leaf], 2), below.ravel()))


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``others``, as long or one longer, is one edit from its word."""
    length = words.shape[1]
    if others.shape[1] == length:
        return (words != others).sum(axis=1) == 1
    before = np.logical_and.accumulate(words == others[:, :length], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= length


def near_words(box: pd.DataFrame) -> pd.DataFrame:
    """Near words within one box of a top tree: for each word that has some there, their
    number ``n_near`` and the commonest, ``best`` with its ``best_n``.

    The box has words of its own (``own``) and visitors as long or one letter shorter. A
    visitor one shorter and its near word count for each other; one as long visits the
    near word's box too, or is visited from there."""
    own = box[box["own"]]
    if own.empty:
        return pd.DataFrame(columns=["word", "n_near", "best", "best_n"])
    length = int(box["length"].iloc[0])
    codes = code_points(own["word"].tolist(), length)
    tree = CountTree(letter_counts(codes), BOX_WORDS, tight=True)
    own_words, own_n = own["word"].to_numpy(), own["n"].to_numpy()
    sizes = np.array([len(m) for m in tree.members])
    starts, members = np.cumsum(sizes) - sizes, np.concatenate(tree.members)
    found = []
    for shorter in (0, 1):
        guests = box[box["word"].str.len() == length - shorter]
        if guests.empty:
            continue
        guest_codes = code_points(guests["word"].tolist(), length - shorter)
        guest_words, guest_n = guests["word"].to_numpy(), guests["n"].to_numpy()
        for point, leaf in tree.reached(letter_counts(guest_codes), 1 - shorter):
            size = sizes[leaf]
            guest = np.repeat(point, size)
            other = members[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - starts[leaf], size)]
            near = one_edit(guest_codes[guest], codes[other])
            guest, other = guest[near], other[near]
            found.append(pd.DataFrame({"word": guest_words[guest], "best": own_words[other],
                                       "best_n": own_n[other]}))
            if shorter:
                found.append(pd.DataFrame({"word": own_words[other], "best": guest_words[guest],
                                           "best_n": guest_n[guest]}))
    pairs = pd.concat(found)
    pairs["n_near"] = pairs.groupby("word")["best"].transform("size")
    # Strings compare by code point.
    return pairs.sort_values(["best_n", "best"], ascending=[False, True]).drop_duplicates("word")


def with_near_words(uses: DataFrame) -> DataFrame:
    """``uses`` (``word``, ``n``, no repeats) with ``n_near`` and the commonest near word
    ``best``, the first in code-point order if tied, with its ``best_n``."""
    sized = uses.withColumn("length", F.length("word"))
    lengths = {r["length"]: r["count"] for r in sized.groupBy("length").count().collect()}
    total = sum(lengths.values())
    # About TOP_SAMPLE words, or all if there are no more.
    sample = sized.where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < TOP_SAMPLE).toPandas()
    share = max(len(sample), 1) / max(total, 1)
    tops = {int(n): CountTree(letter_counts(code_points(g["word"].tolist(), int(n))),
                              max(int(TASK_WORDS * share), 1), tight=False)
            for n, g in sample.groupby("length")}
    whole = CountTree(np.empty((0, LETTERS), np.int8), 1, tight=False)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby("length"):
                counts = letter_counts(code_points(words["word"].tolist(), int(length)))
                home = tops.get(length, whole).home(counts)
                for longer in (0, 1):
                    if length + longer not in lengths:
                        continue
                    for point, box in tops.get(length + longer, whole).reached(counts, 1 - longer):
                        yield pd.DataFrame({
                            "length": length + longer, "box": box, "word": words["word"].to_numpy()[point],
                            "n": words["n"].to_numpy()[point], "own": (home[point] == box) & (not longer)})

    return sized.mapInPandas(deal, "length int, box int, word string, n long, own boolean") \
        .groupBy("length", "box").applyInPandas(
            near_words, "word string, n_near long, best string, best_n long") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                             F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("first")) \
        .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.n")).alias("best_n")) \
        .join(uses, "word", "right").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long")
                                            .alias("n_near"), "best", "best_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form`` or null) with ``root``, where following forms ends.

    Each round looks twice as far ahead. A form is several times as frequent as its word,
    so chains are short and never closed."""
    ahead = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(further, "root", "left") \
            .select("word", F.coalesce("next", "root").alias("root"),
                    F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_uses: int = MIN_USES,
                      times: int = TIMES) -> DataFrame:
    """The words of all texts (``text``) with the word of which each is a variant.

    Words are runs of letters up to U+00FF with ``min_length`` code points and
    ``min_uses`` occurrences ``n`` at least. Two are near if one inserted, deleted or
    replaced code point turns one into the other; ``n_near`` counts a word's near ones.
    ``form`` is the commonest of them, the first in code-point order if tied, if it
    occurs ``times`` as often as the word; its count is ``form_n``. ``root`` is where
    following forms ends, the word itself if it has none. Null texts have no words, repeated
    rows count each, and other columns are ignored."""
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    uses = word_uses(docs, min_length, min_uses).checkpoint()
    commoner = F.col("best_n") >= times * F.col("n")
    forms = with_near_words(uses).select(
        "word", F.when(commoner, F.col("best")).alias("form"), "n", "n_near",
        F.when(commoner, F.col("best_n")).alias("form_n")).checkpoint()
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")

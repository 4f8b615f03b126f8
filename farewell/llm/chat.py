"""Formats conversations as token sequences with a loss mask.

Each turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three marks
are reserved ids above the tokenizer's vocabulary, spliced between separately
encoded segments, so no text can produce them. Control strings inside a text, of
this template or a common other one, also get a backslash after their first
character, which keeps them harmless if the sequence is ever rendered as text
and tokenized again. Reading a sequence back takes that backslash away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewell.llm.tokens import Tokenizer, read_ranks
from farewell.runtime import ship_package

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MARKS = {START: 50_257, SEPARATOR: 50_258, END: 50_259}
CONTROL = (*MARKS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")


def escape(text: str) -> str:
    """Puts one more backslash into every control string of ``text``."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def encode_turns(tokenizer: Tokenizer, roles: list[str], texts: list[str],
                 trained: tuple[str, ...]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids and loss mask of each turn. The mask covers the text of turns
    whose role is in ``trained``, without marks."""
    encode = tokenizer.encoding.encode_ordinary_batch
    heads = encode([escape(r) for r in roles], num_threads=1)
    bodies = encode([escape(t) for t in texts], num_threads=1)
    ids = [np.array([MARKS[START], *h, MARKS[SEPARATOR], *b, MARKS[END]], dtype=np.int32)
           for h, b in zip(heads, bodies)]
    ends = np.cumsum([len(i) for i in ids], dtype=np.int64)
    # One step up where a trained text begins and one down behind it; the
    # running sum of the steps is the mask of the whole batch.
    steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=np.int64)
    for end, body, role in zip(ends.tolist(), bodies, roles):
        if role in trained and body:
            steps[end - 1 - len(body)] += 1
            steps[end - 1] -= 1
    return ids, np.split(np.cumsum(steps)[:-1].astype(np.int8), ends[:-1]) if len(ends) else []


def format_turns(conversations: DataFrame, ranks: bytes | None = None,
                 trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Tokenizes ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row for each turn: ``conv_id``, ``turn``, ``ids``, ``loss_mask`` and
    ``position``, where its ids begin in the conversation's sequence. The sequence
    is the turns' ids in order of ``position``; it is not gathered into one row, so
    a conversation may be of any length. Null roles and texts count as empty;
    turns with equal numbers follow each other by content; rows without a
    ``conv_id`` form one conversation."""
    ship_package(conversations.sparkSession)
    tokenizer = Tokenizer(ranks or read_ranks())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, mask = encode_turns(tokenizer, batch["role"].tolist(), batch["text"].tolist(),
                                     trained)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "turn": batch["turn"],
                                "ids": ids, "loss_mask": mask})

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = turns.mapInPandas(
        run, "conv_id long, turn long, ids array<int>, loss_mask array<tinyint>")
    before = Window.partitionBy("conv_id").orderBy("turn", "ids") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return encoded.withColumn("position", F.coalesce(
        F.sum(F.size("ids").cast("long")).over(before), F.lit(0).cast("long")))


def read_turn(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text and text under the loss mask of a formatted turn, and its
    length in characters when rendered with its marks."""
    decode = tokenizer.encoding.decode
    cut = int(np.nonzero(ids == MARKS[SEPARATOR])[0][0])
    role, text = decode(ids[1:cut].tolist()), decode(ids[cut + 1:-1].tolist())
    trained = decode(ids[mask.astype(bool)].tolist())
    return (unescape(role), unescape(text), unescape(trained),
            len(role) + len(text) + sum(map(len, MARKS)))


def conversation_digests(formatted: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Reads formatted turns back and fingerprints each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text and
    line end for each turn), ``loss_chars`` and ``loss_sha256`` (of all text under
    the loss mask) and ``formatted_chars``. Turns stream through in order, and only
    the running digests of one conversation are held."""
    ship_package(formatted.sparkSession)
    tokenizer = Tokenizer(ranks or read_ranks())
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple | None = None

        def close() -> pd.DataFrame:
            key, n, turns, chars, loss, total = current
            frame = pd.DataFrame([[key, n, turns.hexdigest(), chars, loss.hexdigest(), total]],
                                 columns=columns)
            return frame.astype({"conv_id": "Int64"})

        for batch in batches:
            done = []
            keys = batch["conv_id"].astype("Int64")
            for key, ids, mask in zip(keys, batch["ids"], batch["loss_mask"]):
                key = None if pd.isna(key) else int(key)
                if current is None or current[0] != key:
                    if current is not None:
                        done.append(close())
                    current = (key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                _, n, turns, chars, loss, total = current
                role, text, trained, length = read_turn(tokenizer, ids, mask)
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                current = (key, n + 1, turns, chars + len(trained), loss, total + length)
            if done:
                yield pd.concat(done)
        if current is not None:
            yield close()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "ids", "loss_mask").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")

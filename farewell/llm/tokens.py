"""A byte-level tokenizer from a file of ranks, usable in every task.

The file is read where the job is submitted and its content (a vocabulary of
fixed size) travels with the functions, so executors need no copy of it."""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import tiktoken

RANKS = "byte_bpe_multi_50k.tiktoken"

# How the vocabulary's authors cut text before merging bytes.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
CACHE_CHUNKS = 300_000


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


class Tokenizer:
    """Encodes text and counts its tokens; the encoding is built on first use in a process."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self._encoding: tiktoken.Encoding | None = None
        self._known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> bytes:
        return self.ranks

    def __setstate__(self, ranks: bytes) -> None:
        self.__init__(ranks)

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            table = {base64.b64decode(a): int(b)
                     for a, b in (line.split() for line in self.ranks.splitlines() if line)}
            self._encoding = tiktoken.Encoding(
                "ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        return self._encoding

    def pieces(self, text: str) -> list[tuple[int, ...]]:
        """The tokens of ``text`` in consecutive pieces.

        Merges never cross from a word into the white space after it, so text with
        single blanks and line ends is the sum of its words, each with the blank
        before it; words are remembered. Other text is encoded as a whole."""
        encode = self.encoding.encode_ordinary
        if text.split() != text.replace("\n", " ").split(" "):
            return [tuple(encode(text))]
        first, *rest = text.replace("\n", " \n").split(" ")
        if len(self._known) > CACHE_CHUNKS:
            self._known.clear()
        known, found = self._known, [tuple(encode(first))]
        for chunk in rest:
            piece = known.get(chunk)
            if piece is None:
                piece = known[chunk] = tuple(encode(chunk if chunk[:1] == "\n" else " " + chunk))
            found.append(piece)
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        return np.fromiter(chain.from_iterable(self.pieces(text)), dtype=np.int64)

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        return sum(map(len, self.pieces(text)))

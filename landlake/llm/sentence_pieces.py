"""Encoding words with a sentence-piece BPE model.

Such a model reads a blank as the first character of the word behind it, and
puts one before the text.  No piece of its vocabulary goes on behind a word, so
texts can be cut at single blanks and their words encoded apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
_WIDE_SPACE = re.compile(r"\s | \s|\A | \Z")
BLANK_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def words_behind_blanks(text: str) -> list[str]:
    """The text cut at the single blanks between visible characters; other white space stays in the words."""
    return BLANK_BETWEEN.split(text) if _WIDE_SPACE.search(text) else text.split(" ")


class PieceBpe:
    """A model file: its merges, and the bytes of every id."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the model has pieces that go on behind a word; texts can't be cut at blanks")
        self.bytes_of = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else
                         piece.replace(BLANK, " ").encode() for i, piece in enumerate(pieces)]

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        """The ids, as little-endian unsigned 32-bit integers, of every word with a blank before it."""
        words = iter(words)
        while part := list(islice(words, 10_000)):
            for ids in self.model.encode(part, num_threads=1):
                yield np.array(ids, "<u4").tobytes()

    def encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word behind the other, and how many each has."""
        found = self.model.encode(words, num_threads=1)
        sizes = np.array(list(map(len, found)), np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes

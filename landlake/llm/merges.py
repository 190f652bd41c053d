"""Merging the bytes of many words in one call.

A tokenizer library spends most of its time around the merges of a word.  Here
words of plain characters are joined by NUL characters and merged together, by
the rank of the token that a merge gives; the library encodes all other words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import tiktoken

from landlake.llm.batches import WordTokenizer

# Characters that every Unicode version puts in the same class, so that any library splits them alike.
_PLAIN = re.compile("[\t\n\r -~¡-ȳЀ-ҁẠ-ỹ]*")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BulkTokenizer(WordTokenizer):
    """A tokenizer file whose merges are given as ``tokens``, by falling priority, with the id of each.

    ``pattern`` splits joined words into the pieces that merges stay in.
    """

    def __init__(self, definition: str, tokens: dict[bytes, int], pattern: str, special: list[str]):
        super().__init__(definition)
        self.special = special
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.separator = ranks[b"\0"]
        self.merges = tiktoken.Encoding("merges", pat_str=pattern, special_tokens={}, mergeable_ranks=ranks)
        self.id_of_rank = np.array([*tokens.values()], "<u4")

    def prepare(self, joined: str) -> str:
        """Joined words as the merges expect them."""
        return joined

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        words = iter(words)
        while part := list(islice(words, 10_000)):
            plain = [w.isascii() and w.isprintable() or _PLAIN.fullmatch(w) is not None for w in part]
            for token in self.special:
                if token in "\0".join(part):
                    plain = [is_plain and token not in w for is_plain, w in zip(plain, part)]
            others = super().encode(w for w, is_plain in zip(part, plain) if not is_plain)
            merged = iter(self._merge([w for w, is_plain in zip(part, plain) if is_plain]))
            for is_plain in plain:
                yield next(merged if is_plain else others)

    def _merge(self, words: list[str]) -> list[bytes]:
        ranks = self.merges.encode_to_numpy(self.prepare("\0".join(words)))
        ids = self.id_of_rank[ranks].tobytes()
        ends = [*(np.flatnonzero(ranks == self.separator) * 4).tolist(), len(ids)]
        return [ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

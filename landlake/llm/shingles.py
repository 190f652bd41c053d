"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes whose words are hashed at once; a longer text is cut at white space.
HASHED_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
_BASE = 0x5851F42D4C957F2D


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values with all of their bits spread over all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# A number per byte, the same for both cases of A-Z.
_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_VALUES = _mixed((np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64) * _FACTORS[0])


class WordHasher:
    """Hashes words as polynomials modulo 2**64, by differences of running sums over all bytes."""

    def __init__(self):
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def _hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.powers):
            self.powers, self.inverses = (
                np.cumprod(np.full(len(data), base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        space = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        before, last = edges[::2], edges[1::2]
        sums = np.cumsum(_VALUES[data] * self.powers[:len(data)])
        return before + 1, _mixed((sums[last] - sums[before]) * self.inverses[before])

    def hashes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word of a text that starts and ends with white space."""
        data, start, found = np.frombuffer(text, np.uint8), 0, []
        while start < len(text) - 1:
            end = _SPACE.search(text, min(start + HASHED_BYTES, len(text) - 1)).end()
            starts, hashes = self._hashes(data[start:end])
            found.append((starts + start, hashes))
            start = end - 1
        return tuple(map(np.concatenate, zip(*found)))


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += hashes[i:i + count] * _FACTORS[i]
    return _mixed(mixed).view(np.int64)


def shingle_sets(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Every text's sorted set of 64-bit shingles.

    A text of fewer than five words is one shingle; one without words has none.
    """
    hasher = WordHasher()

    def sets(group: list[bytes]) -> Iterator[np.ndarray]:
        starts, hashes = hasher.hashes(b"\n" + b"\n".join(group) + b"\n")
        edges = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in group]))
        whole = _shingles(hashes, SHINGLE_WORDS) if len(hashes) >= SHINGLE_WORDS else None
        for first, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if end - first < SHINGLE_WORDS:
                yield _shingles(hashes[first:end], end - first) if end > first else np.zeros(0, np.int64)
                continue
            found = np.sort(whole[first:end - SHINGLE_WORDS + 1])
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]

    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= HASHED_BYTES:
            yield from sets(group)
            group, size = [], 0
    if group:
        yield from sets(group)

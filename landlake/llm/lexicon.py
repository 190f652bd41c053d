"""A word lexicon as a minimal acyclic automaton with token ids as output.

Words with equal endings share states.  Every edge knows how many words come
before those it leads to, so walking a word sums up to its rank, and the rank
finds its token ids in one flat array.  All parts are plain arrays in one
file, which workers map into memory instead of loading it.
"""

from __future__ import annotations

import mmap

import numpy as np

_PARTS = ("edge_key", "edge_target", "edge_skip", "final", "offsets", "ids")


def build(words: dict[bytes, np.ndarray]) -> dict[str, np.ndarray]:
    """Arrays of the automaton for ``words``, each with its token ids (uint32)."""
    ordered = sorted(words)
    registry: dict[tuple, int] = {}
    edges: list[tuple] = []       # by state: ((label, target), ...)
    final: list[bool] = []
    size: list[int] = []          # by state: words that can still follow

    def settle(node: list) -> int:
        """The number of the one state with this future."""
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(edges)
            edges.append(key[1])
            final.append(node[0])
            size.append(node[0] + sum(size[target] for _, target in key[1]))
        return registry[key]

    # The path of the last word; words come in order, so what leaves it is done.
    path, last = [[False, []]], b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(done)))

    for word in ordered:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = settle(path[0])

    rows = []
    for state, out in enumerate(edges):
        skip = int(final[state])
        for label, target in out:
            rows.append((state * 256 + label, target, skip))
            skip += size[target]
    table = np.array(rows, np.int64).reshape(-1, 3)
    lengths = [len(words[w]) for w in ordered]
    return {"edge_key": table[:, 0], "edge_target": table[:, 1], "edge_skip": table[:, 2],
            "final": np.array([*final, root], np.int64),
            "offsets": np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int64),
            "ids": np.concatenate([np.zeros(0, np.int64), *[words[w] for w in ordered]]).astype(np.int64)}


def save(parts: dict[str, np.ndarray], path: str) -> None:
    with open(path, "wb") as out:
        out.write(np.array([len(parts[name]) for name in _PARTS], np.int64).tobytes())
        for name in _PARTS:
            out.write(np.ascontiguousarray(parts[name], np.int64).tobytes())


class Lexicon:
    """A saved automaton, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as source:
            self._map = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
        counts = np.frombuffer(self._map, np.int64, len(_PARTS))
        at = counts.nbytes
        for name, count in zip(_PARTS, counts):
            setattr(self, name, np.frombuffer(self._map, np.int64, count, at))
            at += int(count) * 8
        self.root = int(self.final[-1])

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1; all words walk the automaton side by side."""
        found = np.full(len(words), -1, np.int64)
        if not words or not len(self.edge_key):
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        letters = np.frombuffer(b"".join(words), np.uint8)
        alive, depth = np.arange(len(words)), 0
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        while len(alive):
            ended = lengths[alive] == depth
            done = alive[ended]
            done = done[self.final[state[done]] == 1]
            found[done] = rank[done]
            alive = alive[~ended]
            key = state[alive] * 256 + letters[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.edge_key, key), len(self.edge_key) - 1)
            known = self.edge_key[edge] == key
            alive, edge = alive[known], edge[known]
            state[alive] = self.edge_target[edge]
            rank[alive] += self.edge_skip[edge]
            depth += 1
        return found

    def ids_of(self, rank: int) -> np.ndarray:
        return self.ids[self.offsets[rank]:self.offsets[rank + 1]]

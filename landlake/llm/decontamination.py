"""Benchmark decontamination: find and cut benchmark passages in documents.

The windows of ten consecutive words of every benchmark item form a hash set
that is broadcast in blocks of bounded size.  Each document is scanned once:
its words become numbers of the benchmark's vocabulary, runs of known words
are cut into windows, and a window counts only if all its words are equal.
An item with fewer than ten words is one window of its own length.

Defined cases: null or wordless texts have no words and no hits; items with a
null id or without words are ignored; items that repeat an id count once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.llm.batches import text_bytes
from landlake.session import ship_package

WINDOW_WORDS = 10
# Most words in one broadcast block of benchmark items (about 200 MB of windows).
BLOCK_WORDS = 1_000_000

# Words are runs of digits, ASCII letters and characters beyond ASCII; the
# table lower-cases A-Z and turns every other ASCII character into a blank.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TABLE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

FOUND = "n_words long, n_hit long, item_ids array<string>, clean_text string"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


@dataclass
class WindowSet:
    """Benchmark windows by length, over a numbered vocabulary (0: unknown word)."""

    vocabulary: dict = field(default_factory=dict)
    windows: dict = field(default_factory=dict)
    n_words: int = 0

    def add(self, item_id: str, text: bytes) -> None:
        words = words_of(text)
        if not words:
            return
        numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words],
                           np.int32)
        size = min(WINDOW_WORDS, len(words))
        known = self.windows.setdefault(size, {})
        for i in range(len(words) - size + 1):
            known.setdefault(numbers[i:i + size].tobytes(), set()).add(item_id)
        self.n_words += len(words)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a window of the set, and the ids of the items found."""
        hit, items = np.zeros(len(words), bool), set()
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(numbers == 0), [len(words)]))
        lengths = np.diff(gaps) - 1
        for size, known in self.windows.items():
            for run in np.flatnonzero(lengths >= size):
                for i in range(gaps[run] + 1, gaps[run + 1] - size + 1):
                    found = known.get(numbers[i:i + size].tobytes())
                    if found:
                        hit[i:i + size] = True
                        items |= found
        return hit, items


def _without(text: bytes, hit: np.ndarray) -> str:
    """``text`` without its runs of hit words and what stands between them."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def benchmark_blocks(benchmark: DataFrame):
    """The benchmark's windows, in sets of at most about BLOCK_WORDS words."""
    block = WindowSet()
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item_id, text in items.toLocalIterator():
        block.add(item_id, text.encode())
        if block.n_words >= BLOCK_WORDS:
            yield block
            block = WindowSet()
    yield block


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame,
                        text_column: str = "text", clean: bool = True) -> DataFrame:
    """``row`` (the input row), ``n_words``, ``n_hit``, ``item_ids`` and ``clean_text``.

    ``clean_text`` is the text without the hit passages, or null when there
    are none or ``clean`` is false.
    """
    spark = documents.sparkSession
    ship_package(spark)
    blocks = [spark.sparkContext.broadcast(block) for block in benchmark_blocks(benchmark)]
    rows = documents.select(F.struct(*[c for c in documents.columns if clean or c != text_column])
                            .alias("row"), F.col(text_column).cast("string").alias("text"))

    def scan(batches):
        for batch in batches:
            out = []
            for text in text_bytes(batch.column("text")):
                words = words_of(text)
                hit, items = np.zeros(len(words), bool), set()
                for block in blocks:
                    more_hit, more_items = block.value.find(words)
                    hit |= more_hit
                    items |= more_items
                out.append((len(words), int(hit.sum()), sorted(items),
                            _without(text, hit) if clean and items else None))
            columns = list(zip(*out)) or [[], [], [], []]
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["row", "n_words", "n_hit", "item_ids", "clean_text"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(scan, f"row {row_type}, {FOUND}")


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame,
                          text_column: str = "text") -> DataFrame:
    """``documents`` with every benchmark passage cut out of the text."""
    found = find_benchmark_text(documents, benchmark, text_column)
    return found.select(*[
        F.coalesce("clean_text", f"row.`{c}`").alias(c) if c == text_column else F.col(f"row.`{c}`")
        for c in documents.columns])

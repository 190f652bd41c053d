"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slices in which arrays of all tasks are added up.
SUMMED_SLICES = 16


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of every text, one at a time; a null text is empty."""
    binary = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for value in binary:
        yield value.as_py() or b""


class WordTokenizer:
    """A tokenizer file's merges, applied to one word at a time."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        """Every word's ids as little-endian unsigned 32-bit integers."""
        words = iter(words)
        while part := list(islice(words, 10_000)):
            for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The rows of ``counts`` with a count ``n`` above a threshold, which at most ``size`` rows are.

    The threshold comes from a histogram of the counts' logarithms.  Taking the
    first rows in order would send as many from every partition to the driver.
    ``counts`` is read twice, so it should be a written table.
    """
    level = F.floor(F.log2("n") * 16)
    lowest = None
    for found, rows in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        size -= rows
        if size < 0:
            break
        lowest = found
    return counts.where(level >= F.lit(lowest))


def summed(arrays: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of the arrays in a column of bytes; zeros if there are none.

    Tasks add up one slice of all arrays each, so that the driver gets a single
    array, however many there are.
    """
    slices = (arrays.rdd.flatMap(lambda row: enumerate(np.array_split(np.frombuffer(row[0], dtype), SUMMED_SLICES)))
              .reduceByKey(np.add, SUMMED_SLICES).collect())
    return np.concatenate([part for _, part in sorted(slices, key=lambda s: s[0])]) if slices else np.zeros(size, dtype)

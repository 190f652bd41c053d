"""Recursive character chunking of documents.

Packing pieces into chunks is sequential within one document, so each text is
split by a small Arrow-batched Python helper; documents are spread over
tasks by Spark and exploded back into rows with their chunk number.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from landlake.session import ship_package

CHUNK_SIZE = 500
CHUNK_OVERLAP = 100
# Separators tried in order: paragraph break, line break, space, characters.
SEPARATORS = ("\n\n", "\n", " ", "")


def _pieces(text: str, separator: str) -> list[str]:
    """Cut before each separator occurrence; the separator starts a piece."""
    if separator == "":
        return list(text)
    parts = text.split(separator)
    pieces = [parts[0]] + [separator + part for part in parts[1:]]
    return [piece for piece in pieces if piece]


def _emit(window, out: list[str]) -> None:
    chunk = "".join(window).strip()
    if chunk:
        out.append(chunk)


def _pack(pieces: list[str], size: int, overlap: int, out: list[str]) -> None:
    """Greedy packing with a trailing overlap of at most ``overlap``."""
    window: deque[str] = deque()
    total = 0
    for piece in pieces:
        length = len(piece)
        if window and total + length > size:
            _emit(window, out)
            while total > overlap or (total > 0 and total + length > size):
                total -= len(window.popleft())
        window.append(piece)
        total += length
    if window:
        _emit(window, out)


def _split(text: str, separators: tuple[str, ...], size: int, overlap: int,
           out: list[str]) -> None:
    rest: tuple[str, ...] = ()
    separator = separators[-1]
    for i, candidate in enumerate(separators):
        if candidate == "" or candidate in text:
            separator, rest = candidate, separators[i + 1:]
            break
    pending: list[str] = []
    for piece in _pieces(text, separator):
        if len(piece) < size:
            pending.append(piece)
            continue
        if pending:
            _pack(pending, size, overlap, out)
            pending = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            _emit([piece], out)
    if pending:
        _pack(pending, size, overlap, out)


def split_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               separators: tuple[str, ...] = SEPARATORS) -> list[str]:
    """Chunks of ``text``, each at most ``size`` code points, stripped, non-empty."""
    out: list[str] = []
    if text:
        _split(text, separators, size, overlap, out)
    return out


def chunk_texts(text, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                separators: tuple[str, ...] = SEPARATORS):
    """Column of ``array<string>`` chunks of a text column."""
    @pandas_udf("array<string>")
    def _chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, size, overlap, separators))
    return _chunks(text)


def chunk_documents(documents: DataFrame, text: str = "text", key: str = "file_path",
                    size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    keep: tuple[str, ...] = ("source", "location", "price", "area")) -> DataFrame:
    """One row per chunk: key, 0-based ``chunk_id``, chunk text, kept columns.

    Each chunk carries its document's attributes, even when its own text
    lacks them.  Documents are repartitioned first so that a table stored as
    a few large row groups still chunks in parallel.
    """
    ship_package(documents.sparkSession)
    exploded = documents.repartition(key).select(
        key, *keep, F.posexplode(chunk_texts(F.col(text), size, overlap)).alias("chunk_id", "chunk"))
    return exploded.select(key, F.col("chunk_id").cast("int"), F.col("chunk").alias("text"), *keep)

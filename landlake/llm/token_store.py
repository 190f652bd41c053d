"""Token ids on disk as directly addressable codes.

Ids are cut into bytes.  The first level holds every id's lowest byte; a
bitmap marks the ids that need another one, which stand in the next level, and
so on.  A rank directory counts the marks before every block of a bitmap, so
any token is found by a few lookups, without decoding what stands before it.

Documents are written in ascending id order, in segments of bounded size.  A
segment is one row of a Parquet folder, so any file system Spark writes to
can hold the store, and a lost task rewrites only its own segments.

Defined cases: a null text is empty and holds only the end id; documents that
repeat an id follow each other; a null id comes first.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlake.llm.batches import text_bytes
from landlake.llm.merges import BulkTokenizer, byte_letters
from landlake.session import ship_package

SEGMENT_TOKENS = 2_000_000
RANK_BLOCK = 64               # bytes of a bitmap between two entries of its directory
CACHE_WORDS = 400_000
TEXTS_TOGETHER = 200

LEVEL = "struct<codes: binary, more: binary, ranks: binary>"
SEGMENT = (f"doc_ids array<bigint>, ends array<bigint>, n_tokens bigint, levels array<{LEVEL}>")


def pack(ids: np.ndarray) -> list[dict]:
    """The levels of an array of ids."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        per_block = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BLOCK),
                                    dtype=np.uint32) if len(bitmap) else np.zeros(0, np.uint32)
        ranks = np.concatenate(([0], np.cumsum(per_block))).astype("<u4")
        levels.append({"codes": (rest & 0xFF).astype(np.uint8).tobytes(),
                       "more": bitmap.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


class PackedIds:
    """Random access to the ids of packed levels."""

    def __init__(self, levels: list[dict]):
        self.levels = [(np.frombuffer(level["codes"], np.uint8), np.frombuffer(level["more"], np.uint8),
                        np.frombuffer(level["ranks"], "<u4")) for level in levels]

    @staticmethod
    def _rank(more: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Marks before position ``i``."""
        block = i // 8 // RANK_BLOCK
        whole = more[block * RANK_BLOCK:i // 8]
        partial = int(more[i // 8]) & ((1 << i % 8) - 1) if i % 8 else 0
        return int(ranks[block]) + int(np.bitwise_count(whole).sum()) + partial.bit_count()

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for depth, (codes, more, ranks) in enumerate(self.levels):
            value |= int(codes[i]) << 8 * depth
            if not more[i // 8] >> i % 8 & 1:
                break
            i = self._rank(more, ranks, i)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids of positions ``start`` up to ``end``."""
        out = np.zeros(max(0, end - start), "<u4")
        at = np.arange(len(out))
        for depth, (codes, more, ranks) in enumerate(self.levels):
            if not len(at):
                break
            out[at] |= codes[start:end].astype(np.uint32) << np.uint32(8 * depth)
            bits = np.unpackbits(more[start // 8:(end + 7) // 8], bitorder="little")
            at = at[bits[start % 8:start % 8 + end - start] == 1]
            start, end = self._rank(more, ranks, start), self._rank(more, ranks, end)
        return out


# The pieces of a lower-cased word, and a mark that is put behind each.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x00]+")
_END = "\x01"


class WordEndBpe(BulkTokenizer):
    """A byte-level BPE tokenizer file for lower-case text, whose vocabulary marks the last byte of a word.

    The mark is merged with the byte before it first, as it is part of that byte.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        back, suffix = {letter: b for b, letter in byte_letters().items()}, parsed["model"]["end_of_word_suffix"]

        def spelt(token: str) -> bytes:
            body = token.removesuffix(suffix)
            return bytes(back[c] for c in body) + _END.encode() * (body != token)

        vocabulary = {spelt(token): i for token, i in parsed["model"]["vocab"].items()}
        merged = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        tokens = ([bytes([b]) for b in range(256)] + [bytes([b]) + _END.encode() for b in range(256)]
                  + [spelt(a + b) for a, b in merged])
        super().__init__(definition, {token: vocabulary[token] for token in tokens}, r"\x00|[^\x00\x01]+\x01",
                         [t["content"] for t in parsed["added_tokens"]])

    def prepare(self, joined: str) -> str:
        return _PIECES.sub(r"\g<0>" + _END, joined.lower())


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space.

    The unseen words of many texts go through the tokenizer together and stay in
    a cache of bounded size.
    """

    def __init__(self, definition: str):
        self.tokenizer = WordEndBpe(definition)
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Every text's token ids as little-endian unsigned 32-bit integers."""
        if len(self.cache) >= CACHE_WORDS:
            self.cache.clear()
        split = [text.split() for text in texts]
        unseen = list(set().union(*split).difference(self.cache))
        self.cache.update(zip(unseen, self.tokenizer.encode(word.decode("utf-8", "replace") for word in unseen)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The worker's encoder; a task finds the words that earlier tasks there have encoded."""
    return WordEncoder(definition)


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                 text_column: str = "text") -> None:
    """Encode every document, append ``end_id`` to each and write the store to ``folder``."""
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        shared = spark.sparkContext.broadcast(source.read())
    end = np.array([end_id], "<u4").tobytes()

    def segment(doc_ids, ids):
        ends = np.cumsum([len(i) // 4 for i in ids])
        levels = pack(np.frombuffer(b"".join(ids), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64())),
             pa.array([int(ends[-1])], pa.int64()),
             pa.array([levels], pa.list_(pa.struct([(n, pa.binary()) for n in ("codes", "more", "ranks")])))],
            ["doc_ids", "ends", "n_tokens", "levels"])

    def encode(batches):
        encoder, doc_ids, ids, size = worker_encoder(shared.value), [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(first, TEXTS_TOGETHER)
                encoded = encoder.encode(list(text_bytes(part.column("text"))))
                for doc_id, found in zip(part.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield segment(doc_ids, ids)
                        doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield segment(doc_ids, ids)

    (documents.select(F.col("doc_id").cast("long"), F.col(text_column).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENT).write.parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``segment`` (its number), ``start`` in it, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packed, ends = PackedIds(row["levels"]), row["ends"]
                starts = [0, *ends[:-1]]
                for k in range(0, len(ends), 1000):
                    spans = list(zip(starts[k:k + 1000], ends[k:k + 1000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][k:k + 1000], pa.int64()),
                         pa.array([row["segment"]] * len(spans), pa.int64()),
                         pa.array([a for a, _ in spans], pa.int64()),
                         pa.array([b - a for a, b in spans], pa.int64()),
                         pa.array([packed.slice(a, b).tobytes() for a, b in spans], pa.binary())],
                        ["doc_id", "segment", "start", "n_tokens", "ids"])

    return _segments(spark, folder).select("segment", "doc_ids", "ends", "levels").mapInArrow(
        decode, "doc_id long, segment long, start long, n_tokens long, ids binary")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The store's rows, each numbered by the file it is in and its place there."""
    stored = spark.read.schema(SEGMENT).parquet(folder)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    return stored.select("*", (part * (1 << 24) + F.col("_metadata.row_index")).alias("segment"))


def segment_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``segment`` and ``first``, the number of ids in all segments before it.

    One row stands for SEGMENT_TOKENS ids, so a single ordered window is small.
    """
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return _segments(spark, folder).select(
        "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

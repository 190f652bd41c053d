"""Byte-level BPE encoding and decoding of whole corpora.

The corpus' most frequent words are counted, encoded once and compiled into a
lexicon automaton (``lexicon``) that every worker maps into memory.  Other
words are merged exactly by the tokenizer library, many at a time, and
remembered in a cache of bounded size.

A word here is a blank with the characters up to the next one, which the
tokenizer's split pattern never joins across.  Longer runs of white space stay
in one piece with the words beside them.

Defined cases: a null or empty text has no tokens and decodes to an empty
text; special tokens written in a text are encoded as such.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.llm.batches import most_frequent, text_bytes
from landlake.llm.lexicon import Lexicon, build, save
from landlake.llm.merges import BulkTokenizer, byte_letters
from landlake.session import new_run_dir, ship_package

# Words compiled into the lexicon: the most frequent of the whole corpus.
LEXICON_WORDS = 50_000
# Entries of a worker's cache, and of its word counter, before it starts afresh.
CACHE_WORDS = 400_000
TEXTS_TOGETHER = 200

# Places where the tokenizer always splits: before a blank between two visible characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_LONG_SPACE = re.compile(r"\s (?=\s|\Z)|\A (?=\s|\Z)")

# The split pattern of byte-level tokenizers, for words joined by NUL characters.
_SPLIT = (r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+"
          r"|\s+(?![^\s\x00])|\s+")


class ByteBpe(BulkTokenizer):
    """A byte-level BPE tokenizer file: its merges, and the bytes of every id.

    ``special`` says whether special tokens written in a text count as such.
    """

    def __init__(self, definition: str, special: bool = True):
        parsed = json.loads(definition)
        back = {letter: b for b, letter in byte_letters().items()}
        vocabulary = {bytes(back[c] for c in token): i for token, i in parsed["model"]["vocab"].items()}
        added = {t["id"]: t["content"] for t in parsed["added_tokens"]}
        merged = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        tokens = [bytes([b]) for b in range(256)] + [bytes(back[c] for c in a + b) for a, b in merged]
        super().__init__(definition, {token: vocabulary[token] for token in tokens}, _SPLIT,
                         [*added.values()] if special else [])
        self.tokenizer.encode_special_tokens = not special
        self.bytes_of = {i: token for token, i in vocabulary.items()}
        self.bytes_of |= {i: content.encode() for i, content in added.items()}

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def words_of(text: str) -> list[str]:
    """The text cut before blanks, except those in or next to longer white space."""
    if _LONG_SPACE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + word for word in rest]


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` over all documents."""
    ship_package(documents.sparkSession)

    def tally(batches):
        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                counts.update(words_of(text.decode("utf-8", "replace")))
                if len(counts) >= CACHE_WORDS:
                    yield flush()
                    counts = Counter()
        yield flush()

    partial = documents.select(F.col(text_column).cast("string").alias("text")).mapInArrow(
        tally, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(documents: DataFrame, bpe: ByteBpe, text_column: str = "text",
                    size: int = LEXICON_WORDS) -> str:
    """Write the automaton of the ``size`` most frequent words; returns its file."""
    folder = new_run_dir(documents.sparkSession, "word-counts")
    count_words(documents, text_column).where("n > 1").write.parquet(folder)
    frequent = most_frequent(documents.sparkSession.read.parquet(folder), size)
    words = [row.word for row in frequent.select("word").collect()]
    parts = build({word.encode(): np.frombuffer(ids, "<u4") for word, ids in zip(words, bpe.encode(words))})
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    save(parts, path)
    return path


class CorpusEncoder:
    """Encodes texts with the lexicon first and exact merges for other words."""

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's token ids as little-endian unsigned 32-bit integers."""
        if len(self.cache) >= CACHE_WORDS:
            self.cache.clear()
        cache, split = self.cache, list(map(words_of, texts))
        unseen, others = list(set().union(*split).difference(cache)), []
        for word, rank in zip(unseen, self.lexicon.ranks([word.encode() for word in unseen]).tolist()):
            if rank >= 0:
                cache[word] = self.lexicon.ids_of(rank).astype("<u4").tobytes()
            else:
                others.append(word)
        cache.update(zip(others, self.bpe.encode(others)))
        return [b"".join(map(cache.__getitem__, words)) for words in split]


def encode_documents(documents: DataFrame, tokenizer_file: str,
                     text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text), ``ids`` and ``decoded`` of every document.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the
    text the ids stand for.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    path = compile_lexicon(documents, ByteBpe(definition), text_column)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    shared = spark.sparkContext.broadcast(definition)
    rows = documents.select(F.struct(*[c for c in documents.columns if c != text_column]).alias("row"),
                            F.col(text_column).cast("string").alias("text"))

    def encode(batches):
        encoder = CorpusEncoder(ByteBpe(shared.value), Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                ids = encoder.encode([text.decode("utf-8", "replace") for text in text_bytes(part.column("text"))])
                decoded = [encoder.bpe.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["row", "ids", "decoded"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row {row_type}, ids binary, decoded string")

"""Token counts of documents, remembered by what a text says.

A count depends only on the text and the tokenizer.  The cache is a Parquet
folder with one part for each tokenizer version, which maps the digest of a
text to its count.  Counting joins the documents' digests to it, encodes each
text that it lacks once, however many documents repeat it, and appends the new
counts.  Texts move between machines only if they have to be encoded.

Texts are normalised before their digest is taken: a null text is empty, and
invalid UTF-8 is replaced, as tokenizers read it.

Defined cases: an empty text has no tokens; rows that repeat an id or a text
each get their count; two runs that add the same text at once leave two equal
entries, of which later runs read one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from importlib.metadata import version as library_version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.llm.batches import WordTokenizer, text_bytes
from landlake.llm.byte_bpe import ByteBpe, words_of
from landlake.llm.sentence_pieces import PieceBpe, words_behind_blanks
from landlake.session import new_run_dir, ship_package

CACHE_WORDS = 400_000
TEXTS_TOGETHER = 200
# Most digests that are broadcast to pick out the texts to encode; beyond it they are joined.
BROADCAST_DIGESTS = 500_000
ENTRY = "digest binary, n_tokens long"


def tokenizer_version(tokenizer_file: str, definition: bytes) -> str:
    """Digest of everything that decides a count: the file, and the library with its version."""
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    return hashlib.sha256(f"{library} {library_version(library)} ".encode() + definition).hexdigest()


class TokenCounter:
    """Counts the tokens of texts; words are encoded once and stay in a cache of bounded size."""

    def __init__(self, definition: bytes):
        self.counts: dict[str, int] = {}
        if definition[:1] != b"{":
            self.split, self.encode = words_behind_blanks, PieceBpe(definition).encode
            return
        parsed = json.loads(definition)
        before = parsed["pre_tokenizer"] or {}
        by_word = (parsed["normalizer"] is None and before.get("type") == "ByteLevel"
                   and before["use_regex"] and not before["add_prefix_space"])
        tokenizer = (ByteBpe if by_word else WordTokenizer)(definition.decode())
        self.split, self.encode = words_of if by_word else lambda text: [text], tokenizer.encode

    def count(self, texts: list[str]) -> list[int]:
        if len(self.counts) >= CACHE_WORDS:
            self.counts.clear()
        split = [self.split(text) if text else [] for text in texts]
        unseen = list(set().union(*split).difference(self.counts))
        self.counts.update(zip(unseen, (len(ids) // 4 for ids in self.encode(unseen))))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def _encoded(texts: DataFrame, definition: bytes) -> DataFrame:
    """``digest`` and ``n_tokens`` of every row of ``texts``."""
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.column("text").slice(start, TEXTS_TOGETHER)
                found += counter.count([text.decode("utf-8", "replace") for text in text_bytes(part)])
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(found, pa.int64())],
                                             ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, ENTRY)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(ENTRY).parquet(folder)
    except AnalysisException:                  # nothing has been counted with this tokenizer
        return spark.createDataFrame([], ENTRY)


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str, text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text), ``n_bytes`` and ``n_tokens`` of every document.

    ``cache`` is the folder of remembered counts, which the call extends.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as source:
        definition = source.read()
    entries = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(tokenizer_file, definition)}"
    folder = new_run_dir(spark, "token-counts")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.make_valid_utf8(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = written(documents.select(F.struct(*[c for c in documents.columns if c != text_column]).alias("row"),
                                    digest, F.octet_length(text).cast("long").alias("n_bytes")), "rows")
    remembered = _stored(spark, entries).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    wanted = written(rows.select("digest").distinct().join(remembered, "digest", "left"), "wanted")

    misses = wanted.where("n_tokens is null").select("digest")
    n_misses = misses.count()
    counts = wanted.where("n_tokens is not null")
    if n_misses:
        texts = documents.select(digest, text.alias("text"))
        if few := n_misses <= BROADCAST_DIGESTS:
            texts = texts.join(F.broadcast(misses), "digest", "left_semi")
        texts = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
        if not few:
            texts = texts.join(misses, "digest", "left_semi")
        new = written(_encoded(texts, definition), "new")
        new.write.mode("append").parquet(entries)
        counts = counts.union(new)
    return rows.join(counts, "digest").select("row", "n_bytes", "n_tokens")

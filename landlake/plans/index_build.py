"""Corpus to searchable index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.operators.chunking import chunk_documents
from landlake.operators.embedding import EncoderSpec, embed_texts
from landlake.operators.listings import listing_documents
from landlake.sinks.index import write_index


@dataclass
class IndexBuild:
    manifest: dict | None
    raw_docs: DataFrame
    chunks: DataFrame


def index_chunks(corpus: DataFrame) -> DataFrame:
    """Chunks of a lenient corpus (``file_path, source, text``) with attributes."""
    return chunk_documents(listing_documents(corpus))


def build_index(corpus: DataFrame, root: str, encoder: EncoderSpec) -> IndexBuild:
    """Extract attributes, chunk, embed and commit a new index version.

    The manifest of the new version also reports the build: documents read
    (``raw_docs``) and chunks made (``chunks``).
    """
    chunks = index_chunks(corpus)
    embedded = embed_texts(chunks, encoder)
    raw_docs = corpus.select("file_path").count()
    manifest = write_index(embedded, root, encoder, {"raw_docs": raw_docs})
    return IndexBuild(manifest, corpus, chunks)


def lake_corpus(current_docs: DataFrame) -> DataFrame:
    """Current lake documents as a corpus: content as text, filename as source."""
    return current_docs.select("file_path", F.col("filename").alias("source"),
                               F.col("content").alias("text"))


def index_summary(corpus: DataFrame) -> DataFrame:
    """Documents read and chunks made, from one pass over the corpus."""
    from landlake.operators.chunking import chunk_texts
    docs = corpus.select(F.size(chunk_texts(F.col("text"))).alias("n"))
    return docs.agg(F.count(F.lit(1)).alias("raw_docs"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("chunks"))

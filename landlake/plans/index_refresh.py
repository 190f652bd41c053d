"""Bringing an index up to date without encoding texts again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.operators.embedding import EncoderSpec, embed_texts
from landlake.plans.index_build import index_chunks
from landlake.schemas import INDEX_COLUMNS
from landlake.session import new_run_dir
from landlake.sinks.index import write_index
from landlake.sources.index import read_index


def refresh_index(corpus: DataFrame, root: str, encoder: EncoderSpec) -> dict | None:
    """Commit a new version of the index under ``root`` that holds the chunks of ``corpus``.

    Every distinct chunk text takes its vector from the current version if that
    has the text, in any document, and goes through the encoder once if not;
    ``reused`` tells which.  Chunks that ``corpus`` no longer gives leave the
    index.  An index of another encoder is refused, since vectors of different
    encoders can't be compared.
    """
    spark, folder = corpus.sparkSession, new_run_dir(corpus.sparkSession, "index-refresh")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    stored = read_index(spark, root, encoder).groupBy(text_key).agg(F.any_value("embedding").alias("embedding"))
    chunks = written(index_chunks(corpus).select("*", text_key), "chunks")
    texts = written(chunks.groupBy("text_key").agg(F.any_value("text").alias("text"))
                    .join(stored, "text_key", "left"), "texts")
    known = texts.where("embedding is not null").select("text_key", "embedding", F.lit(True).alias("reused"))
    new = embed_texts(texts.where("embedding is null").select("text_key", "text"), encoder).select(
        "text_key", "embedding", F.lit(False).alias("reused"))
    # Both sides are plain tables, so a text that very many documents share can be split in the join.
    vectors = written(known.union(new), "vectors")
    return write_index(chunks.join(vectors, "text_key"), root, encoder, columns=[*INDEX_COLUMNS, "reused"])

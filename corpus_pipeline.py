"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as a table on shared
storage.  A run that is given the folder of a failed one repeats only the stage
that failed and those behind it.

Defined cases are those of the stages: texts that are null, empty or too short
go in the first one; an empty table stays empty; of rows that repeat an id, each
is judged by its own text; columns besides ``doc_id`` and ``text`` are kept as
they are until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.jobs.tables import read_table
from landlake.llm import byte_bpe, decontamination, near_duplicates, quality_model, quality_rules
from landlake.llm.jobs import labelled_statistics, tokenizer_path
from landlake.session import new_run_dir
from landlake.sinks.versioned import VersionedTable


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, keeps."""
    folder = new_run_dir(spark, "statistics")
    labels = read_table(spark, data_dir, "labels")
    quality_model.document_statistics(docs).write.parquet(folder)
    model = quality_model.train(labelled_statistics(spark.read.parquet(folder), labels))
    return quality_model.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages they share with the benchmark."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` (little-endian 32-bit) of every document."""
    encoded = byte_bpe.encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``data_dir``; the encoded corpus.

    Stages that are complete in ``folder``, a new one by default, are not run again.
    """
    folder = folder or new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stored = VersionedTable(spark, f"{folder}/{number}")
        if stored.current() is None:
            stored.commit(stage(spark, docs, data_dir))
        docs = stored.read()
    return docs

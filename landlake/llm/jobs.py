"""Corpus-preparation jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads whole tables from
``data_dir/<table>.parquet`` and returns one row per input row or result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.jobs.tables import read_table
from landlake.llm import (byte_bpe, conversations, decontamination, filter_audit, language_model, near_duplicates,
                          quality_model, quality_rules, token_alignment, token_counts, token_store, url_filter)
from landlake.session import new_run_dir


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rejected_by")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they come from."""
    found = decontamination.find_benchmark_text(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), clean=False)
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def store_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids in the addressable format, read back from the files."""
    folder = new_run_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"),
                             tokenizer_path("word_bpe_49k.json"), 1, folder)
    digests = token_store.read_tokens(spark, folder).select(
        "doc_id", "segment", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return digests.join(token_store.segment_starts(spark, folder), "segment").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the byte-level BPE ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                        tokenizer_path("byte_bpe_50k.json"))
    return encoded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


# Curated URL rules: host and the start of the path, with their verdicts.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the curated rules or by those mined from them."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def labelled_statistics(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: four fifths of the labelled documents, by a hash of their id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return (stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
            .where(fold != 0).withColumn("calibrate", fold == 4))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    folder = new_run_dir(spark, "statistics")
    quality_model.document_statistics(read_table(spark, data_dir, "documents")).write.parquet(folder)
    stats = spark.read.parquet(folder)
    model = quality_model.train(labelled_statistics(stats, read_table(spark, data_dir, "labels")))
    return quality_model.score_statistics(stats, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= quality_model.KEEP_SCORE).cast("int").alias("predicted"))


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return conversations.render_conversations(read_table(spark, data_dir, "conversations"))


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-probability of every document, learnt from nine tenths of them by a hash of the id."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(documents, documents.where(~held_out))
    return scored.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn(
        "held_out", held_out)


# Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 512


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it is longer than a training sequence."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                        tokenizer_path("byte_bpe_50k.json"), new_run_dir(spark, "token-cache"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in all of their orders."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer belong together in every document."""
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"),
                                           tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

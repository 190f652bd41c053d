"""Jobs over the document file tree (the ``text_files`` listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.functions.messages import message_key as key_expr
from landlake.functions.messages import message_value
from landlake.jobs.tables import DOCUMENT_ROOT, read_table
from landlake.sources import files


def path_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain, file name and root-relative path of every file in the listing."""
    return files.path_attributes(read_table(spark, data_dir, "text_files"), DOCUMENT_ROOT)


def scan_text_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict scan: one document per .txt file that is valid UTF-8."""
    return files.scan_text_tree(read_table(spark, data_dir, "text_files"), DOCUMENT_ROOT)


def scan_corpus_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient scan: every file with an extension, invalid bytes dropped."""
    return files.scan_corpus_lenient(read_table(spark, data_dir, "text_files"), DOCUMENT_ROOT)


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message key (UTF-8 of domain_filename) of every strictly scanned document."""
    docs = scan_text_tree(spark, data_dir)
    return docs.select("file_path", key_expr(F.col("domain"), F.col("filename")).alias("key"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message value (UTF-8 JSON of the four fields) of every strictly scanned document."""
    docs = scan_text_tree(spark, data_dir)
    return docs.select("file_path", message_value(
        F.col("domain"), F.col("filename"), F.col("content"), F.col("file_path")).alias("value"))

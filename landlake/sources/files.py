"""Document file trees as tables.

A file tree is read with Spark's ``binaryFile`` source (one row per file with
``path`` and raw ``content``); a table with the same two columns can stand in
for it.  The scans below derive documents from such a listing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlake.functions.text import decode_dropping, decode_strict, unify_newlines


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_file_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` as ``path, modification_time, length, content``.

    Unreadable files are skipped rather than failing the scan, and a
    missing root gives no rows.  Spark itself skips empty files and names
    starting with "_" or ".".
    """
    reader = (spark.read.format("binaryFile")
              .option("recursiveFileLookup", "true")
              .option("ignoreCorruptFiles", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        return reader.load(root)
    except AnalysisException:
        # A missing root holds no files.
        return spark.createDataFrame([], BINARY_FILE_SCHEMA)


def _unscheme_local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:/") else path


def _root_parts(root: str) -> tuple[str, str]:
    trimmed = _unscheme_local(root).rstrip("/")
    while trimmed.startswith("//"):
        trimmed = trimmed[1:]
    return trimmed + "/", trimmed.rsplit("/", 1)[-1]


def _plain_path(path: Column) -> Column:
    """The path without a local ``file:`` scheme, as Spark's file sources add it."""
    return F.regexp_replace(path, r"^file:(?://)?(?=/)", "")


def path_attributes(files: DataFrame, root: str) -> DataFrame:
    """``path, domain, filename, file_path`` of every file under ``root``.

    Paths may carry a local ``file:`` scheme (as ``binaryFile`` reports them)
    or none; other schemes (``hdfs://``, ``s3a://``) must appear in ``root``
    too.

    ``file_path`` is the path relative to the root, ``filename`` its last
    component and ``domain`` the folder just above the file, or the root's
    own name for a file directly under the root.  Nothing is normalised.
    """
    prefix, root_name = _root_parts(root)
    plain = _plain_path(F.col("path"))
    rel = F.substring(plain, len(prefix) + 1, 1 << 30)
    parts = F.split(rel, "/")
    return files.where(plain.startswith(prefix)).select(
        "path",
        F.when(F.size(parts) > 1, F.element_at(parts, -2))
         .otherwise(F.lit(root_name)).alias("domain"),
        F.element_at(parts, -1).alias("filename"),
        rel.alias("file_path"))


def _with_attributes(files: DataFrame, root: str, extra: list[Column]) -> DataFrame:
    prefix, root_name = _root_parts(root)
    plain = _plain_path(F.col("path"))
    rel = F.substring(plain, len(prefix) + 1, 1 << 30)
    parts = F.split(rel, "/")
    return files.where(plain.startswith(prefix)).select(
        rel.alias("file_path"),
        F.when(F.size(parts) > 1, F.element_at(parts, -2))
         .otherwise(F.lit(root_name)).alias("domain"),
        F.element_at(parts, -1).alias("filename"),
        *extra)


def is_text_file(filename: Column) -> Column:
    """Base name ends with ".txt", case-sensitive."""
    return filename.endswith(".txt")


def scan_text_tree(files: DataFrame, root: str) -> DataFrame:
    """Strict scan: one document per ``.txt`` file that is valid UTF-8.

    Columns ``file_path, domain, filename, content``; CRLF and lone CR become
    LF, a leading BOM stays as U+FEFF.  Invalid UTF-8 skips the file.
    """
    docs = _with_attributes(files, root, [decode_strict(F.col("content")).alias("text")])
    return (docs.where(is_text_file(F.col("filename")) & F.col("text").isNotNull())
            .select("file_path", "domain", "filename",
                    unify_newlines(F.col("text")).alias("content")))


def scan_corpus_lenient(files: DataFrame, root: str) -> DataFrame:
    """Lenient scan: every file whose name has a ".", invalid bytes dropped.

    Columns ``file_path, source, text``; CRLF and lone CR become LF.
    """
    docs = _with_attributes(files, root, [F.col("content")])
    return (docs.where(F.col("filename").contains("."))
            .select("file_path", F.col("filename").alias("source"),
                    unify_newlines(decode_dropping(F.col("content"))).alias("text")))

"""Statistics of a set of valid documents.

All are plain aggregates with a map-side partial step, so the shuffle carries
one row per domain per task whatever the skew between domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_count(documents: DataFrame) -> DataFrame:
    return documents.agg(F.count(F.lit(1)).alias("doc_count"))


def domain_counts(documents: DataFrame) -> DataFrame:
    """Valid documents per domain; domains compare as exact strings."""
    return documents.groupBy("domain").agg(F.count(F.lit(1)).alias("doc_count"))


def content_size_stats(documents: DataFrame, content: str = "content") -> DataFrame:
    """Min, max, exact mean and total content length in code points."""
    size = F.length(F.col(content))
    return documents.select(size.alias("size")).agg(
        F.min("size").cast("int").alias("min_size"),
        F.max("size").cast("int").alias("max_size"),
        F.avg("size").cast("double").alias("avg_size"),
        F.sum("size").cast("bigint").alias("total_size"))


def rank_domains(counts: DataFrame) -> DataFrame:
    """Domains by descending count, ties by domain in byte order, ranked 1..n.

    Ranked with a range-partitioned global numbering, so no single task
    has to hold every domain.
    """
    from landlake.operators.ordering import global_row_number
    return global_row_number(counts.select("domain", "doc_count"),
                             [F.desc("doc_count"), F.asc("domain")])


def preview_documents(documents: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows by domain, filename and path (nulls first)."""
    return (documents
            .select("domain", "filename", "file_path")
            .orderBy(F.asc_nulls_first("domain"), F.asc_nulls_first("filename"),
                     F.asc_nulls_first("file_path"))
            .limit(n))


def lake_partition_report(lake: DataFrame) -> DataFrame:
    """Documents and content size per lake partition (stream, batch, domain).

    A plain aggregate over the partition columns, to watch how evenly the
    lake layout spreads: one hot domain shows up as one heavy partition per
    batch.
    """
    return (lake.groupBy("stream", "batch_id", "domain")
            .agg(F.count(F.lit(1)).alias("doc_count"),
                 F.sum(F.length("content")).cast("bigint").alias("total_size"))
            .withColumn("share", F.col("doc_count") / F.sum("doc_count").over(
                Window.partitionBy("stream", "batch_id"))))


def price_by_district(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Listings with a price per district: count and price quartiles.

    Quartiles are approximate (``percentile_approx``), computed with partial
    aggregation, so a district holding most listings costs no more than
    any other.
    """
    priced = listings.where(F.col("location").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        F.max("price").alias("max_price")).select(
        "location", "listings", "min_price",
        F.col("quartiles")[0].alias("p25"), F.col("quartiles")[1].alias("median"),
        F.col("quartiles")[2].alias("p75"), "max_price")

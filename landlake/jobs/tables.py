"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Root folder of the document tree that the ``text_files`` listing describes.
DOCUMENT_ROOT = "/srv/listings/docs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

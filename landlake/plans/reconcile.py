"""Delivery check from the file tree to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.plans.publish import document_messages
from landlake.sinks.messages import KafkaTopic, write_messages

_FIELDS = ["domain", "filename", "content"]


def compare_delivery(tree: DataFrame, lake: DataFrame) -> DataFrame:
    """Every path of the scanned tree or the current lake documents, with its state.

    ``state`` is "missing" (only in the tree), "orphan" (only in the lake),
    "current" or "outdated"; ``file`` holds the tree's document.
    """
    files = tree.select("file_path", F.struct(*_FIELDS).alias("file"))
    delivered = lake.select("file_path", F.struct(*_FIELDS).alias("delivered"), "kafka_timestamp")
    state = (F.when(F.col("delivered").isNull(), "missing").when(F.col("file").isNull(), "orphan")
             .when(F.col("file") == F.col("delivered"), "current").otherwise("outdated"))
    return files.join(delivered, "file_path", "full_outer").select(
        "file_path", state.alias("state"), F.col("kafka_timestamp").alias("lake_timestamp"), "file")


def republish(compared: DataFrame, target: KafkaTopic | str) -> None:
    """Publish the missing and the outdated documents again."""
    due = compared.where(F.col("state").isin("missing", "outdated")).select("file_path", "file.*")
    write_messages(document_messages(due), target)

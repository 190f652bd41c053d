"""Current documents of the lake: an upsert keyed by file path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = ["file_path", "domain", "filename", "content", "kafka_timestamp"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """The newest version of every non-null ``file_path``.

    Newest means the latest ``kafka_timestamp``, then the larger partition,
    then the larger offset; offset order alone never decides, so a late
    message does not replace a newer one.  ``max_by`` aggregates map-side
    first, so a hot path republished all day costs one row per task in the
    shuffle, not one per version.
    """
    ordering = F.struct("kafka_timestamp", "partition", "offset")
    version = F.struct("domain", "filename", "content", "kafka_timestamp", "partition", "offset")
    best = (rows.where(F.col("file_path").isNotNull())
            .groupBy("file_path").agg(F.max_by(version, ordering).alias("v")))
    return best.select("file_path", "v.domain", "v.filename", "v.content",
                       "v.kafka_timestamp", "v.partition", "v.offset")


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` lake rows into a current-documents table.

    The merge is a max over both inputs, so rerunning it on the same input
    changes nothing and the order of merges does not matter.
    """
    cols = CURRENT_COLUMNS + ["partition", "offset"]
    rows = incoming.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_versions(rows)

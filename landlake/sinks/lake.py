"""The document lake: Parquet partitioned by stream, batch and domain.

Each batch is written as a new committed attempt (see ``attempts``), so
writing the same batch again replaces its output instead of adding rows,
and nothing already written is ever deleted.  Write errors propagate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlake.schemas import LAKE_COLUMNS
from landlake.sinks.attempts import AttemptTable

# Stored columns of a lake row; ``domain`` is the last, partitioning column.
LAKE_DATA_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("domain", T.StringType()),
])


def write_lake(documents: DataFrame, root: str, stream: str, batch_id: int) -> str:
    """Write one batch of stamped documents under ``root``; returns the attempt."""
    rows = documents.select(*[f.name for f in LAKE_DATA_SCHEMA.fields])
    return AttemptTable(documents.sparkSession, root).write(rows, stream, batch_id, ("domain",))


def read_lake(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """The lake with domains exactly as written.

    The schema is explicit, so a domain such as "007" stays text; the empty
    domain, which Parquet partitioning stores as null, is restored to "".
    """
    lake = AttemptTable(spark, root).read(LAKE_DATA_SCHEMA)
    lake = lake.withColumn("domain", F.coalesce(F.col("domain"), F.lit("")))
    cols = LAKE_COLUMNS + (["partition", "offset", "stream", "batch_id"] if with_position else [])
    return lake.select(*cols)

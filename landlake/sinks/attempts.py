"""Batch outputs that a replay replaces without deleting anything.

Each write of a (stream, batch) lands in a fresh ``attempt=`` partition and
is then recorded by a one-row commit under ``_commits``.  Readers keep, per
(stream, batch), only the latest committed attempt: an attempt that failed
half-way has no commit and is never read, and a replayed batch supersedes
its earlier attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


class AttemptTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, stream: str, batch_id: int,
              partition_by: tuple[str, ...] = ()) -> str:
        return self.write_group({None: df}, stream, batch_id, partition_by)

    def write_group(self, frames: dict, stream: str, batch_id: int,
                    partition_by: tuple[str, ...] = ()) -> str:
        """Write several tables of one batch under a single commit.

        A key of None writes directly under the root; any other key names a
        sub-table read back with ``read(schema, table=key)``.
        """
        attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        for table, df in frames.items():
            base = self.root if table is None else f"{self.root}/{table}"
            folder = f"{base}/stream={stream}/batch_id={batch_id}/attempt={attempt}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
            writer.parquet(folder)
        commit = {"committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                  "stream": stream, "batch_id": int(batch_id), "attempt": attempt}
        # A row of literals needs no Python worker, which would cost each small batch some tenths of a second.
        (self.spark.range(0, 1, 1, 1).select(*[F.lit(commit[f.name]).cast(f.dataType).alias(f.name)
                                               for f in COMMIT_SCHEMA.fields])
         .write.mode("errorifexists")
         .json(f"{self.root}/_commits/{stream}-{batch_id}-{attempt}"))
        return attempt

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return None

    def read(self, schema: T.StructType, table: str | None = None) -> DataFrame:
        """Rows of the latest committed attempt of every batch.

        ``schema`` lists the data columns followed by any ``partition_by``
        columns; the stream, batch and attempt columns are added.
        """
        full = T.StructType(list(schema.fields) + [
            T.StructField("stream", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("attempt", T.StringType())])
        commits = self.commits()
        if commits is None:
            return self.spark.createDataFrame([], full)
        # The filter is always true; with one, the join prunes the partitions
        # of superseded attempts while the query runs.
        latest = commits.where(F.col("committed_at") > "").groupBy("stream", "batch_id").agg(
            F.max_by("attempt", "committed_at").alias("attempt"))
        base = self.root if table is None else f"{self.root}/{table}"
        data = self.spark.read.schema(full).parquet(base)
        # One commit row per batch: small, but it grows with the life of the
        # stream, so adaptive execution decides from its measured size
        # whether to broadcast it.
        return data.join(latest, ["stream", "batch_id", "attempt"], "left_semi")

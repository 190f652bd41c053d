"""Topic to lake as a Structured Streaming query.

Each micro-batch is decoded and validated with the batch operators, stamped
with one processing time, persisted once, and then written to the lake and
summarised (count, content sizes, ranked domain counts, a 3-row preview).
Every output is a new committed attempt of its stream and batch id, and readers
keep the latest one, so a batch replayed after a failure replaces its own
output and the sinks stay exactly-once together with the checkpoint.  An
empty batch writes nothing.  Any write error fails the batch, so it is not
committed and is replayed on restart.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landlake.operators import documents, stats
from landlake.schemas import BATCH_STATS_SCHEMA
from landlake.sinks.attempts import AttemptTable
from landlake.sinks.lake import write_lake
from landlake.sinks.messages import KafkaTopic
from landlake.sources.messages import read_message_stream

BATCH_INTERVAL = "10 seconds"


@dataclass
class IngestPaths:
    """Where one ingest writes: the lake and its per-batch reports.

    The reports (``batch_stats``, ``domain_ranks``, ``previews``) of a batch
    share one commit under ``reports``.
    """
    lake: str
    reports: str


@dataclass
class BatchIngestor:
    """The ``foreachBatch`` handler of the ingest stream."""
    paths: IngestPaths
    stream: str
    clock: Callable[[], dt.datetime] = documents.utc_now
    batches: list = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamped = documents.stamp_processed_at(batch, self.clock)
        stamped.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if stamped.isEmpty():
                return
            write_lake(stamped, self.paths.lake, self.stream, batch_id)
            report = stamped.select(F.length("content").alias("size")).agg(
                F.count(F.lit(1)).alias("doc_count"),
                F.min("size").cast("int").alias("min_size"),
                F.max("size").cast("int").alias("max_size"),
                F.avg("size").cast("double").alias("avg_size"),
                F.sum("size").cast("bigint").alias("total_size"))
            AttemptTable(stamped.sparkSession, self.paths.reports).write_group({
                "batch_stats": report,
                "domain_ranks": stats.rank_domains(stats.domain_counts(stamped)),
                "previews": stats.preview_documents(stamped)}, self.stream, batch_id)
            self.batches.append(batch_id)
        finally:
            stamped.unpersist()


def valid_document_stream(spark: SparkSession, source: KafkaTopic | str,
                          max_per_trigger: int | None = None) -> DataFrame:
    messages = read_message_stream(spark, source, max_per_trigger)
    return documents.valid_documents(documents.decode_messages(messages))


def stream_id(checkpoint: str) -> str:
    """Lake stream id of a checkpoint folder.

    Batch ids restart at 0 with a new checkpoint, so the id that keeps
    their outputs apart is derived from the checkpoint location itself.
    """
    return "ingest-" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def start_ingest(spark: SparkSession, source: KafkaTopic | str, paths: IngestPaths,
                 checkpoint: str, stream: str | None = None, available_now: bool = False,
                 interval: str = BATCH_INTERVAL, max_per_trigger: int | None = None,
                 clock: Callable[[], dt.datetime] = documents.utc_now) -> StreamingQuery:
    """Start the ingest query with its own checkpoint folder.

    ``available_now`` reads everything there is and stops; otherwise a
    micro-batch runs every ``interval``.  A restart on the same checkpoint
    resumes after the last committed batch.  ``stream`` names the query's
    part of the lake and defaults to an id derived from the checkpoint.
    """
    stream = stream or stream_id(checkpoint)
    handler = BatchIngestor(paths, stream, clock)
    writer = (valid_document_stream(spark, source, max_per_trigger).writeStream
              .queryName(stream.replace("-", "_"))
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_then_stop(query: StreamingQuery, min_batches: int = 1, timeout_s: float = 3600.0) -> None:
    """Let a running query commit at least ``min_batches`` batches, then stop it.

    Raises TimeoutError if it has not committed them in ``timeout_s`` seconds.
    """
    deadline = time.time() + timeout_s
    try:
        while sum(p.get("numInputRows", 0) > 0 for p in query.recentProgress) < min_batches:
            if query.exception() is not None:
                raise query.exception()
            if time.time() > deadline:
                raise TimeoutError(f"no {min_batches} committed batches in {timeout_s} s")
            time.sleep(0.2)
    finally:
        query.stop()


def read_batch_stats(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """One row per committed non-empty batch."""
    data = T.StructType([f for f in BATCH_STATS_SCHEMA.fields if f.name != "batch_id"])
    return AttemptTable(spark, paths.reports).read(data, table="batch_stats").select(
        *[f.name for f in BATCH_STATS_SCHEMA.fields])

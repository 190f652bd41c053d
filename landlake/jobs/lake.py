"""Jobs that publish documents, ingest the topic and maintain the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.jobs.files import scan_text_tree
from landlake.jobs.messages import valid_messages
from landlake.jobs.retrieval import ENCODER
from landlake.jobs.tables import DOCUMENT_ROOT, read_table
from landlake.operators import history
from landlake.operators.chunking import chunk_documents
from landlake.operators.embedding import embed_texts
from landlake.operators.lake import CURRENT_COLUMNS, merge_current
from landlake.operators.temporal_search import top_k_as_of
from landlake.plans import backfill, index_build, index_refresh, publish, reconcile
from landlake.schemas import DECODED_COLUMNS
from landlake.session import new_run_dir
from landlake.sinks.lake import read_lake
from landlake.sinks.messages import stage_topic, stage_topic_in_order, write_messages as write_messages_op
from landlake.sinks.versioned import VersionedTable
from landlake.sources.index import read_index
from landlake.sources.messages import read_message_table
from landlake.streaming import ingest, ordered
from landlake.streaming.changes import start_changes
from landlake.streaming.quarantine import start_quarantine


def _staged_topic(spark: SparkSession, data_dir: str) -> str:
    folder = new_run_dir(spark, "topic")
    stage_topic(read_table(spark, data_dir, "messages"), folder)
    return folder


def _ingest(spark: SparkSession, data_dir: str, max_files: int | None = None):
    topic = _staged_topic(spark, data_dir)
    run = new_run_dir(spark, "ingest")
    paths = ingest.IngestPaths(lake=f"{run}/lake", reports=f"{run}/reports")
    query = ingest.start_ingest(spark, topic, paths, f"{run}/checkpoint",
                                available_now=True, max_per_trigger=max_files)
    ingest.run_until_caught_up(query)
    return paths


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an exactly-once file sink and read it back."""
    topic = _staged_topic(spark, data_dir)
    run = new_run_dir(spark, "stream-copy")
    from landlake.sources.messages import read_message_stream as stream_op
    query = (stream_op(spark, topic, max_per_trigger=8).writeStream
             .format("parquet").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start(f"{run}/out"))
    ingest.run_until_caught_up(query)
    return spark.read.parquet(f"{run}/out").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type")


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed into the lake in bounded micro-batches; the lake read back."""
    return read_lake(spark, _ingest(spark, data_dir, max_files=8).lake)


def write_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents appended to the domain-partitioned lake, replay-safe; the lake read back."""
    return ingest_stream(spark, data_dir)


def stamp_processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents of the stream with the processing time of their micro-batch."""
    lake = read_lake(spark, _ingest(spark, data_dir, max_files=8).lake, with_position=True)
    return lake.select("partition", "offset", "domain", "filename", "content", "file_path",
                       "kafka_timestamp", "processed_at")


def stream_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and content-size statistics of every non-empty micro-batch of the ingest."""
    return ingest.read_batch_stats(spark, _ingest(spark, data_dir, max_files=8))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest after a committed batch, restart it, read the lake."""
    topic = _staged_topic(spark, data_dir)
    run = new_run_dir(spark, "ingest")
    paths = ingest.IngestPaths(lake=f"{run}/lake", reports=f"{run}/reports")
    checkpoint = f"{run}/checkpoint"
    first = ingest.start_ingest(spark, topic, paths, checkpoint, interval="1 second",
                                max_per_trigger=2)
    ingest.run_then_stop(first, min_batches=1)
    second = ingest.start_ingest(spark, topic, paths, checkpoint, available_now=True,
                                 max_per_trigger=8)
    ingest.run_until_caught_up(second)
    return read_lake(spark, paths.lake)


def backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twice into one lake; the second run supersedes the first."""
    lake = f"{new_run_dir(spark, 'backfill')}/lake"
    messages = read_table(spark, data_dir, "messages")
    backfill.backfill_lake(messages, lake)
    backfill.backfill_lake(messages, lake)
    return read_lake(spark, lake)


def _current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    lake_root = f"{new_run_dir(spark, 'backfill')}/lake"
    backfill.backfill_lake(read_table(spark, data_dir, "messages"), lake_root)
    lake = read_lake(spark, lake_root, with_position=True)
    table = VersionedTable(spark, new_run_dir(spark, "current"))
    table.commit(merge_current(None, lake))
    table.commit(merge_current(table.read(), lake))
    return table.read()


def current_lake_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake into current documents (twice, to show idempotence)."""
    return _current_documents(spark, data_dir).select(*CURRENT_COLUMNS)


def index_lake_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """An index built from the current lake documents instead of the file tree."""
    corpus = index_build.lake_corpus(_current_documents(spark, data_dir))
    root = new_run_dir(spark, "lake-index")
    index_build.build_index(corpus, root, ENCODER)
    return read_index(spark, root, ENCODER)


# When the job below takes its old index from the topic.
REFRESH_FROM = "2026-04-15 00:00:00+00:00"


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """An index of the topic's first weeks brought up to date with all later messages."""
    messages = valid_messages(spark, data_dir)
    is_new = F.col("kafka_timestamp") >= F.lit(REFRESH_FROM).cast("timestamp")
    documents, root = VersionedTable(spark, new_run_dir(spark, "current")), new_run_dir(spark, "lake-index")
    documents.commit(merge_current(None, messages.where(~is_new)))
    index_build.build_index(index_build.lake_corpus(documents.read()), root, ENCODER)
    documents.commit(merge_current(documents.read(), messages.where(is_new)))
    index_refresh.refresh_index(index_build.lake_corpus(documents.read()), root, ENCODER)
    return read_index(spark, root, ENCODER)


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed message per document written to a message folder, read back."""
    folder = new_run_dir(spark, "messages")
    write_messages_op(publish.document_messages(scan_text_tree(spark, data_dir)), folder)
    return read_message_table(spark, folder).select("key", "value")


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file tree published as keyed JSON messages; the messages read back."""
    folder = new_run_dir(spark, "messages")
    publish.publish_documents(read_table(spark, data_dir, "text_files"), DOCUMENT_ROOT, folder)
    return read_message_table(spark, folder).select("key", "value")


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one publish run: .txt files found and messages sent."""
    folder = new_run_dir(spark, "messages")
    result = publish.publish_documents(read_table(spark, data_dir, "text_files"),
                                       DOCUMENT_ROOT, folder)
    return spark.createDataFrame([(result.found, result.sent)], "found bigint, sent bigint")


def lake_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake partition of a streaming ingest: documents, size and share."""
    from landlake.operators.stats import lake_partition_report as report
    return report(read_lake(spark, _ingest(spark, data_dir, max_files=8).lake, with_position=True))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every document with the period in which it was current."""
    table = VersionedTable(spark, new_run_dir(spark, "history"))
    table.commit_if_changed(history.document_history(valid_messages(spark, data_dir)))
    return table.read()


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, the k most similar chunks of the document versions current when it was asked."""
    versions = document_history(spark, data_dir).select(
        F.struct("file_path", "version", "valid_from", "valid_to").alias("version"), F.col("content").alias("text"))
    folder = new_run_dir(spark, "version-chunks")
    chunks = chunk_documents(versions, key="version", keep=())
    embed_texts(chunks, ENCODER).select("version.*", "chunk_id", "embedding").write.parquet(folder)
    questions = embed_texts(read_table(spark, data_dir, "questions"), ENCODER, text="question")
    return top_k_as_of(questions, spark.read.parquet(folder), ["file_path", "version", "chunk_id"], F.col("k"))


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that add a document or change it, from a stream that is stopped midway and started again."""
    run = new_run_dir(spark, "document-changes")
    files = stage_topic_in_order(read_table(spark, data_dir, "messages"), f"{run}/topic")
    parts = f"{run}/topic", f"{run}/changes", f"{run}/checkpoint"
    ingest.run_then_stop(start_changes(spark, *parts, max_per_trigger=files), min_batches=1)
    ingest.run_until_caught_up(start_changes(spark, *parts, available_now=True, max_per_trigger=files))
    return spark.read.parquet(parts[1])


def _run_in_order(spark: SparkSession, data_dir: str, folder: str, handler) -> None:
    """The topic through an ordered stream that is stopped after its first batch and started again."""
    files = stage_topic_in_order(read_table(spark, data_dir, "messages"), f"{folder}/topic")
    first = ordered.start_ordered(spark, f"{folder}/topic", folder, handler, max_per_trigger=files)
    ingest.run_then_stop(first, min_batches=1)
    ingest.run_until_caught_up(ordered.start_ordered(spark, f"{folder}/topic", folder, handler, available_now=True,
                                                     max_per_trigger=files))


def ingest_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic in the lake without messages that were sent twice within an hour."""
    run = new_run_dir(spark, "without-replays")
    _run_in_order(spark, data_dir, run, lambda state: ordered.ReplayFilter(f"{run}/lake", state))
    return read_lake(spark, f"{run}/lake", with_position=True).select(*DECODED_COLUMNS)


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per domain in sliding one-hour windows of producer time, late ones apart."""
    run = new_run_dir(spark, "ingest-rates")
    _run_in_order(spark, data_dir, run, lambda state: ordered.RateCounter(f"{run}/rates", state))
    return ordered.read_rates(spark, f"{run}/rates")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the ingest drops, with the reason, from a quarantine table."""
    run = new_run_dir(spark, "quarantine")
    ingest.run_until_caught_up(start_quarantine(
        spark, _staged_topic(spark, data_dir), f"{run}/messages", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/messages")


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every document between file tree and lake; due ones are published again."""
    folder = new_run_dir(spark, "reconcile")
    reconcile.compare_delivery(scan_text_tree(spark, data_dir),
                               current_lake_documents(spark, data_dir)).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    reconcile.republish(compared, f"{folder}/messages")
    return compared.drop("file")

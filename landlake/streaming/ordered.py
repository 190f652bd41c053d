"""Streams whose result depends on the order of messages in their partition.

Whether a message is a replay or late follows from the messages at smaller
offsets of its partition, also those of earlier micro-batches.  Each batch
therefore commits a small state beside its output: the newest timestamp of every
partition and, to know replays, the times at which each message was seen, by
digest and hour.  A batch reads only the hours that its own messages touch, so a
message that can no longer have a replay is never looked at again.

A batch that is replayed after a failure ignores the state of its first attempt
and replaces its output, so results don't depend on restarts or on how the
stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landlake.operators import documents
from landlake.sinks.attempts import AttemptTable
from landlake.sinks.lake import write_lake
from landlake.sinks.messages import KafkaTopic
from landlake.sources.messages import read_message_stream
from landlake.streaming.ingest import BATCH_INTERVAL, stream_id

HOUR = 3600 * 1_000_000
DAY = 24 * HOUR
_NEWEST = T.StructType().add("partition", "integer").add("newest", "timestamp")
# First and last time at which a partition had a message within an hour.
_SEEN = (T.StructType().add("partition", "integer").add("digest", "binary").add("first", "long").add("last", "long")
         .add("hour", "long"))


def message_digest(key: Column, value: Column) -> Column:
    """Equal for messages with equal bytes in key and value; null equals only null."""
    sizes = F.concat_ws(" ", *[F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in (key, value)])
    empty = F.lit(b"")
    return F.unhex(F.sha2(F.concat(sizes.cast("binary"), F.coalesce(key, empty), F.coalesce(value, empty)), 256))


@dataclass
class OrderedBatches:
    """State that the batches of one stream hand on to each other."""
    root: str
    stream: str

    def _earlier(self, spark: SparkSession, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        state = AttemptTable(spark, f"{self.root}/{name}").read(schema)
        return state.where((F.col("stream") == self.stream) & (F.col("batch_id") < batch_id))

    def with_newest_before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add ``newest_before``, the latest time at a smaller offset of the partition, and remember the batch's."""
        spark = batch.sparkSession
        carried = self._earlier(spark, "newest", _NEWEST, batch_id).groupBy("partition").agg(
            F.max("newest").alias("_carried"))                    # one row for each partition of the topic
        before = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        AttemptTable(spark, f"{self.root}/newest").write(
            batch.groupBy("partition").agg(F.max("timestamp").alias("newest")), self.stream, batch_id)
        return (batch.join(F.broadcast(carried), "partition", "left")
                .withColumn("newest_before", F.greatest("_carried", F.max("timestamp").over(before))).drop("_carried"))

    def originals(self, batch: DataFrame, batch_id: int, within: int) -> DataFrame:
        """``partition, offset`` of messages that none at a smaller offset equals within ``within`` microseconds.

        All equal messages of a slot of that length are close enough, so only
        the first one there can be an original.  It is compared with its two
        neighbour slots; no two messages of a hot slot are compared.
        """
        spark, time = batch.sparkSession, F.unix_micros("timestamp")
        slot = F.floor(time / within)
        slim = batch.select("partition", "offset", message_digest(F.col("key"), F.col("value")).alias("digest"),
                            time.alias("time"), slot.alias("hour"))
        keys = ["partition", "digest", "hour"]
        hours = {r.hour + near for r in slim.select("hour").distinct().collect() for near in (-1, 0, 1)}
        earlier = self._earlier(spark, "seen", _SEEN, batch_id).where(F.col("hour").isin(hours)).select(
            *keys, F.explode(F.array("first", "last")).alias("time"), F.lit(-1).cast("long").alias("offset"))
        AttemptTable(spark, f"{self.root}/seen").write(
            slim.groupBy(*keys).agg(F.min("time").alias("first"), F.max("time").alias("last")).select(
                "partition", "digest", "first", "last", "hour"), self.stream, batch_id, ("hour",))

        seen = slim.select(*keys, "time", "offset").unionByName(earlier)
        first = seen.groupBy(*keys).agg(F.min(F.struct("offset", "time")).alias("first")).where("first.offset >= 0")
        neighbours = seen.withColumn("hour", F.explode(F.array(F.col("hour") - 1, F.col("hour") + 1)))
        repeated = (first.join(neighbours, keys).where((F.col("offset") < F.col("first.offset"))
                                                       & (F.abs(F.col("time") - F.col("first.time")) <= within))
                    .select(*keys).distinct())
        return first.join(repeated, keys, "left_anti").select("partition", F.col("first.offset").alias("offset"))


@dataclass
class ReplayFilter:
    """Writes valid documents to the lake, but no message that repeats another within the hour.

    A message more than ``horizon`` behind the newest one before it is kept in any case.
    """
    lake: str
    state: OrderedBatches
    within: int = HOUR
    horizon: int = 7 * DAY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        marked = self.state.with_newest_before(batch, batch_id)
        originals = self.state.originals(batch, batch_id, self.within).withColumn("original", F.lit(True))
        outdated = F.unix_micros("newest_before") - F.unix_micros("timestamp") > self.horizon
        kept = marked.join(originals, ["partition", "offset"], "left").where(
            F.col("original") | F.coalesce(outdated, F.lit(False)))
        valid = documents.valid_documents(documents.decode_messages(kept))
        write_lake(documents.stamp_processed_at(valid), self.lake, self.state.stream, batch_id)


RATES = T.StructType().add("domain", "string").add("window_start", "timestamp").add("doc_count", "long").add(
    "late_count", "long")


@dataclass
class RateCounter:
    """Counts the documents of every domain in sliding windows of producer time, late ones apart."""
    rates: str
    state: OrderedBatches
    window: str = "1 hour"
    slide: str = "15 minutes"
    lateness: int = DAY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        late = F.unix_micros("newest_before") - F.unix_micros("timestamp") > self.lateness
        marked = self.state.with_newest_before(batch, batch_id).withColumn("late", F.coalesce(late, F.lit(False)))
        on_time, late = (documents.valid_documents(documents.decode_messages(marked.where(F.col("late") == is_late)))
                         .withColumn("late", F.lit(is_late)) for is_late in (False, True))
        valid = on_time.unionByName(late)
        counted = (valid.groupBy("domain", F.window("kafka_timestamp", self.window, self.slide).alias("window"))
                   .agg(F.count_if(~F.col("late")).alias("doc_count"), F.count_if("late").alias("late_count")))
        AttemptTable(batch.sparkSession, self.rates).write(
            counted.select("domain", F.col("window.start").alias("window_start"), "doc_count", "late_count"),
            self.state.stream, batch_id)


def read_rates(spark: SparkSession, rates: str) -> DataFrame:
    """``domain, window_start, doc_count, late_count`` over all batches so far."""
    return AttemptTable(spark, rates).read(RATES).groupBy("domain", "window_start").agg(
        F.sum("doc_count").alias("doc_count"), F.sum("late_count").alias("late_count"))


def start_ordered(spark: SparkSession, source: KafkaTopic | str, folder: str,
                  handler: Callable[[OrderedBatches], Callable[[DataFrame, int], None]],
                  available_now: bool = False, max_per_trigger: int | None = None) -> StreamingQuery:
    """Run the messages of ``source``, batch by batch, through the handler built on this stream's state.

    ``folder`` holds the checkpoint and the state; a restart on it resumes
    after the last committed batch.  The source must hand out each partition in
    the order of its offsets, as Kafka does.
    """
    checkpoint = f"{folder}/checkpoint"
    handle = handler(OrderedBatches(f"{folder}/state", stream_id(checkpoint)))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (read_message_stream(spark, source, max_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(run))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=BATCH_INTERVAL)).start()

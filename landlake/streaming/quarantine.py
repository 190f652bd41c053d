"""Messages that the ingest drops, kept in a quarantine table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from landlake.operators.documents import rejected_messages
from landlake.sinks.messages import KafkaTopic
from landlake.sources.messages import read_message_stream


def start_quarantine(spark: SparkSession, source: KafkaTopic | str, folder: str, checkpoint: str,
                     max_per_trigger: int | None = None) -> StreamingQuery:
    """Append every rejected message up to now to the Parquet table ``folder``.

    The file sink records what each micro-batch wrote, so a restart on the same
    checkpoint neither loses nor repeats a message.
    """
    return (rejected_messages(read_message_stream(spark, source, max_per_trigger)).writeStream
            .format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(folder))

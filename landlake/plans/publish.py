"""File tree to message topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from landlake.functions.messages import message_key, message_value
from landlake.sinks.messages import KafkaTopic, write_messages
from landlake.sources.files import is_text_file, path_attributes, scan_text_tree


@dataclass
class PublishResult:
    found: int
    sent: int


def document_messages(docs: DataFrame) -> DataFrame:
    """``key, value`` of each scanned document."""
    return docs.select(
        message_key(F.col("domain"), F.col("filename")).alias("key"),
        message_value(F.col("domain"), F.col("filename"), F.col("content"),
                      F.col("file_path")).alias("value"))


def publish_documents(files: DataFrame, root: str, target: KafkaTopic | str) -> PublishResult:
    """Publish one message per readable ``.txt`` file and report the counts.

    ``found`` counts the ``.txt`` files; ``sent`` is observed on the write
    itself and is only known once the write has succeeded, so queued but
    unacknowledged messages are never counted.
    """
    found = path_attributes(files, root).where(is_text_file(F.col("filename"))).count()
    observation = Observation("publish")
    messages = document_messages(scan_text_tree(files, root)).observe(
        observation, F.count(F.lit(1)).alias("sent"))
    write_messages(messages, target)
    return PublishResult(found=found, sent=int(observation.get["sent"]))

"""Decoding, validation and stamping of document messages.

The same transforms run on a batch table of messages and on a message stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.functions.messages import parse_document
from landlake.schemas import DECODED_COLUMNS


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: position, the four document fields, broker time.

    The value is parsed once behind a generator, so later filters on the
    parsed fields do not repeat the JSON parse.  The key is dropped.
    """
    parsed = messages.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        F.inline(F.array(parse_document(F.col("value")))))
    return parsed.select(*DECODED_COLUMNS)


def valid_documents(decoded: DataFrame) -> DataFrame:
    """Documents whose domain, filename and content are all present.

    Empty strings and a null ``file_path`` pass; replays are kept.
    """
    return decoded.where(F.col("domain").isNotNull()
                         & F.col("filename").isNotNull()
                         & F.col("content").isNotNull())


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def stamp_processed_at(documents: DataFrame,
                       clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Add one processing time, read once from ``clock``, to every row."""
    return documents.withColumn("processed_at", F.lit(clock()).cast("timestamp"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are no valid document, unchanged, with the reason.

    ``reason`` is "empty", "not_object" (the value is not exactly one JSON
    object) or "missing_field"; ``missing`` names the required fields that have
    no value.
    """
    required = ["domain", "filename", "content"]
    parsed = messages.select(
        "partition", "offset", "key", "value", F.col("timestamp").alias("kafka_timestamp"),
        F.inline(F.array(F.struct(parse_document(F.col("value")).alias("document")))))
    missing = F.array_compact(F.array(*[F.when(F.col("document")[name].isNull(), name) for name in required]))
    reason = (F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
              .when(F.col("document").isNull(), "not_object").otherwise("missing_field"))
    return (parsed.select("partition", "offset", "key", "value", "kafka_timestamp",
                          reason.alias("reason"), missing.alias("missing"))
            .where(F.size("missing") > 0))

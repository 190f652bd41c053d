"""Batch backfill of a whole topic into the lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from landlake.operators import documents
from landlake.sinks.lake import write_lake

BACKFILL_STREAM = "backfill"


def backfill_lake(messages: DataFrame, lake_root: str,
                  clock: Callable[[], dt.datetime] = documents.utc_now,
                  stream: str = BACKFILL_STREAM) -> str:
    """Decode, validate and stamp the whole table, then write it as one batch.

    The rows are those the streaming ingest would write.  The backfill is
    batch 0 of its own stream, so running it again supersedes the earlier
    run instead of adding a second copy.
    """
    valid = documents.valid_documents(documents.decode_messages(messages))
    return write_lake(documents.stamp_processed_at(valid, clock), lake_root, stream, 0)

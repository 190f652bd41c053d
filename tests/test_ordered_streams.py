"""Replays and late documents of a stream that is stopped and restarted, against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from landlake.jobs import lake
from landlake.schemas import MESSAGE_SCHEMA
from landlake.sinks.attempts import AttemptTable
from landlake.sinks.lake import read_lake
from landlake.streaming import ordered
from landlake.streaming.ingest import run_until_caught_up

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
HOUR, T0 = dt.timedelta(hours=1), dt.datetime(2026, 4, 1)


def _walk(rows):
    """Every message with the newest time before it and whether it repeats an earlier one."""
    newest, times = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        same = times[r.partition, r.key and bytes(r.key), r.value and bytes(r.value)] if r.key is not None else times[
            r.partition, None, None if r.value is None else bytes(r.value)]
        before = newest.get(r.partition)
        behind = before - r.timestamp if before else dt.timedelta(0)
        yield r, behind, any(abs(t - r.timestamp) <= HOUR for t in same) and behind <= dt.timedelta(days=7)
        same.append(r.timestamp)
        newest[r.partition] = max(before or r.timestamp, r.timestamp)


def test_replays_across_batches_and_edges_of_the_hour(spark, scratch):
    """Messages made up for the test: (partition, minutes, text); each list arrives in a batch of its own."""
    batches = [[(0, 0, "a"), (0, 60, "a"), (0, 121, "a"), (1, 0, "a"), (0, 30, "b"), (0, -29, "b")],
               [(0, 180, "a"), (0, 242, "a"), (0, 91, "b"), (0, -90, "b"), (0, 20_000, "c")],
               [(0, 1, "a"), (0, 20_001, "c"), (1, -60, "a"), (1, -61.001, "b")]]
    offsets, rows, queries = Counter(), [], 0
    for batch in batches:
        part = []
        for partition, minutes, text in batch:
            value = json.dumps({"domain": "d", "filename": "f", "content": text}).encode()
            part.append((None, bytearray(value), "t", partition, offsets[partition], T0 + dt.timedelta(minutes=minutes), 0))
            offsets[partition] += 1
        rows += spark.createDataFrame(part, MESSAGE_SCHEMA).collect()
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        run_until_caught_up(ordered.start_ordered(
            spark, f"{scratch}/topic", scratch, lambda state: ordered.ReplayFilter(f"{scratch}/lake", state), available_now=True))
        queries += 1
    kept = read_lake(spark, f"{scratch}/lake", with_position=True).select("partition", "offset").collect()
    assert sorted(map(tuple, kept)) == sorted((r.partition, r.offset) for r, _, replay in _walk(rows) if not replay)
    seen = AttemptTable(spark, f"{scratch}/state/seen").read(ordered._SEEN)
    assert seen.groupBy("batch_id").count().count() == queries and seen.count() <= len(rows)

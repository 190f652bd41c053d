"""Fetching request rows over the network, paced, one failure per row at most.

Requests are spread over ``partitions`` tasks; each task paces its own
requests so that all tasks together stay under ``rate_per_second``.  The
transport is supplied by the caller (loaded once per task) and gets a
timeout; any exception it raises becomes that row's ``error`` and leaves
``status`` and ``body`` null.  Spark may rerun a task, so write the result
once before using it twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landlake.session import ship_package

TIMEOUT_S = 15.0

# A transport takes (url, timeout in seconds) and returns (status, body).
Transport = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True)
class TransportSpec:
    name: str
    load: Callable[[], Transport] = field(compare=False)


def http_transport(headers: dict | None = None) -> TransportSpec:
    """Plain HTTP GET with the standard library."""
    def load():
        import urllib.error
        import urllib.request

        def get(url: str, timeout: float) -> tuple[int, str]:
            request = urllib.request.Request(url, headers=headers or {})
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return response.status, response.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
        return get
    return TransportSpec("http", load)


def fetch_responses(requests: DataFrame, transport: TransportSpec, *, url: str = "url",
                    rate_per_second: float = 1.25, partitions: int | None = None,
                    timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Request rows plus ``status, body, error, fetched_at``."""
    spark = requests.sparkSession
    ship_package(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    gap = n / rate_per_second if rate_per_second > 0 else 0.0
    spec = transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = spec.load()
        last = 0.0
        for batch in batches:
            status, body, error, stamp = [], [], [], []
            for target in batch[url]:
                wait = last + gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                try:
                    code, text = get(target, timeout_s)
                    status.append(code)
                    body.append(text)
                    error.append(None)
                except Exception as exc:
                    status.append(None)
                    body.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
                stamp.append(dt.datetime.now(dt.timezone.utc))
            out = batch.copy()
            out["status"] = pd.array(status, dtype="Int32")
            out["body"] = body
            out["error"] = error
            out["fetched_at"] = pd.to_datetime(stamp, utc=True)
            yield out

    schema = T.StructType(list(requests.schema.fields) + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()), T.StructField("fetched_at", T.TimestampType())])
    return requests.repartition(n).mapInPandas(run, schema)

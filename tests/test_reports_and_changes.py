"""Market report, publish runs, growth, document changes and diverse hits, against plain Python."""

import datetime as dt
import json
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlake.jobs import crawl, lake
from landlake.operators import growth
from landlake.operators.crawl import classify_responses, extract_listing_ids

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
GAP = dt.timedelta(minutes=5)


@FOLDERS
def test_market_report(spark, data_root, folder):
    d, offers, groups = f"{data_root}/{folder}", {}, defaultdict(list)
    rows = spark.read.parquet(f"{d}/detail_responses.parquet").where("status = 200 and body is not null").collect()
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id)):
        try:
            ad = json.loads(r.body)["ad"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(ad, dict):
            offers[r.round_id, r.list_id] = ad
    for (round_id, _), ad in offers.items():
        number = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        district, price, size = ad.get("area_name"), number(ad.get("price")), number(ad.get("size"))
        district = district if isinstance(district, str) else None
        band = None if size is None else "under 50" if size < 50 else "50 to 100" if size < 100 else "100 and up"
        for by_district in (True, False):
            for by_band in (True, False):
                groups[round_id, by_district, by_band, district if by_district else None, band if by_band else None].append(
                    (price, price / size if price is not None and size and size > 0 else None))

    def median(values):
        values = [v for v in values if v is not None]
        return statistics.median(values) if values else None

    got = {tuple(r[:5]): tuple(r[5:]) for r in crawl.market_report(spark, d).collect()}
    assert got == {k: (len(v), median(p for p, _ in v), median(m for _, m in v)) for k, v in groups.items()}


def _runs(rows):
    out, by_domain = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: r.kafka_timestamp):
        by_domain[r.domain].append(r)
    for domain, sent in by_domain.items():
        runs, before = [[sent[0]]], set()
        for r in sent[1:]:
            runs.append([r]) if r.kafka_timestamp - runs[-1][-1].kafka_timestamp > GAP else runs[-1].append(r)
        for run in runs:
            paths = {r.file_path for r in run} - {None}
            out[domain, run[0].kafka_timestamp] = (run[-1].kafka_timestamp, len(run), len(paths), len(paths - before))
            before |= paths
    return out


def test_a_late_message_joins_two_runs(spark):
    """One domain over many slices; gaps of exactly five minutes and a little more, made up for the test."""
    start = dt.datetime(2026, 4, 1)
    rows = [("d", f"p{i % 7}", start + i * GAP + (i // 20) * dt.timedelta(microseconds=1)) for i in range(100)]
    for extra in ([], [("d", None, start + 19.5 * GAP)]):
        df = spark.createDataFrame(rows + extra, "domain string, file_path string, kafka_timestamp timestamp")
        got = {tuple(r[:2]): tuple(r[2:]) for r in growth.publish_runs(df).select(
            "domain", "run_start", "run_end", "n_messages", "n_documents", "n_new").collect()}
        assert got == _runs(df.collect()) and len(got) == 5 - len(extra)


def test_sketches_of_many_paths(spark, scratch):
    for first in (0, 150_000):
        growth.add_daily_summaries(spark.range(first, first + 200_000).select(
            F.lit("d").alias("domain"), F.col("id").cast("string").alias("file_path"),
            F.timestamp_seconds(F.lit(1_775_000_000 + first)).alias("kafka_timestamp")), scratch)
    got = [r.n_documents for r in growth.corpus_growth(spark, scratch).orderBy("day").collect()]
    assert got == [pytest.approx(200_000, rel=0.03), pytest.approx(350_000, rel=0.03)]


def test_repeated_member_names(spark):
    """Bodies made up for the test: the last of equal names counts, as for other JSON readers."""
    now = dt.datetime(2026, 4, 1)
    details = spark.createDataFrame([(1, 1, "7", 200, '{"ad": 1, "ad": 2}', now)],
                                    "fetch_id long, round_id int, list_id string, status int, body string, fetched_at timestamp")
    assert classify_responses(details).first().outcome == "ok"
    pages = details.drop("list_id").withColumn("page", F.lit(0)).withColumn(
        "body", F.lit('{"total": 1, "total": 2, "ads": [{"list_id": 5, "list_id": 6}]}'))
    assert [r.list_id for r in extract_listing_ids(pages).collect()] == ["6"]

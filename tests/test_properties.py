from pyspark.sql import functions as F

from landlake.jobs import files, listings
from landlake.operators import crawl, documents
from landlake.plans.publish import document_messages


def test_encode_then_decode_is_identity(spark, medium):
    docs = files.scan_text_tree(spark, medium)
    encoded = document_messages(docs).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"))
    decoded = documents.decode_messages(encoded).select("domain", "filename", "content", "file_path")
    assert sorted(map(tuple, decoded.collect())) == \
        sorted(map(tuple, docs.select("domain", "filename", "content", "file_path").collect()))


def test_second_round_refetches_only_what_is_pending(spark, medium):
    known = spark.read.parquet(f"{medium}/known_ids.parquet")
    stored = spark.read.parquet(f"{medium}/stored_listings.parquet")
    pages = spark.read.parquet(f"{medium}/page_responses.parquet")
    details = spark.read.parquet(f"{medium}/detail_responses.parquet")
    first = crawl.crawl_step(crawl.initial_state(known, stored), pages, details, 1)
    rows = {r.list_id: r for r in first.collect()}
    again = crawl.crawl_step(first.drop("outcome"), pages, details, 1)
    refetched = {r.list_id for r in again.collect() if r.outcome not in (None, "stored_before")}
    shown = {r.list_id for r in crawl.page_ids(pages, 1).collect()}
    expected = {i for i, r in rows.items()
                if r.outcome in ("retry", "not_fetched") or (r.outcome == "gone" and i in shown)}
    assert refetched == expected

"""Edge cases with values worked out by hand or by plain Python."""

import collections
import json

import numpy as np
from pyspark.sql import functions as F

from landlake.functions.json import parse_json
from landlake.functions.messages import parse_document
from landlake.functions.text import decode_dropping
from landlake.jobs import retrieval
from landlake.operators.crawl import extract_listing_ids, listing_price_history
from landlake.operators.ordering import global_row_number
from landlake.sinks.attempts import AttemptTable

# Byte strings and bodies below are made up for the tests.


def test_lenient_decoding_keeps_real_replacement_characters(spark):
    values = ["a�b".encode() + b"\xff", b"\xff\xfe", "x﷐ay﷐".encode() + b"\xc3", "Quận".encode()]
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, v binary")
    got = {r.i: r.t for r in df.select("i", decode_dropping(F.col("v")).alias("t")).collect()}
    assert got == {i: v.decode("utf-8", "ignore") for i, v in enumerate(values)}


def test_text_behind_a_json_value_is_no_json(spark):
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}{"b":2}', "[1,2]", "1,2", "", " 7 ", "1]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in df.where(parse_json(F.col("t")).isNotNull()).collect()}
    assert got == {0, 3, 6}


def test_a_message_is_exactly_one_object(spark):
    good = json.dumps({"domain": "d", "filename": "f", "content": "c", "file_path": "p"})
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(
        [good, good + " junk", good + good, " " + good + "\n", "[" + good + "]"])], "i int, v binary")
    got = [r.d for r in df.select("i", parse_document(F.col("v"))["domain"].alias("d")).orderBy("i").collect()]
    assert got == ["d", None, None, "d", None]


def test_only_integers_and_strings_are_listing_ids(spark):
    body = '{"ads":[{"list_id":110},{"list_id":110.0},{"list_id":"a1"},{"list_id":12345678901234567890},{"list_id":1.5}]}'
    df = spark.createDataFrame([(1, 1, 1, 200, body)], "fetch_id long, round_id int, page int, status int, body string")
    assert {r.list_id for r in extract_listing_ids(df).collect()} == {"110", "a1", "12345678901234567890"}


def test_price_history_skips_later_bodies_that_are_no_json(spark):
    rows = [("7", 1, 200, '{"ad":{"price":5}}', 1, 1), ("7", 1, 200, "<html>", 2, 2)]
    df = spark.createDataFrame(rows, "list_id string, round_id int, status int, body string, fetched_at int, fetch_id int")
    assert [(r.list_id, r.price) for r in listing_price_history(df).collect()] == [("7", 5.0)]


def test_global_ranks_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(2_000_000).select(F.xxhash64("id").alias("v"))
        ranked = global_row_number(rows, [F.asc("v")], "rank", partitions=16)
        seen = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
        assert tuple(seen) == (1, 2_000_000, 2_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_lake_reads_prune_superseded_attempts(spark, scratch):
    table = AttemptTable(spark, scratch)
    for n in (3, 5):
        table.write(spark.range(n), "s", 0)
    read = table.read(spark.range(1).schema)
    assert read.count() == 5
    assert "dynamicpruning" in read._jdf.queryExecution().toString().lower()


def test_index_summary_counts_documents_and_chunks(spark, small):
    summary = list(retrieval.index_summary(spark, small).first())
    files = spark.read.parquet(f"{small}/text_files.parquet").collect()
    assert summary == [sum("." in r.path.rsplit("/", 1)[-1] for r in files),
                       retrieval.chunk_documents(spark, small).count()]

import collections
import contextlib
import io
import json

from pyspark.sql import functions as F
from landlake.operators import documents
from landlake.schemas import MESSAGE_SCHEMA

VALUES = [
    b'{"domain":"a","filename":"f","content":""}',
    b'{"domain":3,"filename":"f","content":{"x": 1},"z":1}',
    b'{"Domain":"a","filename":"f","content":"x"}',
    b'[{"domain":"a","filename":"f","content":"x"}]',
    b'{"domain":"a","filename":"f"',
    b"",
    None,
    b'{"domain":"d","filename":"g","content":"a\xffb","file_path":"d/g"}',
]


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return df.withColumn("timestamp", F.current_timestamp())


def test_decode_edge_cases(spark):
    decoded = documents.decode_messages(_messages(spark, VALUES))
    rows = {r.offset: r for r in decoded.collect()}
    assert (rows[0].domain, rows[0].content, rows[0].file_path) == ("a", "", None)
    assert (rows[1].domain, rows[1].content) == ("3", '{"x":1}')
    assert rows[2].domain is None and rows[2].content == "x"
    for i in (3, 4, 5, 6):
        assert (rows[i].domain, rows[i].filename, rows[i].content) == (None, None, None)
    assert rows[7].content == "a�b"
    kept = sorted(r.offset for r in documents.valid_documents(decoded).collect())
    assert kept == [0, 1, 7]


def test_a_message_is_parsed_once(spark):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        documents.valid_documents(documents.decode_messages(_messages(spark, VALUES))).explain()
    assert plan.getvalue().count("from_json(") == 1


def _python_decode(value):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def field(name):
        v = obj.get(name)
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return tuple(field(n) for n in ("domain", "filename", "content", "file_path"))


def test_stamp_one_value_per_call(spark):
    df = spark.range(10)
    stamped = documents.stamp_processed_at(df)
    assert stamped.select("processed_at").distinct().count() == 1


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_global_ordering_helpers(spark):
    from landlake.operators.ordering import global_row_number, global_running_sum
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    ranked = global_row_number(df, [F.desc("a"), F.asc("b")], partitions=5).collect()
    assert sorted(ranked, key=lambda r: r.rank) == sorted(ranked, key=lambda r: (-r.a, r.b))
    assert [r.rank for r in sorted(ranked, key=lambda r: r.rank)] == list(range(1, 51))
    summed = {r.b: r.total for r in global_running_sum(df, [F.asc("b")], "a", "total",
                                                       partitions=4).collect()}
    running = 0
    for b in range(50):
        running += b % 7
        assert summed[b] == running

import collections

from pyspark.sql import functions as F

from landlake.jobs import lake as jobs
from landlake.operators.documents import decode_messages, stamp_processed_at, valid_documents
from landlake.sinks.lake import read_lake, write_lake


def _rows(df):
    return collections.Counter((r.domain, r.filename, r.content, r.file_path, r.kafka_timestamp)
                               for r in df.collect())


def test_replayed_batch_replaces_its_output(spark, scratch):
    # Made-up messages for the test, including the empty and digit-only domains.
    rows = [(b"k", b'{"domain":"007","filename":"a","content":"x"}', "t", 0, 1),
            (b"k", b'{"domain":"","filename":"b","content":"y","file_path":"b"}', "t", 0, 2)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    df = df.withColumn("timestamp", F.current_timestamp()).withColumn("timestamp_type", F.lit(0))
    docs = stamp_processed_at(valid_documents(decode_messages(df)))
    root = f"{scratch}/lake"
    write_lake(docs, root, "s", 0)
    write_lake(docs, root, "s", 0)
    write_lake(docs, root, "s", 1)
    lake = read_lake(spark, root)
    assert sorted(r.domain for r in lake.collect()) == ["", "", "007", "007"]


def test_publish_round_trip(spark, medium):
    import json
    docs = {r.file_path: r for r in jobs.scan_text_tree(spark, medium).collect()}
    out = jobs.publish_documents(spark, medium).collect()
    assert len(out) == len(docs)
    for m in out:
        value = json.loads(bytes(m.value).decode("utf-8"))
        d = docs[value["file_path"]]
        assert value == {"domain": d.domain, "filename": d.filename, "content": d.content,
                         "file_path": d.file_path}
        assert bytes(m.key).decode("utf-8") == f"{d.domain}_{d.filename}"
    summary = jobs.publish_summary(spark, medium).first()
    txt = spark.read.parquet(f"{medium}/text_files.parquet").where(F.col("path").endswith(".txt")).count()
    assert (summary.found, summary.sent) == (txt, len(docs))


def test_partition_report_and_pruning(spark, small):
    import contextlib
    import io

    lake = jobs.ingest_stream(spark, small)
    report = jobs.lake_partition_report(spark, small).collect()
    assert sum(r.doc_count for r in report) == lake.count()
    for batch in {(r.stream, r.batch_id) for r in report}:
        shares = [r.share for r in report if (r.stream, r.batch_id) == batch]
        assert abs(sum(shares) - 1.0) < 1e-9
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        lake.where(F.col("domain") == "can-ho").explain("formatted")
    assert "PartitionFilters" in buffer.getvalue() and "can-ho" in buffer.getvalue()

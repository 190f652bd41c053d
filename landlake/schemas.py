"""Declared schemas of every table the operators read or write."""

from pyspark.sql import types as T

# The document carried by each message value: four nullable strings.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("file_path", T.StringType()),
])

# A message as a broker (or the offline message folder) stores it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Columns of a decoded message, in output order.
DECODED_COLUMNS = ["partition", "offset", "domain", "filename", "content",
                   "file_path", "kafka_timestamp"]

LAKE_COLUMNS = ["domain", "filename", "content", "file_path",
                "kafka_timestamp", "processed_at"]

# One row of an index: a chunk with its document's attributes and vector.
INDEX_COLUMNS = ["file_path", "chunk_id", "text", "source", "location",
                 "price", "area", "embedding"]

BATCH_STATS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("doc_count", T.LongType()),
    T.StructField("min_size", T.IntegerType()),
    T.StructField("max_size", T.IntegerType()),
    T.StructField("avg_size", T.DoubleType()),
    T.StructField("total_size", T.LongType()),
])

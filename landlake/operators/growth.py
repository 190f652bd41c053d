"""What the stock of documents gains: bursts of messages, and distinct documents over time."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlake.operators.ordering import range_slices

RUN_GAP = 5 * 60 * 1_000_000          # microseconds of silence that still belong to a run
# Registers of a sketch as a power of two; the standard error is about 0.8 %.
SKETCH_SIZE = 14
SUMMARY = "domain string, day date, n_messages bigint, paths binary"


def publish_runs(documents: DataFrame, gap: int = RUN_GAP) -> DataFrame:
    """Every burst of messages of a domain: its period, messages, documents, and how many of those are new.

    The messages are sliced along domain and time, so a domain with most of
    them is spread over tasks; one row per domain and slice links runs that go
    on in the next slice.
    """
    rows = documents.select("domain", "file_path", F.unix_micros("kafka_timestamp").alias("time"))
    in_slice, along = Window.partitionBy("_part", "domain").orderBy("time"), Window.partitionBy("domain").orderBy("_part")
    starts = F.coalesce((F.col("time") - F.lag("time").over(in_slice) > gap).cast("int"), F.lit(0))
    marked = range_slices(rows, [F.col("domain"), F.col("time")]).withColumn("starts", starts)
    slices = marked.groupBy("domain", "_part").agg(F.min("time").alias("first"), F.max("time").alias("last"),
                                                   F.sum("starts").alias("inside"))
    opens = F.coalesce((F.col("first") - F.lag("last").over(along) > gap).cast("int"), F.lit(1))
    slices = slices.withColumn("opens", opens).select(
        "domain", "_part", (F.sum(F.col("opens") + F.col("inside")).over(along) - F.col("inside")).alias("base"))
    running = F.sum("starts").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    paths = (marked.withColumn("running", running).join(slices, ["domain", "_part"])
             .groupBy("domain", "file_path", (F.col("base") + F.col("running")).alias("run"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("n")))
    is_new = F.col("run") == F.min("run").over(Window.partitionBy("domain", "file_path"))
    return (paths.withColumn("is_new", is_new & F.col("file_path").isNotNull()).groupBy("domain", "run")
            .agg(F.timestamp_micros(F.min("first")).alias("run_start"), F.timestamp_micros(F.max("last")).alias("run_end"),
                 F.sum("n").alias("n_messages"), F.count("file_path").alias("n_documents"),
                 F.count_if("is_new").alias("n_new")).drop("run"))


def add_daily_summaries(documents: DataFrame, folder: str) -> None:
    """Append a summary of ``documents`` per domain and day: their number, and a sketch of their paths."""
    day = F.to_date("kafka_timestamp").alias("day")
    (documents.where("file_path is not null").groupBy("domain", day)
     .agg(F.count("*").alias("n_messages"), F.hll_sketch_agg("file_path", SKETCH_SIZE).alias("paths"))
     .write.mode("append").parquet(folder))


def corpus_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per domain and day, and about how many distinct documents the domain has had by its end.

    Only the stored summaries are read.  Several of one day, as late messages
    leave them, are merged, and a document sent on several days counts once.
    """
    try:
        summaries = spark.read.schema(SUMMARY).parquet(folder)
    except AnalysisException:                    # no summary yet
        summaries = spark.createDataFrame([], SUMMARY)
    days = summaries.groupBy("domain", "day").agg(F.sum("n_messages").alias("n_messages"),
                                                  F.hll_union_agg("paths").alias("paths"))
    so_far = Window.partitionBy("domain").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("domain", "day", "n_messages",
                       F.hll_sketch_estimate(F.hll_union_agg("paths").over(so_far)).alias("n_documents"))

"""How filters overlap: what each one removes, in every order in which they can be applied.

Every document fails some of the filters, which is one of 2**n masks.  The
corpus shrinks to the number of documents per part and mask; all orders are then
worked out on these cells.  A recursive query extends every prefix of an order
by each filter that it lacks and carries the bits applied so far, so that each
level of the recursion knows what its step does to each mask.

Defined cases: a null text is empty; documents without a part belong to the
part ''; documents without a label count as neither good nor toxic, and one
labelled repeatedly is what any of its labels says.  A copy fails the filter of
repeated texts if the same text has a smaller id anywhere; rows without an id
never do.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlake.llm.batches import text_bytes
from landlake.session import new_run_dir, ship_package

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
# Too short, too repetitive, too many capitals, markup characters, repeated text.
FILTERS = "ABCDE"
_REPEATED = 1 << FILTERS.index("E")

_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_MARKUP = re.compile(rb"[#$%&*|]")


def failed_by(text: bytes) -> int:
    """The bits of the filters A to D that a text fails."""
    words = text.split()                                   # bytes: only ASCII white space
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * len(text.translate(None, _NOT_CAPITALS))
               > MAX_CAPITALS_PERCENT * len(text.translate(None, _CONTINUATIONS))) << 2
            | (_MARKUP.search(text) is not None) << 3)


def failed_filters(documents: DataFrame, part_column: str = "source", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``part``, ``mask`` (of A to D) and the ``digest`` of the text, for every document."""
    ship_package(documents.sparkSession)

    def judge(batches):
        for batch in batches:
            masks, digests = [], []
            for text in text_bytes(batch.column("text")):
                masks.append(failed_by(text))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()),
                 pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.col(text_column).cast("string").alias("text")
    ).mapInArrow(judge, "doc_id long, part string, mask int, digest binary")


def mask_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` (of all filters), and the documents there: ``n``, ``good`` and ``toxic``.

    Rows are counted per text before the copies of a text meet, so a text that
    fills a third of the corpus is a few rows by then.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    copies = (failed.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
              .groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"),
                                  F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
                                  F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("unnamed")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = (F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
                 + F.coalesce("unnamed", F.lit(0)))
    cells = copies.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask"), F.col("originals").alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(_REPEATED)).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))))
    return cells.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


# What every step of every order does to every mask; bit i of a mask is the i-th filter.
_STEPS = """
WITH RECURSIVE steps (prefix, step, applied, mask, kept, removed, redundant, alone) AS (
    SELECT '', 0, 0, mask, true, false, false, false
    FROM (SELECT explode(sequence(0, (1 << length(:filters)) - 1)) AS mask)
  UNION ALL
    SELECT prefix || substring(:filters, i + 1, 1), step + 1, applied | (1 << i), mask,
           mask & (applied | (1 << i)) = 0,
           mask & applied = 0 AND mask & (1 << i) != 0,
           mask & applied != 0 AND mask & (1 << i) != 0,
           mask = (1 << i)
    FROM (SELECT *, explode(filter(sequence(0, length(:filters) - 1), i -> applied & (1 << i) = 0)) AS i
          FROM steps WHERE step < length(:filters))
)
SELECT * FROM steps WHERE step > 0
"""


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, ``filter_order`` and ``step``, with what the step's filter does there.

    ``kept`` and ``removed`` count documents; ``redundant`` ones were removed
    before, though the filter fails them too; ``unique_fails`` fail no other
    filter.  ``shapley`` is what the filter removes in all orders together.
    """
    steps = cells.sparkSession.sql(_STEPS, args={"filters": filters})

    def total(condition: str, column: str = "n"):
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0))

    effects = steps.join(cells, "mask").groupBy("part", "prefix").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"))
    orders = (steps.where((F.col("step") == len(filters)) & (F.col("mask") == 0))
              .select(F.col("prefix").alias("filter_order"),
                      F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    same_filter = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    return orders.join(effects, "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(same_filter).alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """All orders of the filters A to E over ``documents``, per part (see ``audit_orders``)."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "filter-audit")
    failed_filters(documents, part_column).write.parquet(f"{folder}/failed")
    mask_cells(spark.read.parquet(f"{folder}/failed"), labels).write.parquet(f"{folder}/cells")
    return audit_orders(spark.read.parquet(f"{folder}/cells"))

"""Global positions and running totals without a single-partition window.

``Window.orderBy`` with no partitioning moves every row to one task.  Here
the rows are range-partitioned on the ordering instead; each partition
numbers (or sums) its own rows, and a table with one row per partition
supplies the offset of everything before it.  The partitioned rows are
checkpointed, since a second range exchange may draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlake.session import ensure_checkpoint_dir


def range_slices(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """The rows, checkpointed, with ``_part``: the slice of the ordering that they are in."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ensure_checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(n, *order)
            .withColumn("_part", F.spark_partition_id()).checkpoint())


def _offsets(ranged: DataFrame, value: Column) -> DataFrame:
    per_part = ranged.groupBy("_part").agg(F.sum(value).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))
    return per_part.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (add a unique tie-breaker).  After the
    range exchange each partition is sorted, so ``monotonically_increasing_id``
    carries the partition index in its upper bits and the position within
    the partition in its lower 33 bits; only the per-partition counts (one
    row per partition, a bound set by ``partitions``) are aggregated and
    broadcast back.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ensure_checkpoint_dir(df.sparkSession)
    ided = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    ided = (ided.withColumn("_part", F.shiftright("_id", 33))
            .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    sizes = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (ided.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_id", "_part", "_local", "_offset"))


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to this one in ``order``."""
    ranged = range_slices(df, order, partitions)
    local = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    summed = ranged.withColumn("_local", local)
    offsets = _offsets(ranged, F.col(value))
    return (summed.join(offsets, "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))

"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for edges ``(a, b)``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones.  The number of
    steps grows with the logarithm of the longest path, and no step gathers a
    node's neighbours: both are minima followed by a join.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a is not null and b is not null and a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("a"), F.col("low").alias("b")))
        small_least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(small_least, "a")
        edges = (small.select("a", F.col("low").alias("b"))
                 .union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .where("a != b").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        before = state

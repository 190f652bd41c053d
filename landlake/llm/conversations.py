"""Chat logs rendered as training texts, without logged intermediate states.

Chat systems often log a conversation again after every turn.  Such snapshots
are prefixes of the final conversation.  Each turn gets a rolling hash of all
turns up to it; a conversation whose last hash also stands inside another one
is a snapshot and goes.  Of equal conversations the smallest id stays.

A conversation is worked on in blocks of turn numbers, so that no task holds a
very long one, and each block is rendered as one part.

Defined cases: rows without a conversation id are dropped; repeated rows count
once; null turns come first; null roles are ``unknown``; null texts are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1000
TEMPLATE = "<|%s|>\n%s\n"


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """The distinct turns with their ``block`` and ``prefix``, a hash of all turns up to each."""
    clean = (turns.where("conv_id is not null")
             .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                     F.coalesce("role", F.lit("unknown")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).distinct()
             .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)))
    # Turn numbers are part of the hash, so a plain xor keeps their order.
    hashed = clean.select("*", F.xxhash64("turn", "role", "text").alias("h1"),
                          F.xxhash64("text", "role", "turn").alias("h2"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"), F.count("*").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[
        F.coalesce(f(c).over(earlier), F.lit(0)).alias(c)
        for f, c in ((F.bit_xor, "b1"), (F.bit_xor, "b2"), (F.sum, "size"))])
    up_to = (Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
             .rowsBetween(Window.unboundedPreceding, 0))
    return hashed.join(before, ["conv_id", "block"]).select(
        "conv_id", "block", "turn", "role", "text", F.struct(
            (F.col("size") + F.count("*").over(up_to)).alias("turns"),
            F.col("b1").bitwiseXOR(F.bit_xor("h1").over(up_to)).alias("h1"),
            F.col("b2").bitwiseXOR(F.bit_xor("h2").over(up_to)).alias("h2")).alias("prefix"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that is no prefix and no copy of another."""
    last = hashed.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    inner = hashed.select("conv_id", "prefix").join(
        last.select("conv_id", F.col("prefix").alias("whole")), "conv_id").where("prefix != whole")
    return (last.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
            .join(inner.select("prefix").distinct(), "prefix", "left_anti").select("conv_id"))


def render_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and the rendered ``text`` of maximal conversations."""
    hashed = rolling_hashes(turns)
    kept = hashed.join(maximal_conversations(hashed), "conv_id", "left_semi")
    line = F.format_string(template, "role", "text")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (kept.groupBy("conv_id", "block").agg(ordered.alias("lines"))
            .select("conv_id", F.col("block").alias("part"), F.size("lines").cast("long").alias("n_turns"),
                    F.array_join("lines.line", "").alias("text")))

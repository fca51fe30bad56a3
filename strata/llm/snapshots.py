"""Collapse logged snapshots of growing conversations and render them as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved

#: Place of turns without a number: after all others.
LAST = 1 << 40
BLOCK = 256


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """Keep the conversations of ``conversations`` (conv_id, turn, role, text)
    that no other one continues, each as one chat text.

    Chats are often logged again after every turn.  Every prefix of a
    conversation has a hash that grows turn by turn; a conversation whose whole
    hash is a prefix of a longer one is dropped, and of equal ones the smallest
    conv_id stays.  The hash combines two 64-bit sums over place, role and text.
    It is taken in blocks of turns first, so a very long conversation needs no
    single task before it is rendered.

    Turns count from the conversation's first number, so numbering may start
    anywhere.  Repeated rows are one turn; different rows with one number are
    rendered by role and text; turns without a number come last.  Rows without a
    conv_id belong to no conversation.  A null role reads as "unknown", a null
    text as empty.  Other columns are ignored.

    Returns conv_id, n_turns and text: for each turn a line ``<|role|>`` and its
    text.  Everything is built-in Spark functions.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL").distinct()
    first = turns.groupBy("conv_id").agg(F.min("turn").alias("first"))
    turns = saved(turns.join(first, "conv_id").withColumn(
        "place", F.coalesce(F.col("turn") - F.col("first"), F.lit(LAST))).drop("turn", "first"), "turns")

    steps = turns.groupBy("conv_id", "place").agg(
        F.bit_xor(F.xxhash64("place", "role", "text")).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "place")).alias("b")).withColumn("block", F.floor(F.col("place") / BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (steps.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before")
                                            for c in "ab")))
    ends = steps.groupBy("conv_id").agg(F.max("place").alias("end"))
    prefixes = saved(
        steps.select("conv_id", "block", "place", *(F.bit_xor(c).over(inside).alias(c) for c in "ab"))
        .join(blocks, ["conv_id", "block"]).join(ends, "conv_id")
        .select("conv_id", "place", F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
                F.col("b").bitwiseXOR(F.col("b_before")).alias("b"), (F.col("place") == F.col("end")).alias("whole")),
        "prefixes")

    key = ["place", "a", "b"]
    distinct = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("NOT whole").select(*key).distinct()
    kept = distinct.join(continued, key, "left_anti").select("conv_id")
    said = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    return (turns.join(kept, "conv_id").groupBy("conv_id").agg(said.alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"])), "\n")
        .alias("text")))

"""Logged conversations as training text, each told once and in full.

Chat logs often hold a new snapshot of a conversation after every turn.  A
snapshot that another conversation continues is dropped, and of equal
conversations one stays.  Each turn gets a hash over all turns up to it, so a
snapshot is recognised by one equal value, without comparing texts or pairs.

Everything here is a Spark expression.  A very long conversation is cut into spans
of turns, so no task and no group ever needs the whole of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SPAN_TURNS = 256


def turn_number() -> Column:
    """The turn's number; turns without one come before all others."""
    return F.coalesce(F.col("turn").cast("bigint"), F.lit(-1))


def span() -> Column:
    return F.floor(turn_number() / SPAN_TURNS)


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, prefix, last_turn): a hash over the turns up to each one.

    The hash combines turn numbers, roles and texts; a row that repeats counts once.
    """
    content = F.xxhash64(turn_number(), F.col("role").isNull(), F.col("role"),
                         F.col("text").isNull(), F.col("text"))
    turns = (conversations.select("conv_id", turn_number().alias("turn"), content.alias("h"))
             .distinct().groupBy("conv_id", "turn").agg(F.bit_xor("h").alias("h"))
             .withColumn("span", span()))
    turns = stored(turns, "conversation_turns")
    spans = turns.groupBy("conv_id", "span").agg(F.bit_xor("h").alias("all"),
                                                 F.max("turn").alias("last"))
    by_span = Window.partitionBy("conv_id").orderBy("span")
    earlier = by_span.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    bases = spans.select("conv_id", "span",
                         F.coalesce(F.bit_xor("all").over(earlier), F.lit(0)).alias("base"),
                         F.max("last").over(whole).alias("last_turn"))
    so_far = F.bit_xor("h").over(Window.partitionBy("conv_id", "span").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, 0))
    return turns.withColumn("h", so_far).join(bases, ["conv_id", "span"]).select(
        "conv_id", "turn", F.col("h").bitwiseXOR(F.col("base")).alias("prefix"), "last_turn")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_copies) of the conversations that no other one continues.

    Of equal conversations the smallest conv_id stands for all, ``n_copies`` in number.
    """
    hashes = stored(prefix_hashes(conversations), "conversation_prefixes")
    continued = hashes.where("turn < last_turn").select("prefix").distinct()
    distinct = hashes.where("turn = last_turn").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return distinct.join(continued, "prefix", "left_anti").select("conv_id", "n_copies")


def rendered_turn() -> Column:
    """One turn in ChatML; a missing role is written as user, a missing text as empty."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the maximal conversations as ChatML text.

    ``part`` is 0 for the first 256 turn numbers (turns without a number, -1 or less,
    lie in part -1) and grows by one for every further 256; a conversation's text is
    that of its parts in order.  Rows that repeat are written once.  Different rows
    with one turn number follow each other by role and text.  Rows without a conv_id
    belong to no conversation and are left out.
    """
    named = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    kept = named.join(maximal_conversations(named).select("conv_id"), "conv_id", "left_semi")
    turn = F.struct(turn_number().alias("turn"), "role", "text", rendered_turn().alias("line"))
    parts = kept.groupBy("conv_id", span().alias("part")).agg(
        F.array_sort(F.collect_set(turn)).alias("turns"))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"),
                        F.array_join(F.col("turns.line"), "").alias("text"))

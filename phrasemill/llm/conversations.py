"""Collapse of logged conversation snapshots, and rendering for training.

Chat logs often store a conversation again after every turn.  Each stored
snapshot then begins like the next longer one.  A rolling hash over the turns
identifies every prefix of every conversation; a conversation whose whole is
a prefix of a longer one is dropped, and of equal ones the first stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256       # a longer conversation is rendered in several rows
CONVERSATION = ["conv_id", "lone"]  # lone tells rows without an id apart, and is 0 for others


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, lone, turn, h1, h2, last): the hash of each conversation up to each turn.

    The 128-bit hash of a prefix is the exclusive or of its turns' hashes,
    each of which covers the turn's number, role and text.  It runs over
    blocks of turns first, so a huge conversation is no single task.
    """
    def hashed(seed: int):
        return F.xxhash64(F.lit(seed), "turn", F.isnull("role"), "role", F.isnull("text"), "text")

    rows = turns.select(*CONVERSATION, "turn", hashed(1).alias("h1"), hashed(2).alias("h2")).distinct()
    single = rows.groupBy(*CONVERSATION, "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")) \
        .withColumn("block", F.floor(F.col("turn") / TURNS_PER_PART))
    whole = Window.partitionBy(*CONVERSATION)
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = single.groupBy(*CONVERSATION, "block") \
        .agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"), F.max("turn").alias("last")) \
        .select(F.col("conv_id").alias("conv"), F.col("lone").alias("alone"), F.col("block").alias("part"),
                F.coalesce(F.bit_xor("b1").over(earlier), F.lit(0)).alias("b1"),
                F.coalesce(F.bit_xor("b2").over(earlier), F.lit(0)).alias("b2"),
                F.max("last").over(whole).alias("last"))
    upto = Window.partitionBy(*CONVERSATION, "block").orderBy("turn") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = single.select(*CONVERSATION, "block", "turn", F.bit_xor("h1").over(upto).alias("h1"),
                           F.bit_xor("h2").over(upto).alias("h2"))
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("lone") == F.col("alone")) & \
        (F.col("block") == F.col("part"))
    return within.join(blocks, same).select(
        *CONVERSATION, "turn", F.col("h1").bitwiseXOR(F.col("b1")).alias("h1"),
        F.col("h2").bitwiseXOR(F.col("b2")).alias("h2"), "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, lone, copies): conversations that no longer one begins with.

    Of conversations with equal turns the smallest id stands for all
    ``copies`` of them.
    """
    prefixes = turn_prefixes(turns)
    ends = prefixes.where("turn = last").groupBy("turn", "h1", "h2") \
        .agg(F.min("conv_id").alias("conv_id"), F.max("lone").alias("lone"), F.count(F.lit(1)).alias("copies")) \
        .withColumn("lone", F.when(F.col("conv_id").isNull(), F.col("lone")).otherwise(F.lit(0)))
    continued = prefixes.where("turn < last").select("turn", "h1", "h2").distinct()
    return ends.join(continued, ["turn", "h1", "h2"], "left_anti").select(*CONVERSATION, "copies")


def format_conversations(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render the maximal conversations of (conv_id, turn, role, text).

    Returns conv_id, part, n_turns, copies and text, where each turn reads
    ``<|im_start|>role``, its text and ``<|im_end|>``.  Parts hold
    ``turns_per_part`` turn numbers each, in order from 0, so that no row grows
    without bound.  Markers inside a text are broken up with a space.

    Repeated rows count once.  Turns that share a number are ordered by role
    and text.  A null turn comes before turn 0, a null role is ``unknown``, a
    null text is empty, and each row without a conv_id is a conversation of its
    own.  Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    # Never negative, so that it outdoes the 0 of rows with an id.
    content = F.xxhash64("turn", F.isnull("role"), "role", F.isnull("text"), "text").bitwiseAND(F.lit((1 << 63) - 1))
    turns = turns.withColumn("lone", F.when(F.col("conv_id").isNull(), content).otherwise(F.lit(0)))
    kept = maximal_conversations(turns).withColumnsRenamed({"conv_id": "kept_id", "lone": "kept_lone"})
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_(start|end)\|>", "<| im_$1 |>")
    same = F.col("conv_id").eqNullSafe(F.col("kept_id")) & (F.col("lone") == F.col("kept_lone"))
    said = turns.join(kept, same).select(
        *CONVERSATION, "copies", F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), safe.alias("text")).alias("said"))
    parts = said.groupBy(*CONVERSATION, "part", "copies").agg(F.array_sort(F.collect_set("said")).alias("said"))
    rendered = F.transform("said", lambda t: F.concat(
        F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    return parts.select("conv_id", "part", F.size("said").alias("n_turns"), "copies",
                        F.array_join(rendered, "").alias("text"))

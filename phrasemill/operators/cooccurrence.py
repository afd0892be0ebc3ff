"""Pairs of items that share groups, such as phrases found on the same pages.

A group with n items has about n * n / 2 pairs, so items in too few groups go
first, equal groups are counted together, and the pairs of large groups are made
block by block in different tasks.  Most pairs share too few groups.  One task
counts all pairs led by an item, so such pairs are dropped where they are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.plans.sizing import bounded_for_broadcast

BLOCK = 256                # items; a row holds at most BLOCK pairs
TASK_PAIRS = 1_000_000     # pairs that a task counts, which bound its memory
WRITER_SHARE = 4           # times TASK_PAIRS: pairs that a task sends to be counted
HOT_GROUPS = 1_000_000     # several tasks count the pairs led by an item in more groups
BROADCAST_ROWS = 1_000_000


def frequent_pairs(members: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of items that occur together in at least ``least`` groups.

    ``members`` are (page, text), each pair once, and are read twice.  Returns (a,
    b, groups) with a < b by code point.
    """
    # The rarer item gets the lower id and leads the pair, so a very common one leads few.
    items = members.groupBy("text").agg(F.count("*").alias("n")).where(F.col("n") >= least).orderBy("n", "text") \
        .select("text", "n", F.monotonically_increasing_id().alias("id")).checkpoint()
    first_hot = items.where(F.col("n") > HOT_GROUPS).agg(F.min("id")).first()[0]
    items = items.drop("n")
    known = bounded_for_broadcast(items, BROADCAST_ROWS) or items
    sets = members.join(known, "text").groupBy("page").agg(F.array_sort(F.collect_list("id")).alias("ids")) \
        .groupBy("ids").agg(F.count("*").alias("n")).where(F.size("ids") > 1).checkpoint()
    size = F.size("ids").cast("long")
    tasks = (sets.agg(F.sum(size * (size - 1))).first()[0] or 0) // (2 * TASK_PAIRS) + 1

    last = F.floor((F.size("ids") - 1) / BLOCK).cast("int")
    blocks = sets.select("n", "ids", F.explode(F.sequence(F.lit(0), last)).alias("i")) \
        .select("n", "ids", "i", F.explode(F.sequence("i", last)).alias("j")) \
        .select("n", F.slice("ids", F.col("i") * BLOCK + 1, BLOCK).alias("left"),
                F.slice("ids", F.col("j") * BLOCK + 1, BLOCK).alias("right"))
    # A shuffle into many parts buffers the rows that a task writes, so few may come from each.
    led = blocks.repartition(tasks // WRITER_SHARE + 1, F.xxhash64("left", "right")) \
        .select("n", "right", F.explode("left").alias("x")) \
        .select("n", "x", F.slice("right", F.array_position("right", F.col("x")) + 1, BLOCK).alias("later")) \
        .where(F.size("later") > 0)

    enough = F.col("groups") >= least
    if first_hot is None:
        pairs = _counted(led, tasks, "x")
    else:
        hot = F.col("x") >= first_hot
        parts = led.withColumn("part", F.when(hot, F.pmod(F.xxhash64("later"), F.lit(tasks))).otherwise(0))
        pairs = _counted(parts, tasks, "x", "part").where(hot | enough) \
            .groupBy("x", "y").agg(F.sum("groups").alias("groups"))

    first, second = (known.select(F.col("id").alias(key), F.col("text").alias(name)) for key, name in (("x", "p"), ("y", "q")))
    return pairs.where(enough).join(first, "x").join(second, "y") \
        .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "groups")


def _counted(led: DataFrame, tasks: int, *by: str) -> DataFrame:
    """The groups of each pair, counted where the rows of its ``by`` columns meet."""
    return led.repartition(tasks, *by).select("n", *by, F.explode("later").alias("y")) \
        .groupBy(*by, "y").agg(F.sum("n").alias("groups"))

"""Finds benchmark items in documents by SimHash over item-sized windows.

A window of a document is as long as the item it may hold.  Moving a window on to
its first shingle that the item has as well loses nothing, so the best one of all
starts at such a shingle or ends with the text.  Windows are placed there, and where
a shared shingle lies as it does in the item, unless they hold too few shared
shingles to be similar enough.  Each gets a 64-bit SimHash, and
windows and items meet in an index of fingerprint blocks: with one block more
than the radius, two fingerprints within the radius agree in at least one block.
A window is only looked up among the blocks of the items that it shares a
shingle with, so the work grows with such places and not with the size of the benchmark.
Pairs within the radius are verified by the weighted similarity of
their shingles.  Everything is built-in column expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.plans.sizing import row_count_at_most
from phrasemill.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS = 20                # a pair at 0.75 differs in about 11 of 64 bits, and in over 20 once in 600 times
BROADCAST_WINDOWS = 500_000  # with more of them, texts are shuffled to their windows
MARKS = 1 << 15            # 64-bit words of the bitmap that thins out shingles, 256 KB in all

# The k-th bit is set when most shingles have it set.
_SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, k) -> bits | shiftleft(if(2 * aggregate(
    shingles, 0, (n, s) -> n + cast(shiftright(s, k) & 1L AS int)) > size(shingles), 1L, 0L), k))"""
# Repeats of a shingle become different values, so that sets compare like multisets.
_NUMBERED = """transform(shingles, (s, i) -> if(i = 0, s, s + 7919L * size(filter(
    slice(shingles, 1, i), t -> t = s))))"""


def word_shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; none for shorter texts."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")

    def rolled(words: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
        return F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + (k - 1)) for k in range(SHINGLE_WORDS))))

    bound = F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, rolled(w)))
    return F.coalesce(bound[0], F.array().cast("array<long>"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add the SimHash of ``shingles`` after telling repeats apart."""
    with_repeats = F.when(F.size(F.array_distinct("shingles")) < F.size("shingles"), F.expr(_NUMBERED)) \
        .otherwise(F.col("shingles"))
    # Never null, else Spark would test that on every row that is still to be thinned out.
    return rows.withColumn("shingles", with_repeats) \
        .withColumn("print", F.coalesce(F.expr(_SIMHASH), F.lit(0).cast("long")))


def blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint cut into ``radius`` + 1 numbered blocks."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"),
                              F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def possible_hits(shingles: str, places: DataFrame) -> Column:
    """(at, shingle) of the ``shingles`` that may be among those of ``places``.

    They are looked up in a bitmap whose size never grows.  The more shingles a benchmark
    has, the more others pass as well, but none of its own is lost.
    """
    marks = [0] * MARKS
    for word, bits in places.groupBy(F.pmod(F.shiftright("shingle", 6), F.lit(MARKS))) \
            .agg(F.expr("bit_or(shiftleft(1L, cast(shingle & 63 AS int)))")).collect():
        marks[word] = bits
    bitmap = F.from_json(F.lit(json.dumps(marks)), "array<bigint>")

    def marked(shingle: Column) -> Column:
        word = F.get(bitmap, F.pmod(F.shiftright(shingle, 6), F.lit(MARKS)).cast("int"))
        return F.getbit(word, shingle.bitwiseAND(F.lit(63)).cast("int")) == 1

    found = F.filter(F.transform(shingles, lambda s, i: F.when(marked(s), i).otherwise(-1)), lambda i: i >= 0)
    return F.transform(found, lambda i: F.struct(i.alias("at"), F.get(shingles, i).alias("shingle")))


def window_starts(similarity: float) -> Column:
    """Where the windows of a text of ``size`` shingles start that may reach ``similarity``
    with an item of ``n``, given where shared shingles lie (``found``, sorted) and where
    the item would start by each of them (``aligned``)."""
    found, last = F.col("found"), F.greatest(F.lit(0), F.col("size") - F.col("n"))
    least = F.ceil(similarity * (F.least("size", "n") + F.col("n")) / (1 + similarity) - 1e-9).cast("int")
    # A window holds enough if the shared shingle that makes them enough lies within it.
    full = F.filter(F.transform(found, lambda at, i: F.when(
        F.get(found, i + least - 1) < at + F.col("n"), F.least(at, last))), lambda at: at.isNotNull())
    at_end = F.filter(F.array(last), lambda at: F.get(found, F.size(found) - least) >= at)
    aligned = F.when(F.size(found) >= least, F.col("aligned")).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(full, at_end, aligned))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                 radius: int = RADIUS) -> DataFrame:
    """Which texts of ``docs`` (doc_id, text) hold which items of ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, first_word and
    n_words of the best window, and its similarity, at least ``similarity``:
    the shingles that window and item share, over all they have, where a
    shingle weighs as often as it occurs.

    Items of fewer than five words and rows with a null item_id are too vague to look for.
    Null and short texts hold nothing.  Rows with equal ids count as one
    document.  Other columns are ignored.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", word_shingles(F.col("text")).alias("shingles")) \
        .where(F.size("shingles") > 0).withColumn("n", F.size("shingles")).distinct()
    places = items.select("item_id", "n", F.posexplode("shingles").alias("item_at", "shingle"))
    # Texts are known by their hash, so copies are searched for windows together.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hits = texts.select("text_key", word_shingles(F.col("text")).alias("all")) \
        .select("text_key", F.size("all").alias("size"), F.explode_outer(possible_hits("all", places)).alias("hit")) \
        .select("text_key", "size", "hit.*")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("size") - F.col("n")))
    placed = hits.join(places, "shingle").groupBy("text_key", "item_id", "n", "size") \
        .agg(F.array_sort(F.collect_set("at")).alias("found"), F.collect_set(start).alias("aligned")) \
        .select("text_key", "item_id", "n", F.explode(window_starts(similarity)).alias("start"))
    checkpoint_root(docs.sparkSession)
    placed = placed.checkpoint()
    wanted = placed.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "n", "start")).alias("placed"))
    if row_count_at_most(placed, BROADCAST_WINDOWS) is not None:
        wanted = F.broadcast(wanted)
    # Each text with windows is fetched once.
    windows = texts.join(wanted, "text_key") \
        .select("doc_id", word_shingles(F.col("text")).alias("all"), "placed") \
        .select("doc_id", F.explode(F.transform("placed", lambda w: F.struct(
            w["item_id"].alias("item_id"), w["n"].alias("n"), w["start"].alias("start"),
            F.slice("all", w["start"] + 1, w["n"]).alias("shingles")))).alias("window")).select("doc_id", "window.*")

    def indexed(rows: DataFrame) -> DataFrame:
        return numbered(rows).withColumn("key", F.explode(blocks("print", radius))) \
            .select("*", "key.block", "key.value").drop("key")

    known = indexed(items).select("item_id", "n", "block", "value", F.col("print").alias("item_print"),
                                  F.col("shingles").alias("item_shingles"))
    near = indexed(windows).join(known, ["item_id", "n", "block", "value"]) \
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    best = near.select("doc_id", "item_id", F.struct(
        alike.alias("similarity"), (-F.col("start")).alias("start"), "n").alias("best")) \
        .where(F.col("best.similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.start")).alias("first_word"),
                       (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words"), "best.similarity")

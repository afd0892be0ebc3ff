"""Texts one edit apart, found through an index of what is left without a character.

Two texts that differ by one inserted, deleted or replaced character, or by two
neighbours swapped, become equal when at most one character is taken out of each.
Every short text is so filed under itself and all its forms without one character.
Long texts would have too many forms.  They are filed under their first and last
halves, one of which the edit leaves alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.plans.sizing import bounded_for_broadcast

SHORT = 48                 # characters of a text filed under all its forms
BROADCAST_ROWS = 2_000_000


def without_character(text: Column, at: Column) -> Column:
    return F.concat(text.substr(F.lit(1), at - 1), text.substr(at + 1, F.length(text)))


def edit_keys(text: Column) -> Column:
    """Hashes of which any two texts one edit apart have one in common."""
    size = F.length(text)
    forms = F.transform(F.sequence(F.lit(1), size), lambda at: F.xxhash64(without_character(text, at)))
    short = F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(size > 0, forms).otherwise(F.array())))

    def halves(shorter: Column) -> list[Column]:
        """The keys a text shares with texts when ``shorter`` is the smaller of both lengths."""
        half = F.floor((shorter - 1) / 2).cast("int")
        return [F.xxhash64(F.lit("start"), shorter, text.substr(F.lit(1), half)),
                F.xxhash64(F.lit("end"), shorter, text.substr(size - half + 1, half))]

    long = F.array(*halves(size), *halves(size - 1))
    # Texts of SHORT and SHORT + 1 characters can be neighbours, so the latter have all keys.
    return F.when(size <= SHORT, short).when(size == SHORT + 1, F.concat(short, long)).otherwise(long)


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    distance = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda at: F.concat(
        a.substr(F.lit(1), at - 1), a.substr(at + 1, F.lit(1)), a.substr(at, F.lit(1)),
        a.substr(at + 2, F.length(a))) == b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def likely_corrections(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """For each of ``counts`` (text, cnt), the most frequent text one edit apart
    that is at least ``ratio`` times as frequent; ties by text.

    Returns (text, cnt, correction, correction_cnt).  Only texts with a count of
    ``ratio`` or more can correct others, so the index holds few texts.  It is
    broadcast where it is small.
    """
    texts = counts.select("text", "cnt", F.explode(edit_keys(F.col("text"))).alias("key"))
    index = texts.where(F.col("cnt") >= ratio).toDF("correction", "correction_cnt", "key")
    index = bounded_for_broadcast(index, BROADCAST_ROWS) or index
    near = texts.join(index, "key") \
        .where((F.col("correction_cnt") >= ratio * F.col("cnt")) & one_edit_apart(F.col("text"), F.col("correction")))
    best = F.min(F.struct((-F.col("correction_cnt")).alias("rest"), "correction")).alias("best")
    return near.groupBy("text", "cnt").agg(best) \
        .select("text", "cnt", "best.correction", (-F.col("best.rest")).alias("correction_cnt"))

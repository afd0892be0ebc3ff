"""Splits texts into known phrases of several words."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasemill.functions.columns import evaluated_once


def best_split(words: list[str], known: list[dict]) -> list[str]:
    """The fewest segments that are single words or ``known`` phrases (at, length, cnt).

    Among splits with as few segments, the one whose phrases have the greatest sum of
    counts wins, then the one with the longer first segment, and so on.
    """
    options = defaultdict(lambda: [(1, 0)])
    for phrase in known:
        options[phrase["at"]].append((phrase["length"], phrase["cnt"]))
    best = [(0, 0, 0)] * (len(words) + 1)  # segments, minus counts, minus the first one's length
    for at in reversed(range(len(words))):
        best[at] = min((best[at + n][0] + 1, best[at + n][1] - cnt, -n) for n, cnt in options[at])
    segments, at = [], 0
    while at < len(words):
        end = at - best[at][2]
        segments.append(" ".join(words[at:end]))
        at = end
    return segments


@F.arrow_udf(T.ArrayType(T.StringType()))
def split_texts(text: pa.Array, known: pa.Array) -> pa.Array:
    """Arrow UDF: ``best_split`` of each text."""
    return pa.array([best_split(t.split(" "), k or []) for t, k in zip(text.to_pylist(), known.to_pylist())],
                    type=pa.list_(pa.string()))


split_texts = evaluated_once(split_texts)


def segment_texts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(text, segment_no, segment, cnt): each distinct text of ``texts`` split into
    ``phrases`` (text, cnt) and single words; cnt is 0 for words that are no phrase.

    A place in a text is only compared with phrases that start with the same two words,
    and for these only the lengths that occur are looked up.
    """
    def start(at: Column | int) -> Column:
        return F.concat_ws(" ", F.get("words", F.lit(at)), F.get("words", F.lit(at) + 1)).alias("start")

    words = F.split("text", " ").alias("words")
    lengths = phrases.select(words).where("size(words) > 1").select(start(0), F.size("words").alias("length")) \
        .groupBy("start").agg(F.collect_set("length").alias("lengths"))
    texts = texts.select("text").where("text IS NOT NULL").distinct()
    places = texts.select("text", words).where("size(words) > 1") \
        .select("text", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    spans = places.withColumn("start", start(F.col("at"))).join(lengths, "start") \
        .select("text", "words", "at", F.explode("lengths").alias("length")).where("at + length <= size(words)") \
        .select("text", "at", "length", F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias("segment"))
    counts = phrases.select(F.col("text").alias("segment"), "cnt")
    known = spans.join(counts, "segment").groupBy("text").agg(F.collect_list(F.struct("at", "length", "cnt")).alias("known"))
    segments = texts.join(known, "text", "left").select("text", split_texts(F.col("text"), F.col("known")).alias("segments")) \
        .select("text", F.posexplode("segments").alias("at", "segment"))
    return segments.join(counts, "segment", "left") \
        .select("text", (F.col("at") + 1).alias("segment_no"), "segment", F.coalesce("cnt", F.lit(0)).alias("cnt"))

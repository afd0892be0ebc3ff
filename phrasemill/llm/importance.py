"""Draw documents that resemble a target text, by importance resampling.

Runs of words are hashed to buckets.  A bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents, kept in one array
that every task looks up.  A document's weight is the mean gain of its features;
with a random term fixed by its id added, the highest scores are a sample drawn
in proportion to the weights, without replacement.

The scores are ranked by a radix sort, least significant digit first.  Each pass
is a stable counting sort: rows are counted per block and digit, prefix sums of
the counts say where each block's rows of a digit begin, and the places left by
the last pass are the ranks.  No task sees more than one block of rows with one
digit, so equal scores or ids cannot crowd into one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.llm.words import plain_words
from phrasemill.session import checkpoint_root

BUCKETS = 10_000
LONGEST = 1                # words in the longest feature
LEAST_WORDS = 20           # of a document that may be drawn
DRAWN_PERCENT = 10
SEED = 2024
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 18


def feature_buckets(text: bytes | None, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of each run of 1 to ``longest`` words."""
    words = plain_words(text)
    features = list(map(crc32, words))
    for size in range(2, longest + 1):
        features += [crc32(b" ".join(run)) for run in zip(*(words[k:] for k in range(size)))]
    return len(words), np.array(features, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # at most one row per bucket
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row.bucket] = row.n
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed frequencies, in whole thousandths, floored."""
    size, all_, wanted = len(counts), float(counts.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_ + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(counts.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``docs`` (doc_id, text)."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words, found = feature_buckets(text.as_py(), longest, len(gains))
            rows.append((words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def random_term(doc_id: Column, seed: int = SEED) -> Column:
    """A Gumbel draw in whole thousandths, floored, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.ln(-F.ln(uniform)))


def digits(key: Column) -> list[Column]:
    """The digits of a long, least significant first; they order all longs, negative ones too."""
    ordered = key.bitwiseXOR(F.lit(-1 << 63))
    return [F.shiftrightunsigned(ordered, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
            for shift in range(0, 64, DIGIT_BITS)]


def counting_sort(rows: DataFrame, digit: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One stable pass: ``place`` becomes each row's place by ``digit``, rows with
    equal digits keeping their order by the old ``place``."""
    group = ["_digit", "_block"]
    placed = rows.withColumn("_digit", digit).withColumn("_block", F.floor(F.col("place") / block_rows))
    counts = placed.groupBy(group).agg(F.count("*").alias("_n"))
    within = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n"))
    # One row per digit value: a bounded table.
    smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_all")) \
        .withColumn("_smaller", F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all"))
    starts = within.join(F.broadcast(smaller), "_digit") \
        .select(*group, (F.col("_before") + F.col("_smaller")).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("place"))
    return placed.withColumn("_rank", rank).join(starts, group) \
        .withColumn("place", F.col("_start") + F.col("_rank") - 1).select(rows.columns)


def radix_ranked(rows: DataFrame, keys: list[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``place``: each row's place from 0 in ascending order of ``keys``.

    The keys are longs without nulls, the most significant first.  Rows with
    equal keys get places next to each other.  Digits that are the same in all
    rows need no pass.  Every pass is checkpointed, so that a lost executor
    costs no more than one.
    """
    checkpoint_root(rows.sparkSession)
    passes = [digit for key in reversed(keys) for digit in digits(key)]
    placed = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    varied = placed.agg(*[(F.min(d) < F.max(d)).alias(f"d{n}") for n, d in enumerate(passes)]).first()
    needed = [digit for digit, varies in zip(passes, varied) if varies] or passes[:1]
    for digit in needed:
        placed = counting_sort(placed, digit, block_rows).checkpoint()
    return placed


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) that resemble ``target`` (text).

    Returns doc_id, n_features, weight, score and rank, one row per input row.
    The highest scores among documents of at least ``least_words`` words are
    drawn and ranked from 1, equal scores by ascending id; the others have no
    rank.  A null or empty text has no features and weight 0.  Rows without an
    id share one random term and come last among equal scores; rows that repeat
    are ranked one after the other.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weighted(docs, gains, longest) \
        .withColumn("score", F.col("weight") + random_term(F.col("doc_id"), seed)).checkpoint()
    eligible = scored.where(F.col("n_words") >= least_words)
    key = F.col("doc_id").cast("long")
    falling = F.lit(1 << 40) - F.col("score")  # never negative, so that its upper digits are all alike
    ranked = radix_ranked(eligible, [falling, F.isnull(key).cast("long"), F.coalesce(key, F.lit(0))])
    drawn = percent * eligible.count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.withColumn("rank", rank).select(result).unionByName(others.select(result))

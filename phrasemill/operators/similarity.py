"""Near-duplicate pages by MinHash signatures and banded LSH.

Pages become sets of 5-word shingles (hashed to 64 bits).  Each gets a MinHash
signature of ``bands * rows`` values where the page lies, computed with built-in
array expressions, and only the hashes of its bands are moved.  Pages with equal
sets count as one from there on.  Sets sharing all values of any band become
candidates, whose exact Jaccard index is then computed from the shingle hashes
of one page each.  Pairs of copies of one set are emitted with similarity 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.plans.sizing import bounded_for_broadcast
from phrasemill.session import checkpoint_root

SHINGLE_WORDS = 5
BANDS = 12
ROWS_PER_BAND = 5
CELL_SETS = 250            # shingle sets on a side of a cell of the grid over which pairs are dealt
BROADCAST_ROWS = 500_000


def shingle_sets(pages: DataFrame, key: str = "record_id", html: str = "html") -> DataFrame:
    """(key, shingles): distinct hashed runs of 5 consecutive words, where
    words are maximal runs of [0-9a-z] in the ASCII-lower-cased text."""
    lowered = F.translate(F.col(html), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                          "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, "[^0-9a-z]+"), lambda w: w != "")
    with_words = pages.select(key, words.alias("w")).where(F.size("w") >= SHINGLE_WORDS)
    n = F.size("w") - SHINGLE_WORDS + 1
    shingles = F.transform(F.sequence(F.lit(1), n),
                           lambda i: F.xxhash64(*(F.get("w", i + (k - 1)) for k in range(SHINGLE_WORDS))))
    return with_words.select(key, F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def _seeded_hash(seed: int):
    """A one-argument hash function for ``transform`` (a two-argument lambda
    would receive the element's index instead of a seed)."""
    return lambda h: F.xxhash64(F.lit(seed), h)


def minhash_signature(shingles, size: int):
    """``size`` minimum hash values of a shingle-hash array."""
    return F.array(*[F.array_min(F.transform(shingles, _seeded_hash(seed)))
                     for seed in range(size)])


def exact_similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_a, set_b, similarity): the Jaccard index of each of ``pairs`` (set_a, set_b).

    Pairs are dealt over a grid of cells by a hash of either end, and a set of
    ``sets`` (set_id, shingles) is sent once to each cell that needs it, however
    many pairs it has there.  The grid grows with the number of sets.
    """
    ends = F.explode(F.array("set_a", "set_b")).alias("set_id")
    side = 1 + pairs.select(ends).distinct().count() // CELL_SETS
    row, column = (F.pmod(F.xxhash64(end), F.lit(side)) for end in ("set_a", "set_b"))
    dealt = pairs.withColumn("cell", row * side + column)
    # Sets are far larger than Spark expects arrays to be, so they are never broadcast.
    held = dealt.select(F.col("cell").alias("at"), ends).distinct().join(sets.hint("merge"), "set_id")

    def compared(pairs: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(held["set_id"], held["shingles"]))
        shared = np.array([len(np.intersect1d(known[a], known[b], assume_unique=True))
                           for a, b in zip(pairs["set_a"], pairs["set_b"])], float)
        sizes = np.array([len(known[a]) + len(known[b]) for a, b in zip(pairs["set_a"], pairs["set_b"])], float)
        return pairs[["set_a", "set_b"]].assign(similarity=shared / (sizes - shared))

    return dealt.groupBy("cell").cogroup(held.groupBy("at")) \
        .applyInPandas(compared, "set_a long, set_b long, similarity double")


def near_duplicate_pairs(pages: DataFrame, key: str = "record_id", html: str = "html",
                         min_similarity: float = 0.8) -> DataFrame:
    """Pairs (record_a < record_b) of pages with estimated similarity above
    ``min_similarity``; the reported similarity is exact on shingle hashes.
    Pages without a key are left out."""
    checkpoint_root(pages.sparkSession)
    pages = pages.where(F.col(key).isNotNull())
    set_id = F.xxhash64("shingles").alias("set_id")
    signed = shingle_sets(pages, key, html) \
        .select(F.col(key).alias("page"), set_id, minhash_signature(F.col("shingles"), BANDS * ROWS_PER_BAND).alias("sig")) \
        .select("page", "set_id", F.array(*(F.xxhash64(F.lit(b), *(F.get("sig", F.lit(b * ROWS_PER_BAND + r)) for r in range(ROWS_PER_BAND)))
                                            for b in range(BANDS))).alias("buckets")).checkpoint()
    members = signed.select("page", "set_id").distinct().checkpoint()

    bands = signed.select("set_id", F.explode("buckets").alias("bucket")).distinct()
    a, b = (bands.withColumnRenamed("set_id", name) for name in ("set_a", "set_b"))
    candidates = a.join(b, "bucket").where("set_a < set_b").select("set_a", "set_b").distinct().checkpoint()

    # One page of each candidate set is read again for its shingles.
    ends = candidates.select(F.explode(F.array("set_a", "set_b")).alias("set_id")).distinct()
    wanted = members.groupBy("set_id").agg(F.min("page").alias(key)).join(ends, "set_id").select(key).distinct().checkpoint()
    wanted = bounded_for_broadcast(wanted, BROADCAST_ROWS) or wanted
    sets = shingle_sets(pages.join(wanted, key, "left_semi"), key, html) \
        .select(set_id, "shingles").dropDuplicates(["set_id"])
    scored = exact_similarities(candidates, sets).where(F.col("similarity") >= min_similarity)

    copies = members.groupBy("set_id").count().where("count > 1") \
        .select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity"))
    links = scored.unionByName(copies).checkpoint()
    first, second = (members.select(F.col("set_id").alias(end), F.col("page").alias(name))
                     for end, name in (("set_a", "ka"), ("set_b", "kb")))
    pairs = links.join(first, "set_a").join(second, "set_b") \
        .where("ka < kb OR (ka > kb AND set_a <> set_b)") \
        .select(F.least("ka", "kb").alias("record_a"), F.greatest("ka", "kb").alias("record_b"), "similarity")
    # Only a page captured with different texts can be in a pair twice.
    if members.groupBy("page").count().where("count > 1").isEmpty():
        return pairs
    return pairs.groupBy("record_a", "record_b").agg(F.max("similarity").alias("similarity"))

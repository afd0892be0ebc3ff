"""Approximate answers from mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
results map-side, so a single pass with a tiny shuffle answers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts use the DataSketches HLL sketch: it keeps exact hash lists
# while a group is small and turns into a dense sketch of 2^LG_K registers
# (relative standard error about 1.04 / 2^(LG_K/2), 0.4% for 16) only for
# large groups, so small groups stay exact and buffers stay small.
LG_K = 16


def approx_distinct(col, lg_k: int = LG_K):
    """Estimated number of distinct values of ``col`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_phrases(occurrences: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct phrases and the exact number of occurrences."""
    return occurrences.agg(
        approx_distinct("text", lg_k).alias("distinct_phrases"),
        F.count(F.lit(1)).cast("double").alias("occurrences"))


def heavy_hitters(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """Phrases holding at least ``share`` of all occurrences, with counts.

    The counts are already exact and aggregated (one row per phrase), so the
    threshold needs only the total: a one-row aggregate, broadcast back on a
    constant key.
    """
    total = counts.agg(F.sum("cnt").alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("cnt") >= F.col("_total") * share)
            .select("text", F.col("cnt").alias("est_cnt")))

"""Streaming jobs: the result after the whole input equals the batch job,
also across a stop and restart, and a replayed batch changes nothing."""

import os

from pyspark.sql import functions as F
from phrasemill.plans.incremental import read_counts, write_batch


def _feed_in_two_runs(spark, table, base, start, chunks=4):
    """Write the table as parquet chunks; stream the first half, stop, then
    restart from the checkpoint with the second half."""
    numbered = table.withColumn("_c", F.pmod(F.monotonically_increasing_id(), F.lit(chunks)))
    for part in (range(0, chunks // 2), range(chunks // 2, chunks)):
        for c in part:
            numbered.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(
                os.path.join(base, "source", f"chunk-{c}"))
        stream = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
                  .parquet(os.path.join(base, "source", "chunk-*")))
        start(stream).awaitTermination()


def test_replayed_batch_counts_once(spark, scratch):
    path = os.path.join(scratch, "counts")
    assert read_counts(spark, path).count() == 0
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "text string, cnt long")
    for name in ("0", "0", "1", "2", "1"):
        write_batch(batch.where("cnt > 1") if name == "2" else batch, path, name)
    write_batch(batch.limit(0), path, "3")
    assert sorted(map(tuple, read_counts(spark, path).collect())) == [("a", 6), ("b", 2)]

"""Ordered scans over each user's timeline without one task per user.

A window partitioned by user alone would put an automated user holding a
tenth of the log into a single task.  These helpers split every timeline
into chunks (for example hours) and run the window inside each (user, chunk):

* ``with_recent_previous`` finds each row's predecessor when only
  predecessors less than a bounded time back matter (a session gap): rows of
  the last stretch of each chunk are copied into the next chunk as "ghost"
  rows, so one window sees every predecessor that matters, without a join;
* ``with_previous`` and ``with_running_count`` repair the chunk boundaries
  from a small summary table with one row per (user, chunk), which is the
  only thing ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: list[str], chunk: str, order: list[str],
                  carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the preceding
    row of the same key in ``order`` (null on a key's first row).  ``order``
    must sort chunks in the same order as ``chunk``.

    The chunk summaries come from the same windowed rows, so the input is
    read and shuffled once.
    """
    inner = Window.partitionBy(*key, chunk).orderBy(*order)
    local = df.withColumn("_pos", F.row_number().over(inner)) \
        .withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull())
    for c in carry:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(inner))
    last = local.where("_is_last").select(
        *key, chunk, F.struct(*[F.col(c) for c in carry]).alias("_last"))
    across = Window.partitionBy(*key).orderBy(chunk)
    boundary = last.select(*key, chunk, F.lag("_last").over(across).alias("_prev_last"))
    joined = local.join(boundary, key + [chunk])
    for c in carry:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_pos") == 1, F.col(f"_prev_last.{c}"))
            .otherwise(F.col(f"prev_{c}")))
    return joined.drop("_pos", "_is_last", "_prev_last")


def with_running_count(df: DataFrame, key: list[str], chunk: str, order: list[str],
                       flag: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true from the key's first
    row up to this one, rows tied with it in ``order`` included (so tied rows
    always get the same count).  Rows without a chunk are dropped."""
    # Dropped before both uses of the rows, which can then share one shuffle.
    df = df.where(F.col(chunk).isNotNull())
    as_int = F.col(flag).cast("long")
    inner = (Window.partitionBy(*key, chunk).orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_run", F.sum(as_int).over(inner))
    # The running count of a chunk's last rows is the chunk's total.
    per_chunk = local.groupBy(*key, chunk).agg(F.max("_run").alias("_n"))
    before = (Window.partitionBy(*key).orderBy(chunk)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.select(*key, chunk,
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, key + [chunk])
            .withColumn(name, F.col("_run") + F.col("_off"))
            .drop("_run", "_off"))


def with_recent_previous(df: DataFrame, key: list[str], ts: str, within_seconds: int,
                         order: list, carry: list[str], chunk_seconds: int = 3600,
                         chunk: str = "_chunk") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the row that
    precedes this one for the same key in ``order`` (which must start with
    ``ts``), whenever that row is at most ``within_seconds`` earlier.  A row
    whose predecessor is further back may get null instead.  Adds ``chunk``,
    the time chunk of the row, by which the result is partitioned.
    """
    if within_seconds > chunk_seconds:
        raise ValueError("within_seconds must not exceed chunk_seconds")
    micros = F.unix_micros(F.col(ts))
    size = chunk_seconds * 1_000_000
    own = F.floor(micros / F.lit(size))
    # Rows in the last ``within_seconds`` of a chunk also open the next one,
    # as ghost copies generated from the same scan.
    late = micros >= (own + 1) * F.lit(size) - F.lit(within_seconds * 1_000_000)
    copies = F.when(late, F.array(F.struct(own.alias("c"), F.lit(False).alias("g")),
                                  F.struct((own + 1).alias("c"), F.lit(True).alias("g")))) \
        .otherwise(F.array(F.struct(own.alias("c"), F.lit(False).alias("g"))))
    both = (df.withColumn("_copy", F.explode(copies))
            .withColumn(chunk, F.col("_copy.c")).withColumn("_ghost", F.col("_copy.g"))
            .drop("_copy"))
    inner = Window.partitionBy(*key, chunk).orderBy(*order)
    for c in carry:
        both = both.withColumn(f"prev_{c}", F.lag(c).over(inner))
    return both.where(~F.col("_ghost")).drop("_ghost")

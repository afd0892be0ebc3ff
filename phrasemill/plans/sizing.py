"""Size checks that guard broadcasts.

A side is broadcast only after counting that it holds at most a given number
of rows; otherwise callers take a shuffle-based plan.  The count reads at most
``limit + 1`` rows of an already reduced table (an aggregate), so it is cheap
next to the job it protects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """The number of rows of ``df`` if it is at most ``limit``, else None."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def bounded_for_broadcast(df: DataFrame, limit: int) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else None."""
    return F.broadcast(df) if row_count_at_most(df, limit) is not None else None

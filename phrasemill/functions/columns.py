"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def evaluated_once(udf):
    """Keep the optimizer from copying a Python UDF call.

    Catalyst inlines a projected UDF into filters it pushes down (for
    example the non-empty filter it infers for ``explode``), which would run
    the Python function twice per row.  A non-deterministic expression is
    never inlined or pushed, so the UDF runs exactly once where it is
    projected.  The functions themselves are deterministic; stage retries are
    unaffected.
    """
    return udf.asNondeterministic()

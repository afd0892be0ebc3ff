"""Line-oriented text inputs: the page-ID allow-list and the search log.

Both use Spark's text source (splittable when plain, ``.gz`` decompressed by
extension) with LF as the only line separator; a CR before the LF is
removed, so CRLF files read like LF files, and every other character of a
line is kept: no trimming, quoting or de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions.text import split_keeping_inner_empties
from phrasemill.sources.tables import QUERY_LOG_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files at ``path``."""
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .text(path))
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """The allow-list: one ``trec_id`` row per line, kept exactly."""
    return read_lines(spark, path).select(F.col("value").alias("trec_id"))


def read_query_log(spark: SparkSession, path: str) -> DataFrame:
    """Search-log lines split at tabs into the five string fields.

    Trailing empty fields vanish, as when a log line ends in tabs: a field
    is null when it and every later field are empty, while inner empty
    fields stay ''.  An empty line gives anon_id '' and null elsewhere.
    """
    fields = split_keeping_inner_empties(F.col("value"), "\t")
    names = [f.name for f in QUERY_LOG_SCHEMA.fields]
    return read_lines(spark, path).select(
        *[F.get(fields, i).alias(name) for i, name in enumerate(names)])


def format_query_log(log: DataFrame) -> DataFrame:
    """Log rows as text lines: fields up to the last non-null one, joined by
    tabs (empty strings kept), the inverse of :func:`read_query_log`."""
    names = [f.name for f in QUERY_LOG_SCHEMA.fields]
    cols = [F.col(n) for n in names]
    last = F.greatest(*[F.when(c.isNotNull(), F.lit(i)) for i, c in enumerate(cols)])
    joined = F.array(*[F.coalesce(c, F.lit("")) for c in cols])
    return log.select(F.array_join(F.slice(joined, 1, F.coalesce(last, F.lit(0)) + 1), "\t")
                      .alias("value"))

"""The count export: ``cnt<TAB>text`` lines in global order, and reading back.

Writing a globally sorted DataFrame with the text writer produces one part
file per range partition, named in partition order, so the lines of the
part files taken in name order are in global order.  No header, quoting or
escaping is added; the empty phrase gives the line ``cnt<TAB>``.

Reading back numbers the lines without gathering them anywhere: each
(file, block) split is counted, the counts are turned into offsets in file
order (one small row per split), and each line's number is its split's
offset plus its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasemill.operators.phrases import sort_by_count


def format_counts(counts: DataFrame) -> DataFrame:
    """``cnt<TAB>text`` lines (column ``value``), largest count first."""
    return sort_by_count(counts).select(
        F.concat(F.col("cnt").cast("string"), F.lit("\t"), F.col("text")).alias("value"))


def write_counts(counts: DataFrame, folder: str) -> None:
    """Write ``(cnt, text)`` as ordered text part files into ``folder``."""
    format_counts(counts).write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_no, cnt, text)`` of every line of an export folder."""
    lines = (spark.read.option("lineSep", "\n").text(folder)
             .select("value", F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id")))
    lines = lines.where(~F.col("_file").startswith("_") & ~F.col("_file").startswith("."))
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_id").alias("_first"))
    # One row per (file, block): a small table, ordered in one place.
    in_order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(in_order), F.lit(0)))
    numbered = lines.join(offsets.select("_file", "_block", "_offset", "_first"),
                          ["_file", "_block"])
    tab = F.instr("value", "\t")
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        F.substring("value", 1, tab - 1).cast("long").alias("cnt"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("text"))

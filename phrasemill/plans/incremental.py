"""Tables built batch by batch, safe to replay.

Each batch is written as one partition, named by the batch, with its rows
already combined by key.  Writing a batch again replaces its partition, so a batch
that failed half-way or is replayed counts once.  Readers combine the partitions
by key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.archive import (CAPTURE_COLUMNS, latest_captures, monthly_crawl_summary,
                                          response_captures)
from phrasemill.operators.phrases import MIN_COUNT, as_count_table, count_phrases, frequent_phrases
from phrasemill.plans.web import web_phrase_occurrences
from phrasemill.session import scratch_folder


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write the rows of one batch, or replace them if it has been written before."""
    rows.withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches; none if no batch has been written yet."""
    try:
        return spark.read.schema(f"{schema}, batch string").parquet(path).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _months(records: DataFrame) -> list:
    """Distinct capture months (one small value per month)."""
    rows = records.select(F.trunc("warc_date", "month").alias("m")).distinct().orderBy("m")
    return [r.m for r in rows.collect()]


def _month_batch(records: DataFrame, month) -> DataFrame:
    """The records of one month, as a range that the scan can skip row groups by."""
    start = F.lit(month)
    return records.where((F.col("warc_date") >= start.cast("timestamp"))
                         & (F.col("warc_date") < F.add_months(start, 1).cast("timestamp")))


# -- running phrase counts --------------------------------------------------

COUNT_SCHEMA = "text string, cnt long"


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """(text, cnt) over all batches of counts in ``path``."""
    return read_batches(spark, path, COUNT_SCHEMA).groupBy("text").agg(F.sum("cnt").alias("cnt"))


def incremental_phrase_counts(records: DataFrame, path: str | None = None,
                              min_count: int = MIN_COUNT) -> DataFrame:
    """Web phrase counts built month by month; the minimum is applied on read."""
    spark = records.sparkSession
    path = path or scratch_folder(spark, "phrase-counts")
    for month in _months(records):
        write_batch(count_phrases(web_phrase_occurrences(_month_batch(records, month))), path, str(month))
    return as_count_table(frequent_phrases(read_counts(spark, path), min_count))


# -- newest capture per URL -------------------------------------------------

CAPTURE_SCHEMA = ("target_uri string, warc_date timestamp, record_id string, trec_id string, "
                  "warc_file string, record_no long")


def latest_captures_by_month(records: DataFrame, path: str | None = None) -> DataFrame:
    """The newest capture per URL, kept for one month of records at a time."""
    spark = records.sparkSession
    path = path or scratch_folder(spark, "latest-captures")
    for month in _months(records):
        write_batch(latest_captures(response_captures(_month_batch(records, month))), path, str(month))
    return latest_captures(read_batches(spark, path, CAPTURE_SCHEMA).select(*CAPTURE_COLUMNS))


# -- crawl volume -----------------------------------------------------------

CRAWL_SUMMARY_SCHEMA = "month date, host string, warc_type string, records long, bytes long, urls binary"


def crawl_summary_by_month(records: DataFrame, path: str | None = None) -> DataFrame:
    """``monthly_crawl_summary``, stored in ``path`` one month at a time.

    A further month reads its own records only, as the stored sketches of URLs merge.
    """
    spark = records.sparkSession
    path = path or scratch_folder(spark, "crawl-summary")
    for month in _months(records):
        write_batch(monthly_crawl_summary(_month_batch(records, month)), path, str(month))
    return read_batches(spark, path, CRAWL_SUMMARY_SCHEMA)

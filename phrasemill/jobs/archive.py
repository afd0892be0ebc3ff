"""Jobs over archive metadata: audits, summaries, duplicates, captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.jobs.common import prepare
from phrasemill.operators import archive
from phrasemill.session import scratch_folder
from phrasemill.sources import tables
from phrasemill.sources.captures import read_capture_index, write_capture_index


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.archive_records(prepare(spark), folder)


def archive_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_record_audit(_records(spark, folder))


def archive_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_file_summary(_records(spark, folder))


def crawl_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return archive.crawl_daily_volume(_records(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return archive.duplicate_payloads(_records(spark, folder))


def approx_page_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return archive.page_size_quantiles(_records(spark, folder))


def latest_capture_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Newest capture per URL, built by merging monthly batches in turn."""
    from phrasemill.plans.incremental import latest_captures_by_month
    return latest_captures_by_month(_records(spark, folder))


def crawl_volume_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl volume by month, host and record type at every level, from a stored summary."""
    path = scratch_folder(spark, "crawl-summary")
    archive.monthly_crawl_summary(_records(spark, folder)).write.parquet(path)
    return archive.crawl_volume_levels(spark.read.parquet(path))


def crawl_volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl volume at every level of month, host and type, from a summary kept month by month."""
    from phrasemill.plans.incremental import crawl_summary_by_month
    return archive.crawl_volume_cube(crawl_summary_by_month(_records(spark, folder)))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup index of all captures, written as ordered text lines and read back."""
    path = scratch_folder(spark, "capture-index")
    write_capture_index(archive.capture_index(_records(spark, folder)), path)
    return read_capture_index(spark, path)

"""File-to-file jobs: read archives, lists and logs, write count exports.

These are the command-line jobs (``python -m phrasemill``, or the same
module under ``spark-submit``):

* ``web <archives> <out>``: web phrase counts of every archive record;
* ``trusted <archives> <allow-list> <out>``: followed-link phrases of listed
  pages;
* ``queries train|test <log> <out> [--seed N]``: query counts of one split.
  Held-out counts are thinned by frequency and the seed is written next to
  the counts. Lines with fewer than three fields go to ``<out>/_quarantine``.

Outputs are ``cnt<TAB>text`` part files in global order (largest count
first, ties by text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.plans import querylog, web
from phrasemill.plans.archive_audit import write_archive_audit
from phrasemill.plans.querylog_stats import query_log_audit
from phrasemill.sources.counts import write_counts
from phrasemill.sources.text import read_id_list, read_query_log
from phrasemill.sources.warc import read_warc, records_table


def web_phrase_job(spark: SparkSession, archives: str, out: str,
                   min_count: int = web.MIN_COUNT) -> DataFrame:
    """Count web phrases of the archive files below ``archives``."""
    counts = web.web_phrase_counts(records_table(read_warc(spark, archives)), min_count)
    write_counts(counts, out)
    return counts


def trusted_phrase_job(spark: SparkSession, archives: str, allow_list: str, out: str,
                       min_count: int = web.MIN_COUNT) -> DataFrame:
    """Count followed-link phrases of the archive pages the list names."""
    counts = web.trusted_phrase_counts(records_table(read_warc(spark, archives)),
                                       read_id_list(spark, allow_list), min_count)
    write_counts(counts, out)
    return counts


def query_count_job(spark: SparkSession, mode: str, log_path: str, out: str,
                    seed: int = querylog.DEFAULT_SEED) -> DataFrame:
    """Count the queries of one split; held-out counts are thinned with
    ``seed``.  Damaged lines are written to ``<out>/_quarantine`` with their
    reason, and the seed to ``<out>/_sampling``."""
    if mode not in querylog.MODES:
        raise ValueError(f"mode must be one of {querylog.MODES}, not {mode!r}")
    log = read_query_log(spark, log_path)
    counts = querylog.query_counts(log, mode)
    if mode == "test":
        counts = querylog.sample_by_count(counts, seed)
    write_counts(counts, out)
    query_log_audit(log).write.mode("overwrite").parquet(f"{out}/_quarantine")
    spark.createDataFrame([(mode, seed, querylog.SAMPLE_SCALE)],
                          "mode string, seed long, scale long") \
        .write.mode("overwrite").json(f"{out}/_sampling")
    return counts


def audit_job(spark: SparkSession, archives: str, out: str) -> None:
    """Split archive records into a clean table and a quarantine."""
    write_archive_audit(records_table(read_warc(spark, archives)),
                        f"{out}/clean", f"{out}/quarantine")


__all__ = ["web_phrase_job", "trusted_phrase_job", "query_count_job", "audit_job"]

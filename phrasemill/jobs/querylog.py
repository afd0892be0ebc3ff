"""Jobs over the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.jobs.common import prepare
from phrasemill.operators.intervals import daily_peaks
from phrasemill.plans import querylog, querylog_stats as stats
from phrasemill.session import checkpoint_root
from phrasemill.sources import tables


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.query_log(prepare(spark), folder)


def train_query_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unclicked textual training queries counted."""
    return querylog.train_query_counts(_log(spark, folder))


def heldout_query_counts_full(spark: SparkSession, folder: str) -> DataFrame:
    """Unclicked textual held-out queries counted, before sampling."""
    return querylog.heldout_query_counts_full(_log(spark, folder))


def heldout_query_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out query counts thinned by frequency with the default seed."""
    return querylog.heldout_query_counts(_log(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.holdout_split(_log(spark, folder))


def unclicked_events(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.unclicked_events(_log(spark, folder)).select("anon_id", "query", "query_time")


def textual_queries(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.textual_queries(_log(spark, folder))


def sample_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The training counts thinned by frequency with the default seed."""
    return querylog.sample_by_count(querylog.train_query_counts(_log(spark, folder)))


def query_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_log_audit(_log(spark, folder))


def query_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_sessions(_log(spark, folder))


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_reformulations(_log(spark, folder))


def query_click_through(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_click_through(_log(spark, folder))


def distinct_users_per_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_users_per_query(_log(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_activity_profile(_log(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stats.weekday_hour_profile(_log(spark, folder))


def query_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_length_histogram(_log(spark, folder))


def query_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_term_counts(_log(spark, folder))


def query_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.query_bigram_counts(_log(spark, folder))


def novel_heldout_queries(spark: SparkSession, folder: str) -> DataFrame:
    return stats.novel_heldout_queries(_log(spark, folder))


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_users_per_day(_log(spark, folder))


def daily_session_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most search sessions open at once on each day."""
    return daily_peaks(stats.query_sessions(_log(spark, folder)), "start_time", "end_time").drop("intervals")


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's search sessions and the most of them open at one moment."""
    return daily_peaks(stats.query_sessions(_log(spark, folder)), "start_time", "end_time").select(
        "day", F.col("intervals").alias("sessions"), F.col("peak").alias("peak_sessions"), "peak_time")

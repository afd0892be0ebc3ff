"""Shared set-up for jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark

"""The input tables, stored as parquet in one folder per data set.

* ``archive_records`` – one row per web-archive record (payload included);
* ``nonspam_ids``     – one row per line of the page-ID allow-list;
* ``query_log``       – one row per line of a tab-separated search log;
* ``pages``           – already decoded pages (page_id, url, html).

The schemas are stated explicitly so that readers of text and archive files
produce exactly the same tables as the parquet copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("warc_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("warc_type", T.StringType()),
    T.StructField("warc_date", T.TimestampType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("trec_id", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

ID_LIST_SCHEMA = T.StructType([T.StructField("trec_id", T.StringType())])

QUERY_LOG_SCHEMA = T.StructType([
    T.StructField("anon_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_time", T.StringType()),
    T.StructField("item_rank", T.StringType()),
    T.StructField("click_url", T.StringType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_records")


def nonspam_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nonspam_ids")


def query_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_log")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pages")

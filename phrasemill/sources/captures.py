"""The capture index as text: one JSON line per capture, in order of URL and time.

Lines start with the URL's key, and the part files follow each other in order, so
the captures of a page, or of a whole domain, stand together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAPTURE_INDEX_SCHEMA = ("url_key string, captured string, warc_file string, record_no long, status int, "
                        "media_type string, body_sha256 string")


def write_capture_index(index: DataFrame, path: str) -> None:
    """Write the rows of ``capture_index`` in order."""
    index.orderBy("url_key", "captured", "warc_file", "record_no").write.json(path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CAPTURE_INDEX_SCHEMA).json(path)

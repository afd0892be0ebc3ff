"""Archive records as pages: keys, decoded bodies, titles and links.

Every operator takes a DataFrame of archive records (the schema of
``sources.tables.ARCHIVE_RECORD_SCHEMA``).  A record's position
``(warc_file, record_no)`` identifies it; a file read twice repeats whole
rows, so operators that describe pages keep one row per position.

Pages are decoded and scanned where the records are, before any shuffle, and
only the extracted (much smaller) columns are shuffled to remove repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.html import decode_payload, page_from_html, page_from_payload
from phrasemill.functions.text import ascii_lower

POSITION = ["warc_file", "record_no"]
NOFOLLOW = "nofollow"


def record_keys(records: DataFrame) -> DataFrame:
    """Position, type, target URI and collection page ID of each record."""
    return (records.select(*POSITION, "warc_type", "target_uri", "trec_id")
            .dropDuplicates(POSITION))


def decode_payloads(records: DataFrame) -> DataFrame:
    """One page per position: the payload body (HTTP header removed) decoded
    as UTF-8 with invalid sequences replaced, plus a validity flag."""
    decoded = records.select(*POSITION, "target_uri", "trec_id",
                             decode_payload("payload").alias("d"))
    return (decoded.select(*POSITION, "target_uri", "trec_id",
                           F.coalesce(F.col("d.html"), F.lit("")).alias("html"),
                           F.col("d.valid_utf8").alias("valid_utf8"))
            .dropDuplicates(POSITION))


def identified_pages(records: DataFrame) -> DataFrame:
    """Records that carry a collection page ID (any type), one per position."""
    return (records.where(F.col("trec_id").isNotNull())
            .select(*POSITION, "trec_id").dropDuplicates(POSITION))


def scan_records(records: DataFrame, *keep: str) -> DataFrame:
    """Scan every record's payload into ``page`` (title and links), keeping
    the named columns; repeated rows are scanned as they come, where they are."""
    return records.select(*keep, page_from_payload("payload").alias("page"))


def scan_html(pages: DataFrame, html: str = "html", *keep: str) -> DataFrame:
    """Scan an already decoded HTML column into ``page``."""
    return pages.select(*keep, page_from_html(html).alias("page"))


def page_titles(records: DataFrame) -> DataFrame:
    """The non-empty title of each page, one row per position."""
    scanned = scan_records(records, *POSITION)
    return (scanned.select(*POSITION, F.col("page.title").alias("title"))
            .where(F.col("title").isNotNull() & (F.col("title") != ""))
            .dropDuplicates(POSITION))


def explode_anchors(scanned: DataFrame, *keep: str) -> DataFrame:
    """One row per link of scanned pages, numbered ``link_no`` from 0."""
    return (scanned.select(*keep, F.posexplode("page.anchors").alias("link_no", "a"))
            .select(*keep, F.col("link_no").cast("int").alias("link_no"),
                    F.col("a.text").alias("text"), F.col("a.href").alias("href"),
                    F.col("a.rel").alias("rel")))


def page_anchors(records: DataFrame) -> DataFrame:
    """Every link element of every page, with text, href and rel."""
    scanned = scan_records(records, *POSITION)
    return explode_anchors(scanned, *POSITION).dropDuplicates(POSITION + ["link_no"])


def has_text(text="text"):
    return F.col(text) != ""


def is_followed(rel="rel"):
    """False only when rel is exactly 'nofollow' ignoring ASCII case."""
    return F.coalesce(ascii_lower(F.col(rel)) != NOFOLLOW, F.lit(True))


def text_anchors(anchors: DataFrame) -> DataFrame:
    """Links that carry visible text."""
    return anchors.where(has_text())


def followed_anchors(anchors: DataFrame) -> DataFrame:
    """Links with text whose rel is not exactly 'nofollow' (any case)."""
    return anchors.where(has_text() & is_followed())


def id_multiplicity(id_lines: DataFrame) -> DataFrame:
    """How many allow-list lines hold each exact ID (one row per ID)."""
    return id_lines.groupBy("trec_id").agg(F.count(F.lit(1)).alias("copies"))


def allowed_pages(records: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Identified pages paired with allow-list lines by exact ID.

    ``copies`` = rows at the position times lines holding its ID: the number
    of times the page counts in the trusted phrase table.  Both sides are
    reduced to keys before the join, so no payload is shuffled.
    """
    rows = (records.where(F.col("trec_id").isNotNull())
            .groupBy(*POSITION, "trec_id").agg(F.count(F.lit(1)).alias("rows")))
    joined = rows.join(id_multiplicity(id_lines), "trec_id")
    return joined.select(*POSITION, "trec_id",
                         (F.col("rows") * F.col("copies")).alias("copies"))


# -- reference SQL ----------------------------------------------------------
# DuckDB statements over views named after the input tables, stating what
# the jobs above return; the tests compare each job with its statement.

RECORD_KEYS_SQL = """
        SELECT DISTINCT warc_file, record_no, warc_type, target_uri, trec_id FROM archive_records"""

IDENTIFIED_PAGES_SQL = """
        SELECT DISTINCT warc_file, record_no, trec_id FROM archive_records
        WHERE trec_id IS NOT NULL"""

ALLOWED_PAGES_SQL = """
        WITH pages AS (SELECT warc_file, record_no, trec_id, count(*) AS rows FROM archive_records
                       WHERE trec_id IS NOT NULL GROUP BY 1, 2, 3),
             ids AS (SELECT trec_id, count(*) AS times FROM nonspam_ids GROUP BY 1)
        SELECT warc_file, record_no, p.trec_id, rows * times AS copies
        FROM pages p JOIN ids i ON i.trec_id = p.trec_id"""

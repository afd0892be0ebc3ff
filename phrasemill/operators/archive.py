"""Archive bookkeeping: audits, per-file and per-day summaries, duplicates.

These operators look at record metadata and payload sizes, never at page
content, so every per-row value (lengths, flags, hashes) is computed where
the record is read and only those small values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.html import payload_body_offset
from phrasemill.functions.text import ascii_lower
from phrasemill.functions.urls import host_of
from phrasemill.operators.pages import POSITION
from phrasemill.operators.sketches import LG_K
from phrasemill.plans.sizing import bounded_for_broadcast

AUDIT_REASONS = ("repeated", "truncated", "overlong", "empty_block", "no_target_uri",
                 "no_trec_id", "invalid_utf8", "id_clash")


def position_facts(records: DataFrame) -> DataFrame:
    """One row per position with its row count and small per-record facts."""
    facts = records.select(
        *POSITION, "record_id", "warc_type", "target_uri", "trec_id", "warc_date",
        "content_length",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.is_valid_utf8(F.col("payload").cast("string")).alias("valid_utf8"))
    return facts.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.first("record_id").alias("record_id"),
        F.first("warc_type").alias("warc_type"),
        F.first("target_uri", ignorenulls=True).alias("target_uri"),
        F.first("trec_id", ignorenulls=True).alias("trec_id"),
        F.first("warc_date").alias("warc_date"),
        F.first("content_length").alias("content_length"),
        F.first("payload_bytes").alias("payload_bytes"),
        F.first("valid_utf8").alias("valid_utf8"))


def archive_record_audit(records: DataFrame) -> DataFrame:
    """One row per (position, reason) for every data problem of a record."""
    facts = position_facts(records)
    clash = (facts.groupBy("record_id").agg(F.count(F.lit(1)).alias("positions"))
             .where(F.col("positions") > 1).select("record_id", F.lit(True).alias("clash")))
    facts = facts.join(clash, "record_id", "left")
    is_response = F.col("warc_type") == "response"
    checks = [
        ("repeated", F.col("row_count") > 1),
        ("truncated", F.col("payload_bytes") < F.col("content_length")),
        ("overlong", F.col("payload_bytes") > F.col("content_length")),
        ("empty_block", F.col("content_length") == 0),
        ("no_target_uri", (F.col("warc_type") != "warcinfo") & F.col("target_uri").isNull()),
        ("no_trec_id", is_response & F.col("trec_id").isNull()),
        ("invalid_utf8", is_response & ~F.col("valid_utf8")),
        ("id_clash", F.coalesce(F.col("clash"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in checks]), lambda r: r.isNotNull())
    return (facts.select(*POSITION, F.explode(reasons).alias("reason"), "record_id", "row_count"))


def split_clean_and_quarantine(records: DataFrame, broadcast_rows: int = 5_000_000
                               ) -> tuple[DataFrame, DataFrame]:
    """(clean records, one row per position; quarantined (position, reason))."""
    quarantine = archive_record_audit(records)
    flagged = quarantine.select(*POSITION).distinct()
    small = bounded_for_broadcast(flagged, broadcast_rows)
    # Clean positions occur once (a repeat is itself a reason), so an
    # anti-join with the flagged positions leaves one row per position.
    clean = records.join(small if small is not None else flagged, POSITION, "left_anti")
    return clean, quarantine


def archive_file_summary(records: DataFrame) -> DataFrame:
    """Per (file, record type): records, rows, bytes, truncation and dates."""
    per_position = records.groupBy("warc_file", "warc_type", "record_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(F.length("payload").cast("long")).alias("payload_bytes"),
        F.first("content_length").alias("content_length"),
        F.min("warc_date").alias("first_date"), F.max("warc_date").alias("last_date"))
    return per_position.groupBy("warc_file", "warc_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("row_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.sum("content_length").alias("declared_bytes"),
        F.sum(F.when(F.col("payload_bytes") < F.col("content_length"), 1).otherwise(0))
        .cast("long").alias("truncated"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def responses(records: DataFrame) -> DataFrame:
    return records.where(F.col("warc_type") == "response")


def crawl_daily_volume(records: DataFrame) -> DataFrame:
    """Captured pages, bytes and URLs per UTC day and host (responses)."""
    per_position = (responses(records)
                    .select(*POSITION, F.to_date("warc_date").alias("day"),
                            host_of("target_uri").alias("host"), "target_uri",
                            F.length("payload").cast("long").alias("bytes"))
                    .dropDuplicates(POSITION))
    return per_position.groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"),
        F.countDistinct("target_uri").alias("distinct_uris"))


def monthly_crawl_summary(records: DataFrame) -> DataFrame:
    """Records, bytes and a sketch of the URLs per month, host and record type.

    The sketches are stored with the table and merge with those of other months,
    hosts or types, so no level of ``crawl_volume_levels`` reads the records again.
    """
    per_position = records.select(*POSITION, F.trunc("warc_date", "month").alias("month"),
                                  host_of("target_uri").alias("host"), "warc_type", "target_uri",
                                  F.length("payload").cast("long").alias("bytes")).dropDuplicates(POSITION)
    return per_position.groupBy("month", "host", "warc_type").agg(
        F.count("*").alias("records"), F.sum("bytes").alias("bytes"),
        F.hll_sketch_agg("target_uri", LG_K).alias("urls"))


def crawl_volume_levels(summary: DataFrame) -> DataFrame:
    """Crawl volume at every level of month, host and record type.

    ``by_month``, ``by_host`` and ``by_type`` say which of the three a row is split
    by; the others are null.  distinct_urls is estimated within 2 %.
    """
    levels = summary.cube("month", "host", "warc_type").agg(
        *[(F.grouping(column) == 0).alias(f"by_{name}")
          for name, column in (("month", "month"), ("host", "host"), ("type", "warc_type"))],
        F.sum("records").alias("records"), F.sum("bytes").alias("bytes"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("distinct_urls"))
    return levels.select("by_month", "by_host", "by_type", "month", "host", "warc_type", "records", "bytes", "distinct_urls")


def crawl_volume_cube(summary: DataFrame) -> DataFrame:
    """``crawl_volume_levels`` with each level named by the columns it is split by."""
    used = F.concat_ws(",", F.when(F.col("by_month"), "month"), F.when(F.col("by_host"), "host"),
                       F.when(F.col("by_type"), "warc_type"))
    return crawl_volume_levels(summary).select(
        F.when(used == "", "all").otherwise(used).alias("level"), "month", "host", "warc_type", "records",
        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.col("distinct_urls").cast("double").alias("distinct_uris"))


def body_facts(records: DataFrame) -> DataFrame:
    """Per response position: body length and SHA-256 of the body bytes."""
    with_offset = responses(records).select(
        *POSITION, "target_uri", "payload",
        payload_body_offset("payload").alias("offset"))
    body = F.expr("substr(payload, offset + 1)")
    return (with_offset.select(*POSITION, "target_uri",
                               (F.length("payload") - F.col("offset")).cast("long").alias("body_bytes"),
                               F.sha2(body, 256).alias("body_sha256"))
            .dropDuplicates(POSITION))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Bodies shared by at least two response positions."""
    return (body_facts(records).groupBy("body_sha256").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("target_uri").alias("distinct_uris"),
        F.min("target_uri").alias("first_uri"))
        .where(F.col("records") >= 2))


def capture_index(records: DataFrame) -> DataFrame:
    """What leads from a URL and a time to a record: one row per response with a host.

    ``url_key`` starts with the host's labels from last to first, so that the pages of a
    domain and its subdomains are neighbours; scheme, port and fragment are left out.
    ``captured`` is the time as 14 digits.  Status and media type are null if the
    HTTP header has none.
    """
    pages = responses(records).select(
        *POSITION, "warc_date", "target_uri", host_of("target_uri").alias("host"), "payload",
        payload_body_offset("payload").alias("offset")).where("host IS NOT NULL")
    header = F.decode(F.expr("substring(payload, 1, offset)"), "ISO-8859-1")
    path = F.regexp_extract("target_uri", "://[^/?#]*([^#]*)", 1)
    status = F.get(F.split(F.regexp_extract(header, r"\A[^\r\n]*", 0), " "), F.lit(1))
    media_type = F.btrim(F.regexp_extract(header, r"(?imd)^content-type:([^;\r\n]*)", 1), F.lit(" \t"))
    return pages.select(
        F.concat(F.array_join(F.reverse(F.split("host", r"\.")), ","), F.lit(")"),
                 F.when(path.startswith("/"), "").otherwise("/"), path).alias("url_key"),
        F.date_format("warc_date", "yyyyMMddHHmmss").alias("captured"), *POSITION,
        F.when(status.rlike(r"\A[0-9]{3}\z"), status).cast("int").alias("status"),
        F.when(media_type != "", ascii_lower(media_type)).alias("media_type"),
        F.sha2(F.expr("substr(payload, offset + 1)"), 256).alias("body_sha256")).dropDuplicates(POSITION)


def page_size_quantiles(records: DataFrame, probabilities=(0.5, 0.9, 0.99),
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of response body sizes (one row per p)."""
    sizes = body_facts(records)
    q = sizes.agg(F.percentile_approx("body_bytes", list(probabilities), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "bytes")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1)
        .alias("p"), F.col("bytes").cast("long").alias("bytes"))


LATEST_ORDER = ["warc_date", "warc_file", "record_no"]
CAPTURE_COLUMNS = ["target_uri", "warc_date", "record_id", "trec_id", "warc_file", "record_no"]


def latest_captures(captures: DataFrame) -> DataFrame:
    """The newest capture per target URI: greatest date, then file, then
    record number.  Applying it to (table ∪ batch) is the upsert step."""
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER + ["record_id", "trec_id"]]))
    return (captures.where(F.col("target_uri").isNotNull())
            .groupBy("target_uri").agg(best.alias("b"))
            .select("target_uri", *[F.col(f"b.{c}").alias(c) for c in
                                    ["warc_date", "record_id", "trec_id", "warc_file", "record_no"]]))


def response_captures(records: DataFrame) -> DataFrame:
    return responses(records).select(*CAPTURE_COLUMNS)


def latest_capture_per_url(records: DataFrame) -> DataFrame:
    return latest_captures(response_captures(records))


def merge_latest(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of captures into a latest-capture table (upsert)."""
    incoming = latest_captures(response_captures(batch)) if "payload" in batch.columns \
        else latest_captures(batch)
    if table is None:
        return incoming
    return latest_captures(table.select(*CAPTURE_COLUMNS).unionByName(incoming.select(*CAPTURE_COLUMNS)))


__all__ = ["archive_record_audit", "split_clean_and_quarantine", "archive_file_summary",
           "crawl_daily_volume", "duplicate_payloads", "page_size_quantiles",
           "latest_capture_per_url", "merge_latest", "body_facts", "position_facts"]


# -- reference SQL ----------------------------------------------------------
# DuckDB statements over views named after the input tables, stating what
# the jobs above return; the tests compare each job with its statement.

# Reference SQL (DuckDB): the host of a URI (format with u=<column>).
HOST_SQL = (r"CASE WHEN position('://' IN {u}) > 0 THEN lower(regexp_replace(regexp_replace("
           r"regexp_extract({u}, '://([^/?#]*)', 1), '^.*@', ''), ':[^:\]]*$', '')) END")

ARCHIVE_FILE_SUMMARY_SQL = """
        WITH pos AS (
          SELECT warc_file, warc_type, record_no, count(*) AS rows,
                 any_value(octet_length(payload)) AS payload_bytes,
                 any_value(content_length) AS content_length,
                 min(warc_date) AS first_date, max(warc_date) AS last_date
          FROM archive_records GROUP BY 1, 2, 3)
        SELECT warc_file, warc_type, count(*) AS records, sum(rows) AS row_count,
               sum(payload_bytes) AS payload_bytes, sum(content_length) AS declared_bytes,
               count(*) FILTER (WHERE payload_bytes < content_length) AS truncated,
               CAST(timezone('UTC', min(first_date)) AS TIMESTAMP) AS first_date,
               CAST(timezone('UTC', max(last_date)) AS TIMESTAMP) AS last_date
        FROM pos GROUP BY 1, 2"""

CRAWL_DAILY_VOLUME_SQL = f"""
        WITH pos AS (
          SELECT DISTINCT warc_file, record_no,
                 CAST(timezone('UTC', warc_date) AS DATE) AS day,
                 {HOST_SQL.format(u='target_uri')} AS host, target_uri,
                 octet_length(payload) AS bytes
          FROM archive_records WHERE warc_type = 'response')
        SELECT day, host, count(*) AS records, sum(bytes) AS bytes,
               count(DISTINCT target_uri) AS distinct_uris
        FROM pos GROUP BY 1, 2"""

LATEST_CAPTURE_PER_URL_SQL = """
        SELECT target_uri, CAST(timezone('UTC', warc_date) AS TIMESTAMP) AS warc_date,
               record_id, trec_id, warc_file, record_no
        FROM (SELECT *, row_number() OVER (PARTITION BY target_uri
                        ORDER BY warc_date DESC, warc_file DESC, record_no DESC) AS r
              FROM archive_records WHERE warc_type = 'response' AND target_uri IS NOT NULL)
        WHERE r = 1"""

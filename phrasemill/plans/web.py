"""The phrase-table pipelines over web archives and page tables.

``web_phrase_counts``      titles and link texts of every record, cleaned and
                           counted, phrases seen at least three times;
``trusted_phrase_counts``  followed-link texts of allow-listed pages only;
``page_table_phrase_counts`` the web job over an already decoded page table.

Each returns ``(cnt, text)`` sorted largest count first, ties by text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.operators.pages import POSITION, id_multiplicity, scan_html, scan_records
from phrasemill.operators.phrases import (MIN_COUNT, as_count_table, count_phrases,
                                          frequent_phrases, trusted_phrases, web_phrases)
from phrasemill.plans.sizing import bounded_for_broadcast

# Allow-lists up to this many distinct IDs are broadcast to the archive scan,
# so that only listed pages are scanned; longer lists are joined after the
# scan on the (much smaller) phrase rows instead of moving page payloads.
ALLOW_LIST_BROADCAST_ROWS = 2_000_000


def web_phrase_occurrences(records: DataFrame, *keep: str) -> DataFrame:
    """Every phrase occurrence of every record with a target URI (repeated
    rows included), with columns ``keep``, ``source`` and ``text``."""
    scanned = scan_records(records.where(F.col("target_uri").isNotNull()), *keep)
    return web_phrases(scanned, *keep)


def count_all_phrases(records: DataFrame) -> DataFrame:
    """Occurrences of every cleaned web phrase, no minimum."""
    return count_phrases(web_phrase_occurrences(records))


def web_phrase_counts(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Cleaned title and link phrases seen at least ``min_count`` times."""
    return as_count_table(frequent_phrases(count_all_phrases(records), min_count))


def page_table_phrase_counts(pages: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The web job over a table of decoded pages (url, html)."""
    usable = pages.where(F.col("url").isNotNull() & F.col("html").isNotNull())
    occurrences = web_phrases(scan_html(usable, "html"))
    return as_count_table(frequent_phrases(count_phrases(occurrences), min_count))


def trusted_phrase_occurrences(records: DataFrame, id_lines: DataFrame,
                               broadcast_rows: int = ALLOW_LIST_BROADCAST_ROWS,
                               *keep: str) -> DataFrame:
    """Followed-link phrases of allow-listed pages with their weight ``copies``
    (how many allow-list lines name the page)."""
    ids = id_multiplicity(id_lines)
    identified = records.where(F.col("trec_id").isNotNull())
    small_ids = bounded_for_broadcast(ids, broadcast_rows)
    if small_ids is not None:
        # Join first: only listed pages are scanned, and no payload moves.
        rows = identified.select("trec_id", "payload", *keep)
        listed = rows.join(small_ids, "trec_id")
        return trusted_phrases(scan_records(listed, "copies", *keep),
                               "copies", *keep)
    # A crawl-sized list: scan every identified page where it lies, count its
    # phrases per page, and join those counts (not the payloads) with the list.
    phrases = trusted_phrases(scan_records(identified, "trec_id", *keep), "trec_id", *keep)
    per_page = count_phrases(phrases, "trec_id", *keep)
    return (per_page.join(ids, "trec_id")
            .select(*keep, "text", (F.col("cnt") * F.col("copies")).alias("copies")))


def trusted_phrase_counts(records: DataFrame, id_lines: DataFrame,
                          min_count: int = MIN_COUNT,
                          broadcast_rows: int = ALLOW_LIST_BROADCAST_ROWS) -> DataFrame:
    """Followed-link phrases on allow-listed pages seen at least ``min_count``
    times; a page listed n times counts n times."""
    occurrences = trusted_phrase_occurrences(records, id_lines, broadcast_rows)
    counts = count_phrases(occurrences, weight="copies")
    return as_count_table(frequent_phrases(counts, min_count))


__all__ = ["POSITION", "web_phrase_occurrences", "count_all_phrases", "web_phrase_counts",
           "page_table_phrase_counts", "trusted_phrase_occurrences", "trusted_phrase_counts"]

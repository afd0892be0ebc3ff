"""Jobs over the web archive: phrase tables and the operators behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.jobs.common import prepare
from phrasemill.operators import pages as page_ops
from phrasemill.operators import sketches
from phrasemill.operators.links import (allow_list_coverage as coverage,
                                        allow_list_share_by_host as share_by_host,
                                        anchor_text_by_target as by_target,
                                        link_target_captures as target_captures,
                                        linked_captures_as_of as captures_as_of,
                                        nofollow_share_by_host as nofollow_share,
                                        uncrawled_link_targets as uncrawled_targets)
from phrasemill.plans import phrase_stats, web
from phrasemill.session import checkpoint_root
from phrasemill.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.archive_records(prepare(spark), folder)


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    return tables.nonspam_ids(spark, folder)


def web_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned title and link phrases of all archive records, seen >= 3 times."""
    return web.web_phrase_counts(_records(spark, folder))


def trusted_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Followed-link phrases of allow-listed pages, seen >= 3 times."""
    return web.trusted_phrase_counts(_records(spark, folder), _ids(spark, folder))


def page_table_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The web phrase job over the decoded ``pages`` table."""
    return web.page_table_phrase_counts(tables.pages(prepare(spark), folder))


def count_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned web phrase with its count, no minimum."""
    return phrase_stats.count_phrases_table(_records(spark, folder))


def phrase_rank(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.phrase_rank(_records(spark, folder))


def phrase_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.phrase_counts_by_source(_records(spark, folder))


def phrase_page_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.phrase_page_frequency(_records(spark, folder))


def phrase_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of phrases that occur together on at least three pages."""
    checkpoint_root(spark)
    return phrase_stats.phrase_cooccurrence(_records(spark, folder))


def phrase_counts_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.phrase_counts_by_host(_records(spark, folder))


def top_phrases_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.top_phrases_per_host(_records(spark, folder))


def phrase_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.phrase_monthly_trend(_records(spark, folder))


def record_keys(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.record_keys(_records(spark, folder))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.decode_payloads(_records(spark, folder))


def identified_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.identified_pages(_records(spark, folder))


def page_titles(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.page_titles(_records(spark, folder))


def page_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.page_anchors(_records(spark, folder))


def text_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.text_anchors(page_ops.page_anchors(_records(spark, folder)))


def followed_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.followed_anchors(page_ops.page_anchors(_records(spark, folder)))


def allowed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.allowed_pages(_records(spark, folder), _ids(spark, folder))


def unescape_text(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.unescape_text(_records(spark, folder))


def split_on_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.split_on_punctuation_table(_records(spark, folder))


def split_on_colon(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.split_on_colon_table(_records(spark, folder))


def normalize_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrase_stats.normalize_phrases_table(_records(spark, folder))


def anchor_text_by_target(spark: SparkSession, folder: str) -> DataFrame:
    return by_target(_records(spark, folder))


def nofollow_share_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return nofollow_share(_records(spark, folder))


def allow_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage(_records(spark, folder), _ids(spark, folder))


def allow_list_share_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return share_by_host(_records(spark, folder), _ids(spark, folder))


def approx_distinct_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_phrases(web.web_phrase_occurrences(_records(spark, folder)))


def approx_heavy_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(web.count_all_phrases(_records(spark, folder)))


def incremental_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Web phrase counts kept in a keyed table merged month by month."""
    from phrasemill.plans.incremental import incremental_phrase_counts as run
    return run(_records(spark, folder))


def phrase_count_export(spark: SparkSession, folder: str) -> DataFrame:
    """Web phrase counts written as ordered count-TAB-text part files below
    the checkpoint folder, then read back with their line numbers."""
    from phrasemill.session import scratch_folder
    from phrasemill.sources.counts import read_counts, write_counts
    out = scratch_folder(prepare(spark), "phrase-count-export")
    write_counts(web.web_phrase_counts(_records(spark, folder)), out)
    return read_counts(spark, out).orderBy("line_no")


def host_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Followed links and linking pages per (source host, target host)."""
    from phrasemill.operators.links import host_link_counts as counts
    return counts(_records(spark, folder))


def phrase_counts_by_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase counts by URL path depth of the page, seen >= 3 times there."""
    return phrase_stats.phrase_counts_by_depth(_records(spark, folder))


def anchor_phrase_host_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Link phrases seen >= 3 times, with how many hosts use them and the
    host using each most."""
    return phrase_stats.anchor_phrase_host_spread(_records(spark, folder))


def link_target_captures(spark: SparkSession, folder: str) -> DataFrame:
    """What had been captured of each link's target when the link was seen."""
    return target_captures(_records(spark, folder))


def uncrawled_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that followed links lead to but that were never captured."""
    return uncrawled_targets(_records(spark, folder))


def linked_captures_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Followed links with the capture of their target that was the newest at the time."""
    return captures_as_of(_records(spark, folder))


def recapture_phrase_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that each recaptured page gained or lost."""
    return phrase_stats.recapture_phrase_changes(_records(spark, folder))


def spam_phrase_markers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each phrase marks pages missing from the allow-list."""
    return phrase_stats.spam_phrase_markers(_records(spark, folder), _ids(spark, folder))

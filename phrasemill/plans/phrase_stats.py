"""Analyses of the web phrase occurrences: by source, host, month and page.

All of them start from ``web_phrase_occurrences`` (every archive row counts,
repeats included) carrying only the columns they need, so Catalyst prunes
the scan and the page scan runs once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.entities import unescape_html
from phrasemill.functions.text import normalize_phrase, split_on_colon, split_on_punctuation
from phrasemill.functions.urls import host_of
from phrasemill.operators.archive import responses
from phrasemill.operators.cooccurrence import frequent_pairs
from phrasemill.operators.pages import POSITION, scan_records
from phrasemill.operators.phrases import (MIN_COUNT, count_phrases, frequent_phrases, page_texts,
                                          sort_by_count)
from phrasemill.operators.ranking import top_k_per_group, with_global_position
from phrasemill.operators.timeline import with_previous
from phrasemill.plans.web import count_all_phrases, web_phrase_counts, web_phrase_occurrences


def phrase_rank(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent web phrases with their 1-based position in count order."""
    ranked = with_global_position(web_phrase_counts(records, min_count), "rank")
    return ranked.select("rank", "cnt", "text").orderBy("rank")


def phrase_counts_by_source(records: DataFrame) -> DataFrame:
    """Phrase occurrences split by origin: 'title' or 'link'."""
    return count_phrases(web_phrase_occurrences(records), "source") \
        .select("source", "text", "cnt")


def phrase_page_frequency(records: DataFrame) -> DataFrame:
    """Occurrences of each phrase and the number of distinct pages with it."""
    per_page = count_phrases(web_phrase_occurrences(records, *POSITION), *POSITION)
    return per_page.groupBy("text").agg(F.sum("cnt").cast("long").alias("occurrences"),
                                        F.count(F.lit(1)).alias("pages"))


def phrase_cooccurrence(records: DataFrame, min_pages: int = MIN_COUNT) -> DataFrame:
    """Pairs of non-empty phrases that occur together on at least ``min_pages`` pages."""
    on_pages = web_phrase_occurrences(records, *POSITION).where("text != ''") \
        .select(F.struct(*POSITION).alias("page"), "text").distinct().checkpoint()
    return frequent_pairs(on_pages, min_pages).toDF("phrase_a", "phrase_b", "pages")


def _with_host(records: DataFrame) -> DataFrame:
    """Records with their host, computed once per record before the scan."""
    return records.withColumn("host", host_of("target_uri"))


def phrase_counts_by_host(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Per-host phrase counts, kept when seen ``min_count`` times on a host."""
    occ = web_phrase_occurrences(_with_host(records), "host")
    per_host = count_phrases(occ.where(F.col("host").isNotNull()), "host")
    return frequent_phrases(per_host, min_count).select("host", "text", "cnt")


def top_phrases_per_host(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty phrases of each host."""
    occ = web_phrase_occurrences(_with_host(records), "host")
    per_host = count_phrases(occ.where(F.col("host").isNotNull() & (F.col("text") != "")),
                             "host")
    return top_k_per_group(per_host, ["host"], [F.col("cnt").desc(), F.col("text")], k) \
        .select("host", "rank", "text", "cnt")


def phrase_monthly_trend(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrase counts per UTC month of capture, kept at ``min_count`` a month."""
    occ = web_phrase_occurrences(records, "warc_date")
    monthly = count_phrases(occ.select(F.trunc("warc_date", "month").alias("month"), "text"),
                            "month")
    return frequent_phrases(monthly, min_count).select("month", "text", "cnt")


def url_path_depth(uri):
    """Number of non-empty path segments of a URI (0 for a site root)."""
    path = F.regexp_extract(uri, r"://[^/?#]*([^?#]*)", 1)
    return F.size(F.filter(F.split(path, "/"), lambda seg: seg != ""))


def phrase_counts_by_depth(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrase counts by the path depth of the page's URL, kept when seen
    ``min_count`` times at that depth: navigation anchors on site roots
    (depth 0) set apart from anchors on deep pages."""
    with_depth = records.withColumn("depth", url_path_depth(F.col("target_uri")))
    by_depth = count_phrases(web_phrase_occurrences(with_depth, "depth"), "depth")
    return frequent_phrases(by_depth, min_count).select("depth", "text", "cnt")



def anchor_phrase_host_spread(records: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How widely each non-empty link phrase is used across linking hosts.

    Anchor text written by many independent sites describes its targets
    better than the same words repeated by one site's navigation, so for
    each phrase seen ``min_count`` times in link texts this reports its
    occurrences, the number of distinct hosts whose pages carry it, and the
    host using it most (ties to the smaller host name) with that host's
    occurrences.  Both steps aggregate partially before their shuffle, so a
    phrase used everywhere costs no more than a rare one.
    """
    occ = web_phrase_occurrences(_with_host(records), "host")
    links = occ.where((F.col("source") == "link") & F.col("host").isNotNull()
                      & (F.col("text") != ""))
    per_host = count_phrases(links, "host")
    # The smallest (-count, host) is the largest count, then the smaller name.
    top = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("host").alias("host")))
    spread = per_host.groupBy("text").agg(F.sum("cnt").cast("long").alias("occurrences"),
                                          F.count(F.lit(1)).alias("hosts"),
                                          top.alias("_top"))
    return (spread.where(F.col("occurrences") >= min_count)
            .select("text", "occurrences", "hosts", F.col("_top.host").alias("top_host"),
                    (-F.col("_top.neg")).alias("top_host_occurrences")))

# -- the intermediate steps of the phrase jobs, as tables -------------------

def _title_and_link_texts(records: DataFrame) -> DataFrame:
    """Non-empty titles and link texts (one page scan per record)."""
    return page_texts(scan_records(records)).select("text")


def unescape_text(records: DataFrame) -> DataFrame:
    """Each distinct title or link text with its once-more decoded form."""
    return _title_and_link_texts(records).distinct() \
        .select("text", unescape_html(F.col("text")).alias("unescaped"))


def _numbered_pieces(texts: DataFrame, splitter) -> DataFrame:
    return texts.select("text", F.posexplode(splitter(F.col("text"))).alias("piece_no", "piece")) \
        .select("text", F.col("piece_no").cast("int").alias("piece_no"), "piece")


def split_on_punctuation_table(records: DataFrame) -> DataFrame:
    """Pieces of every distinct decoded title or link text."""
    texts = unescape_text(records).select(F.col("unescaped").alias("text")).distinct()
    return _numbered_pieces(texts, split_on_punctuation)


def followed_link_texts(records: DataFrame) -> DataFrame:
    """Distinct decoded texts of followed links."""
    texts = page_texts(scan_records(records), titles=False, followed_only=True)
    return texts.select(unescape_html(F.col("text")).alias("text")).distinct()


def split_on_colon_table(records: DataFrame) -> DataFrame:
    """Pieces of every distinct decoded followed-link text."""
    return _numbered_pieces(followed_link_texts(records), split_on_colon)


def normalize_phrases_table(records: DataFrame) -> DataFrame:
    """Each distinct piece of both splits with its cleaned phrase."""
    pieces = split_on_punctuation_table(records).select("piece") \
        .unionByName(split_on_colon_table(records).select("piece")).distinct()
    return pieces.select("piece", normalize_phrase("piece").alias("phrase"))


def count_phrases_table(records: DataFrame) -> DataFrame:
    """Every cleaned web phrase with its count, no minimum."""
    return sort_by_count(count_all_phrases(records).select("cnt", "text"))


def recapture_phrase_changes(records: DataFrame) -> DataFrame:
    """Phrases that a page gained or lost between one capture and the next.

    Both captures of a pair send their phrases to the later one, with opposite signs,
    so phrases that both have cancel out and no two pages are compared as a whole.
    """
    pages = responses(records).where("target_uri IS NOT NULL")
    captures = pages.select(*POSITION, "target_uri", "warc_date", F.to_date("warc_date").alias("day")) \
        .dropDuplicates(POSITION)
    pairs = with_previous(captures, ["target_uri"], "day", ["warc_date", *POSITION], POSITION) \
        .where("prev_warc_file IS NOT NULL")
    sides = pairs.select("target_uri", F.struct(*POSITION).alias("later"), F.explode(F.array(
        F.struct(*POSITION, F.lit(1).alias("sign")),
        F.struct(F.col("prev_warc_file").alias("warc_file"), F.col("prev_record_no").alias("record_no"),
                 F.lit(-1).alias("sign")))).alias("side")).select("target_uri", "later", "side.*")
    phrases = web_phrase_occurrences(pages, *POSITION).where("text != ''").select(*POSITION, "text").distinct()
    changes = phrases.join(sides, POSITION).groupBy("later", "target_uri", "text").agg(F.sum("sign").alias("sign"))
    return changes.where("sign != 0").select(
        "later.*", "target_uri", "text", F.when(F.col("sign") > 0, "added").otherwise("removed").alias("change"))


def spam_phrase_markers(records: DataFrame, id_lines: DataFrame, min_pages: int = MIN_COUNT) -> DataFrame:
    """How strongly each phrase marks pages that the allow-list leaves out.

    ``log_odds`` compares the odds of having the phrase among unlisted and among listed
    pages, half a page being added to each count; above 0 it marks unlisted ones.
    """
    identified = records.where("trec_id IS NOT NULL")
    listed = id_lines.select("trec_id", F.lit(1).alias("listed")).distinct()
    pages = identified.select("trec_id").distinct().join(listed, "trec_id", "left").na.fill(0, ["listed"])
    all_pages, all_listed = pages.agg(F.count("*"), F.coalesce(F.sum("listed"), F.lit(0))).first()
    phrases = web_phrase_occurrences(identified, "trec_id").where("text != ''").select("trec_id", "text").distinct()
    counts = phrases.join(listed, "trec_id", "left").groupBy("text").agg(
        F.count("listed").alias("listed_pages"), (F.count("*") - F.count("listed")).alias("unlisted_pages"))

    def log_odds(having: str, total: int):
        return F.log((F.col(having) + 0.5) / (F.lit(total) - F.col(having) + 0.5))

    return counts.where(F.col("listed_pages") + F.col("unlisted_pages") >= min_pages).withColumn(
        "log_odds", log_odds("unlisted_pages", all_pages - all_listed) - log_odds("listed_pages", all_listed))

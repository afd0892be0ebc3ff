"""As-of joins, open sessions, crawl volume levels and streamed sessions against plain Python."""

import os
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from phrasemill.functions.urls import normalize_url, resolve_url
from phrasemill.jobs import archive, querylog, web
from phrasemill.operators.intervals import daily_peaks
from phrasemill.sources import tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_uncrawled_targets_match_plain_python(spark, folder):
    uris = {(r.warc_file, r.record_no): r.target_uri for r in tables.archive_records(spark, folder)
            .where("warc_type = 'response' AND target_uri IS NOT NULL").select("warc_file", "record_no", "target_uri").collect()}
    captured = {(u.partition("#")[0],) for u in uris.values()}
    captured = {r.u for r in spark.createDataFrame(list(captured), "u string").select(normalize_url("u").alias("u")).collect()}
    linking = defaultdict(set)
    for r in web.page_anchors(spark, folder).collect():
        uri = uris.get((r.warc_file, r.record_no))
        if uri and (r.rel or "").lower() != "nofollow" and (target := resolve_url(uri, r.href)):
            linking[target].add(uri)
    want = {target: (len(pages), len({re.search("://([^/?#:]*)", u)[1].lower() for u in pages}))
            for target, pages in linking.items() if target not in captured}
    got = {r.target: (r.pages, r.hosts) for r in web.uncrawled_link_targets(spark, folder).collect()}
    assert got == want and got


def peaks(intervals) -> dict:
    change = defaultdict(int)
    for start, end in intervals:
        change[start] += 1
        change[end + timedelta(seconds=1)] -= 1
        for n in range((end.date() - start.date()).days):
            change[datetime.combine(start.date() + timedelta(days=n + 1), datetime.min.time(), start.tzinfo)] += 0
    best, now = {}, 0
    for at in sorted(change):
        now += change[at]
        if now > best.get(at.date(), (0,))[0]:
            best[at.date()] = (now, at)
    return best


def test_session_peaks_match_a_sweep(spark, folder):
    sessions = [(r.start_time, r.end_time) for r in querylog.query_sessions(spark, folder).collect()]
    got = {r.day: (r.peak, r.peak_time) for r in querylog.daily_session_peaks(spark, folder).collect()}
    assert got == peaks(sessions) and got


def test_intervals_over_midnight_and_without_ends(spark):
    at = datetime(2012, 3, 1, 23, 59, 59)
    rows = [(at, at), (at, at + timedelta(days=2)), (at + timedelta(seconds=1), at + timedelta(seconds=1)),
            (at, None), (None, at), (at, at - timedelta(1))]
    got = daily_peaks(spark.createDataFrame(rows, "a timestamp, b timestamp"), "a", "b").collect()
    assert {r.day: (r.peak, r.peak_time) for r in got} == peaks(r for r in rows[:3])
    assert {r.day: r.peak for r in got} == {date(2012, 3, 1): 2, date(2012, 3, 2): 2, date(2012, 3, 3): 1}
    assert daily_peaks(spark.createDataFrame([], "a timestamp, b timestamp"), "a", "b").count() == 0


def test_crawl_volume_at_every_level(spark, folder):
    rows = tables.archive_records(spark, folder).dropDuplicates(["warc_file", "record_no"]).select(
        F.trunc("warc_date", "month").alias("m"), F.lower(F.regexp_extract("target_uri", "://([^/?#:]*)", 1)).alias("h"),
        "warc_type", "target_uri", F.length("payload").alias("n")).collect()
    want = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        parts = (r.m, r.h, r.warc_type)
        for level in range(8):
            total = want[tuple((bool(level >> n & 1), parts[n] if level >> n & 1 else None) for n in range(3))]
            total[0] += 1
            total[1] += r.n or 0
            total[2].add(r.target_uri)
    got = {((r.by_month, r.month), (r.by_host, r.host), (r.by_type, r.warc_type)): r
           for r in archive.crawl_volume_levels(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (records, size, urls) in want.items():
        distinct = len(urls - {None})
        assert (got[key].records, got[key]["bytes"] or 0) == (records, size)
        assert abs(got[key].distinct_urls - distinct) <= 0.02 * distinct

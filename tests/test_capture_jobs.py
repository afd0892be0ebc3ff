"""Capture index, recaptures, linked captures, spam phrases and session peaks against plain Python."""

import hashlib
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from phrasemill.jobs import archive, querylog, web
from phrasemill.operators.archive import capture_index
from phrasemill.plans.incremental import crawl_summary_by_month, read_batches, CRAWL_SUMMARY_SCHEMA
from phrasemill.plans.phrase_stats import recapture_phrase_changes
from phrasemill.plans.web import web_phrase_occurrences
from phrasemill.sources import tables
from phrasemill.sources.captures import read_capture_index, write_capture_index


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def captures(spark, folder) -> dict:
    rows = tables.archive_records(spark, folder).where("warc_type = 'response' AND target_uri IS NOT NULL")
    return {(r.warc_file, r.record_no): r for r in rows.collect()}


def index_row(uri: str, payload: bytes) -> tuple:
    """(url_key, status, media_type, body_sha256) of one response."""
    host, rest = re.search(r"://([^/?#]*)([^#]*)", uri).groups()
    host = re.sub(r":\d*$", "", host.rpartition("@")[2]).lower()
    end = len(payload) if payload.startswith(b"HTTP/") else 0
    if end and (found := re.search(rb"\r\n\r\n|\n\n", payload)):
        end = found.end()
    lines = payload[:end].decode("latin-1").split("\n")
    word = (lines[0].rstrip("\r").split(" ") + [""])[1]
    types = [line.partition(":")[2] for line in lines if line.lower().startswith("content-type:")]
    media_type = types[0].partition(";")[0].strip().lower() if types else ""
    return (",".join(reversed(host.split("."))) + ")" + ("" if rest.startswith("/") else "/") + rest,
            int(word) if re.fullmatch("[0-9]{3}", word) else None, media_type or None,
            hashlib.sha256(payload[end:]).hexdigest())


def test_capture_index_leads_to_every_record(spark, folder):
    want = {key: index_row(r.target_uri, bytes(r.payload)) for key, r in captures(spark, folder).items() if "://" in r.target_uri}
    rows = archive.capture_index(spark, folder).collect()
    got = {(r.warc_file, r.record_no): (r.url_key, r.status, r.media_type, r.body_sha256) for r in rows}
    assert got == want and len(rows) == len(got)


def test_capture_index_is_written_in_order(spark, scratch):
    """Made-up captures, with odd addresses and headers."""
    at = datetime(2012, 3, 1, 5, 6, 7, 890000, timezone.utc)
    header = b"HTTP/1.1 %s OK\r\nX: 1\r\ncontent-TYPE:  Text/HTML ; charset=x\r\nContent-Type: b/c\r\n\r\nbody"
    rows = [("http://www.A.test:80/B?c#d", header % b"200"), ("https://u:p@www.a.test/B?c", header % b"2000"),
            ("http://a.test", b"no header"), ("http://a.test?q", b"HTTP/1.0 404"), ("http://a.test/x\ty\nz", b""),
            ("http://b.a.test/", b"HTTP/1.1 301\n\n"), ("mailto:x", b""), (None, b"")]
    records = spark.createDataFrame(
        [("f", n, "response", at + timedelta(seconds=-n), u, bytearray(p)) for n, (u, p) in enumerate(rows)],
        "warc_file string, record_no long, warc_type string, warc_date timestamp, target_uri string, payload binary")
    write_capture_index(capture_index(records.unionByName(records)), f"{scratch}/index")
    lines = [r.value for r in sorted(spark.read.text(f"{scratch}/index").select("value", "_metadata.file_path").collect(),
                                     key=lambda r: r.file_path)]
    got = read_capture_index(spark, f"{scratch}/index").collect()
    assert len(lines) == len(got) == 6
    assert [re.match('{"url_key":"([^"]*)"', line)[1].replace("\\t", "\t").replace("\\n", "\n") for line in lines] \
        == sorted(r.url_key for r in got)
    assert {r.record_no: (r.url_key, r.status, r.media_type) for r in got} == {
        0: ("test,a,www)/B?c", 200, "text/html"), 1: ("test,a,www)/B?c", None, "text/html"),
        2: ("test,a)/", None, None), 3: ("test,a)/?q", 404, None), 4: ("test,a)/x\ty\nz", None, None),
        5: ("test,a,b)/", 301, None)}
    assert {r.record_no: r.captured for r in got}[1] == "20120301050606"


def phrases_by(spark, folder, *key) -> dict:
    found = defaultdict(set)
    for r in web_phrase_occurrences(tables.archive_records(spark, folder), *key).where("text != ''").collect():
        found[tuple(r[c] for c in key)].add(r.text)
    return found


def test_recaptured_pages_gain_and_lose_phrases(spark, folder):
    phrases, pages = phrases_by(spark, folder, "warc_file", "record_no"), defaultdict(list)
    for key, r in captures(spark, folder).items():
        pages[r.target_uri].append((r.warc_date, *key))
    want = set()
    for uri, found in pages.items():
        found.sort()
        for (_, *before), (_, *after) in zip(found, found[1:]):
            old, new = phrases[tuple(before)], phrases[tuple(after)]
            want |= {(*after, uri, text, "added") for text in new - old} | {(*after, uri, text, "removed") for text in old - new}
    rows = [tuple(r) for r in web.recapture_phrase_changes(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want) and want


def test_no_records_have_no_changes(spark, folder):
    assert recapture_phrase_changes(tables.archive_records(spark, folder).limit(0)).count() == 0


def test_phrases_that_mark_unlisted_pages(spark, folder):
    ids = {r.trec_id for r in tables.nonspam_ids(spark, folder).collect()} - {None}
    pages = {r.trec_id for r in tables.archive_records(spark, folder).select("trec_id").collect()} - {None}
    having = defaultdict(set)
    for (page,), texts in phrases_by(spark, folder, "trec_id").items():
        for text in texts if page else ():
            having[text].add(page)

    def odds(some, all_of):
        return math.log((len(some) + 0.5) / (len(all_of) - len(some) + 0.5))

    want = {text: (len(found & ids), len(found - ids), pytest.approx(odds(found - ids, pages - ids) - odds(found & ids, pages & ids)))
            for text, found in having.items() if len(found) >= 3}
    got = {r.text: (r.listed_pages, r.unlisted_pages, r.log_odds) for r in web.spam_phrase_markers(spark, folder).collect()}
    assert got == want and want


def test_linked_captures_are_the_known_link_targets(spark, folder):
    pages = captures(spark, folder)
    got = web.linked_captures_as_of(spark, folder).collect()
    links = {(r.warc_file, r.record_no, r.link_no): (r.target, r.linked_at) for r in web.link_target_captures(spark, folder).collect()}
    newest = defaultdict(list)
    for key, r in pages.items():
        scheme, host, rest = re.fullmatch(r"(?s)([^:]*://)([^/?#]*)([^#]*).*", r.target_uri).groups() if "://" in r.target_uri else ("", "", "")
        newest[scheme.lower() + host.lower() + rest].append((r.warc_date, *key))
    want = {}
    for link, (target, at) in links.items():
        if known := [c for c in newest[target] if c[0] <= at]:
            want[link] = (target, *max(known))
    assert {(r.warc_file, r.record_no, r.link_no): (r.target, r.target_date, r.target_file, r.target_no) for r in got} == want
    assert len(got) == len(want) > 0


def test_sessions_of_each_day(spark, folder):
    days = defaultdict(int)
    for r in querylog.query_sessions(spark, folder).collect():
        for n in range((r.end_time.date() - r.start_time.date()).days + 1):
            days[r.start_time.date() + timedelta(days=n)] += 1
    got = querylog.peak_concurrent_sessions(spark, folder).collect()
    assert {r.day: r.sessions for r in got} == days
    peaks = {r.day: (r.peak, r.peak_time) for r in querylog.daily_session_peaks(spark, folder).collect()}
    assert {r.day: (r.peak_sessions, r.peak_time) for r in got} == peaks


def test_crawl_volume_grows_by_one_month_at_a_time(spark, folder, scratch):
    records = tables.archive_records(spark, folder)
    cube = {(r.level, r.month, r.host, r.warc_type): r for r in archive.crawl_volume_cube(spark, folder).collect()}
    once = archive.crawl_volume_levels(spark, folder).collect()
    names = [(",".join(n for n, used in (("month", r.by_month), ("host", r.by_host), ("warc_type", r.by_type)) if used) or "all",
              r.month, r.host, r.warc_type) for r in once]
    assert set(names) == set(cube) and len(names) == len(cube)
    for name, r in zip(names, once):
        assert (cube[name].records, cube[name]["bytes"]) == (r.records, r["bytes"] or 0)
        assert abs(cube[name].distinct_uris - r.distinct_urls) <= 0.02 * r.distinct_urls
    early = records.where("warc_date < '2012-04-01'")
    crawl_summary_by_month(early, f"{scratch}/summary")
    crawl_summary_by_month(records.where("warc_date >= '2012-04-01'"), f"{scratch}/summary")
    stored = read_batches(spark, f"{scratch}/summary", CRAWL_SUMMARY_SCHEMA)
    assert stored.agg({"records": "sum"}).first()[0] == cube["all", None, None, None].records

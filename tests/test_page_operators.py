"""Row-level page operators compared with a brute-force walk over the records.

The walk decodes and scans each distinct record position with the same
per-page functions, so these tests check what Spark adds around them: one
row per position despite repeated records, link numbering in document order,
and the text and nofollow filters.
"""

import pyarrow.parquet as pq
import pytest

from phrasemill.functions.html import decode_body, scan_page
from phrasemill.jobs import web


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def pages(folder):
    """(warc_file, record_no) -> (record, html, valid_utf8, scanned page)."""
    out = {}
    for r in pq.read_table(f"{folder}/archive_records.parquet").to_pylist():
        key = (r["warc_file"], r["record_no"])
        if key in out:
            continue
        html, valid = decode_body(r["payload"])
        out[key] = (r, html, valid, scan_page(html))
    return out


@pytest.fixture(scope="module")
def links(pages):
    return [(f, n, i, a["text"], a["href"], a["rel"])
            for (f, n), (_, _, _, page) in pages.items()
            for i, a in enumerate(page["anchors"])]


def test_decode_payloads(spark, folder, pages):
    got = sorted(tuple(r) for r in web.decode_payloads(spark, folder).select(
        "warc_file", "record_no", "target_uri", "trec_id", "html", "valid_utf8").collect())
    want = sorted((f, n, r["target_uri"], r["trec_id"], html, valid)
                  for (f, n), (r, html, valid, _) in pages.items())
    assert got == want
    assert all(row[4] is not None for row in got)


def test_page_titles(spark, folder, pages):
    got = sorted(tuple(r) for r in web.page_titles(spark, folder)
                 .select("warc_file", "record_no", "title").collect())
    want = sorted((f, n, page["title"]) for (f, n), (_, _, _, page) in pages.items()
                  if page["title"])
    assert got == want


def test_page_anchors(spark, folder, links):
    got = sorted(tuple(r) for r in web.page_anchors(spark, folder).select(
        "warc_file", "record_no", "link_no", "text", "href", "rel").collect())
    assert got == sorted(links)


def test_text_and_followed_anchors(spark, folder, links):
    with_text = [link for link in links if link[3] != ""]
    got = sorted(tuple(r) for r in web.text_anchors(spark, folder).select(
        "warc_file", "record_no", "link_no", "text", "href", "rel").collect())
    assert got == sorted(with_text)
    followed = [link for link in with_text
                if link[5] is None or link[5].lower() != "nofollow"]
    got = sorted(tuple(r) for r in web.followed_anchors(spark, folder).select(
        "warc_file", "record_no", "link_no", "text", "href", "rel").collect())
    assert got == sorted(followed)

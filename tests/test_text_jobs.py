"""Text-step tables, the count export and heavy hitters on the real records.

Each table job is recomputed from the scanned pages with the plain-Python
rules of ``test_phrase_jobs``; the export is checked for its global line
order, and the heavy hitters for the error bounds they promise.
"""

import pyarrow.parquet as pq
import pytest

from phrasemill.functions.entities import unescape_html4
from phrasemill.functions.html import decode_body, scan_page
from phrasemill.jobs import web
from test_phrase_jobs import COLON, PUNCT, clean, java_split


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def scanned(folder):
    seen, pages = set(), []
    for r in pq.read_table(f"{folder}/archive_records.parquet").to_pylist():
        key = (r["warc_file"], r["record_no"])
        if key not in seen:
            seen.add(key)
            pages.append(scan_page(decode_body(r["payload"])[0]))
    return pages


@pytest.fixture(scope="module")
def texts(scanned):
    """(all title and link texts, followed link texts), both distinct."""
    titles = {p["title"] for p in scanned if p["title"]}
    links = [a for p in scanned for a in p["anchors"] if a["text"] != ""]
    followed = {a["text"] for a in links
                if a["rel"] is None or a["rel"].lower() != "nofollow"}
    return titles | {a["text"] for a in links}, followed


def splits(values, pattern):
    return {(v, i, piece) for v in values for i, piece in enumerate(java_split(v, pattern))}


def rows(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_unescape_text(spark, folder, texts):
    want = {(t, unescape_html4(t)) for t in texts[0]}
    assert rows(web.unescape_text(spark, folder), "text", "unescaped") == want


def test_splits_and_normalization(spark, folder, texts):
    by_punct = splits({unescape_html4(t) for t in texts[0]}, PUNCT)
    by_colon = splits({unescape_html4(t) for t in texts[1]}, COLON)
    assert rows(web.split_on_punctuation(spark, folder), "text", "piece_no", "piece") == by_punct
    assert rows(web.split_on_colon(spark, folder), "text", "piece_no", "piece") == by_colon
    pieces = {p for _, _, p in by_punct | by_colon}
    assert rows(web.normalize_phrases(spark, folder), "piece", "phrase") == \
        {(p, clean(p)) for p in pieces}


def test_phrase_count_export_keeps_global_order(spark, folder):
    want = sorted(((r.cnt, r.text) for r in web.web_phrase_counts(spark, folder).collect()),
                  key=lambda ct: (-ct[0], ct[1]))
    got = sorted(tuple(r) for r in web.phrase_count_export(spark, folder)
                 .select("line_no", "cnt", "text").collect())
    assert [line_no for line_no, _, _ in got] == list(range(1, len(want) + 1))
    assert [(cnt, text) for _, cnt, text in got] == want


def test_heavy_phrases_within_bounds(spark, folder):
    exact = {r.text: r.cnt for r in web.count_phrases(spark, folder).collect()}
    n = sum(exact.values())
    got = {r.text: r.est_cnt for r in web.approx_heavy_phrases(spark, folder).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.001 * n)
    assert all(exact.get(t, 0) >= 0.0005 * n for t in got)
    assert all(abs(est - exact.get(t, 0)) <= 0.0005 * n for t, est in got.items())

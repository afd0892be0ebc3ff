"""Phrase jobs compared with a brute-force Python version over the same rows.

The brute force walks the records one by one with plain Python: decode,
scan, decode references again, split like Java's ``String.split`` and clean
with Python regexes.  Spark must give exactly the same counts.
"""

import collections
import re

import pyarrow.parquet as pq
import pytest

from phrasemill.functions.entities import unescape_html4
from phrasemill.functions.html import decode_body, scan_page
from phrasemill.jobs import web
from phrasemill.sources import tables

PUNCT = re.compile(r"[:;|?.\-] ")
COLON = re.compile(r": ")
CLEAN = [
    (re.compile(r"\([^\)]+\)|\[[^\]]+\]|\{[^\}]+\}"), " "),
    ("lower", None),
    (re.compile(r"[\(\)\[\]\{\}]"), " "),
    (re.compile(r"[0-9a-z]+\.\.\."), " "),
    (re.compile(r"\.\.\.[0-9a-z]*"), " "),
    (re.compile(r"https?://[^ ]*"), " "),
    (re.compile(r"@[a-z0-9\-\.]+"), " "),
    (re.compile(r" [^a-z0-9]+ "), " "),
    (re.compile(r"[\r\n\t ]+"), " "),
    (re.compile(r"^[^0-9a-z]+|[^0-9a-z]+$"), ""),
]


def java_split(text, pattern):
    if text == "":
        return [""]
    parts = pattern.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def clean(piece):
    for pattern, repl in CLEAN:
        piece = piece.lower() if pattern == "lower" else pattern.sub(repl, piece)
    return piece


def host(uri):
    m = re.search(r"://([^/?#]*)", uri or "")
    if not m:
        return None
    h = re.sub(r":[^:\]]*$", "", re.sub(r"^.*@", "", m.group(1)))
    return h.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def depth(uri):
    m = re.search(r"://[^/?#]*([^?#]*)", uri)
    return len([seg for seg in m.group(1).split("/") if seg]) if m else 0


def web_occurrences(folder):
    """(position, host, month, source, phrase) of every occurrence."""
    t = pq.read_table(f"{folder}/archive_records.parquet").to_pylist()
    out = []
    for r in t:
        if r["target_uri"] is None:
            continue
        page = scan_page(decode_body(r["payload"])[0])
        texts = ([("title", page["title"])] if page["title"] else []) + \
            [("link", a["text"]) for a in page["anchors"] if a["text"] != ""]
        for source, text in texts:
            for piece in java_split(unescape_html4(text), PUNCT):
                out.append(((r["warc_file"], r["record_no"]), host(r["target_uri"]),
                            r["warc_date"].strftime("%Y-%m-01"), source, clean(piece),
                            depth(r["target_uri"])))
    return out


def trusted_counts(folder):
    t = pq.read_table(f"{folder}/archive_records.parquet").to_pylist()
    ids = collections.Counter(r["trec_id"] for r in
                              pq.read_table(f"{folder}/nonspam_ids.parquet").to_pylist())
    counts = collections.Counter()
    for r in t:
        if r["trec_id"] is None or ids[r["trec_id"]] == 0:
            continue
        page = scan_page(decode_body(r["payload"])[0])
        for a in page["anchors"]:
            if a["text"] == "" or (a["rel"] is not None and a["rel"].lower() == "nofollow"):
                continue
            for piece in java_split(unescape_html4(a["text"]), COLON):
                counts[clean(piece)] += ids[r["trec_id"]]
    return counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def occurrences(folder):
    return web_occurrences(folder)


def test_web_phrase_counts(spark, folder, occurrences):
    want = collections.Counter(o[4] for o in occurrences)
    got = web.web_phrase_counts(spark, folder).collect()
    assert {r.text: r.cnt for r in got} == {k: v for k, v in want.items() if v >= 3}
    assert [(r.cnt, r.text) for r in got] == sorted(((r.cnt, r.text) for r in got),
                                                   key=lambda x: (-x[0], x[1]))


def test_count_phrases_and_sources(spark, folder, occurrences):
    want = collections.Counter(o[4] for o in occurrences)
    assert {r.text: r.cnt for r in web.count_phrases(spark, folder).collect()} == dict(want)
    by_source = collections.Counter((o[3], o[4]) for o in occurrences)
    got = {(r.source, r.text): r.cnt for r in web.phrase_counts_by_source(spark, folder).collect()}
    assert got == dict(by_source)


def test_page_frequency(spark, folder, occurrences):
    pages = collections.defaultdict(set)
    for o in occurrences:
        pages[o[4]].add(o[0])
    occ = collections.Counter(o[4] for o in occurrences)
    got = {r.text: (r.occurrences, r.pages) for r in web.phrase_page_frequency(spark, folder).collect()}
    assert got == {k: (occ[k], len(pages[k])) for k in occ}


def test_host_and_month_counts(spark, folder, occurrences):
    by_host = collections.Counter((o[1], o[4]) for o in occurrences if o[1] is not None)
    got = {(r.host, r.text): r.cnt for r in web.phrase_counts_by_host(spark, folder).collect()}
    assert got == {k: v for k, v in by_host.items() if v >= 3}
    by_month = collections.Counter((o[2], o[4]) for o in occurrences)
    got = {(r.month.isoformat(), r.text): r.cnt
           for r in web.phrase_monthly_trend(spark, folder).collect()}
    assert got == {k: v for k, v in by_month.items() if v >= 3}
    top = collections.defaultdict(list)
    for (h, t), c in by_host.items():
        if t != "":
            top[h].append((-c, t))
    want = {(h, i + 1): (t, -c) for h, lst in top.items() for i, (c, t) in enumerate(sorted(lst)[:10])}
    got = {(r.host, r.rank): (r.text, r.cnt) for r in web.top_phrases_per_host(spark, folder).collect()}
    assert got == want


def test_trusted_phrase_counts(spark, folder):
    want = {k: v for k, v in trusted_counts(folder).items() if v >= 3}
    got = {r.text: r.cnt for r in web.trusted_phrase_counts(spark, folder).collect()}
    assert got == want


def test_trusted_counts_without_broadcast(spark, folder):
    from phrasemill.plans.web import trusted_phrase_counts
    records = tables.archive_records(spark, folder)
    ids = tables.nonspam_ids(spark, folder)
    small = {r.text: r.cnt for r in trusted_phrase_counts(records, ids).collect()}
    large = {r.text: r.cnt for r in trusted_phrase_counts(records, ids, broadcast_rows=0).collect()}
    assert small == large


def test_empty_allow_list_gives_no_rows(spark, folder):
    from phrasemill.plans.web import trusted_phrase_counts
    records = tables.archive_records(spark, folder)
    ids = tables.nonspam_ids(spark, folder).limit(0)
    assert trusted_phrase_counts(records, ids).count() == 0


@pytest.mark.parametrize("sf,rows,total,head", [
    ("sf0.001", 14, 71, [(12, "are"), (9, "de"), (8, "")]),
    ("sf0.01", 280, 1514, None),
])
def test_page_table_phrase_counts(spark, sf, rows, total, head):
    from conftest import data_dir
    got = web.page_table_phrase_counts(spark, data_dir(sf)).collect()
    assert (len(got), sum(r.cnt for r in got)) == (rows, total)
    if head:
        assert [(r.cnt, r.text) for r in got[:3]] == head


def test_phrase_rank(spark, folder):
    counts = web.web_phrase_counts(spark, folder).collect()
    ranked = web.phrase_rank(spark, folder).collect()
    assert [(r.rank, r.cnt, r.text) for r in ranked] == \
        [(i + 1, r.cnt, r.text) for i, r in enumerate(counts)]


def test_depth_counts(spark, folder, occurrences):
    by_depth = collections.Counter((o[5], o[4]) for o in occurrences)
    got = {(r.depth, r.text): r.cnt for r in web.phrase_counts_by_depth(spark, folder).collect()}
    assert got == {k: v for k, v in by_depth.items() if v >= 3}


def test_anchor_phrase_host_spread(spark, folder, occurrences):
    by_host = collections.Counter((o[4], o[1]) for o in occurrences
                                  if o[3] == "link" and o[1] is not None and o[4] != "")
    per_text = collections.defaultdict(list)
    for (t, h), c in by_host.items():
        per_text[t].append((-c, h))
    want = {}
    for t, lst in per_text.items():
        total = -sum(c for c, _ in lst)
        if total >= 3:
            neg, top = min(lst)
            want[t] = (total, len(lst), top, -neg)
    got = {r.text: (r.occurrences, r.hosts, r.top_host, r.top_host_occurrences)
           for r in web.anchor_phrase_host_spread(spark, folder).collect()}
    assert got == want

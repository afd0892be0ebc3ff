"""Archive and link jobs compared with brute-force Python over the same rows."""

import collections
import hashlib

import pyarrow.parquet as pq
import pytest

from phrasemill.functions.html import body_offset, scan_page, decode_body
from phrasemill.functions.urls import resolve_url
from phrasemill.jobs import archive, web
from test_phrase_jobs import COLON, clean, host, java_split
from phrasemill.functions.entities import unescape_html4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_dir
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(f"{folder}/archive_records.parquet").to_pylist()


def positions(rows):
    out = {}
    for r in rows:
        out.setdefault((r["warc_file"], r["record_no"]), []).append(r)
    return out


def test_archive_record_audit(spark, folder, rows):
    pos = positions(rows)
    ids = collections.defaultdict(set)
    for key, rs in pos.items():
        ids[rs[0]["record_id"]].add(key)
    want = set()
    for key, rs in pos.items():
        r = rs[0]
        plen, clen = len(r["payload"]), r["content_length"]
        checks = {
            "repeated": len(rs) > 1, "truncated": plen < clen, "overlong": plen > clen,
            "empty_block": clen == 0,
            "no_target_uri": r["warc_type"] != "warcinfo" and r["target_uri"] is None,
            "no_trec_id": r["warc_type"] == "response" and r["trec_id"] is None,
            "invalid_utf8": r["warc_type"] == "response" and not _valid(r["payload"]),
            "id_clash": len(ids[r["record_id"]]) > 1,
        }
        want |= {(*key, reason, r["record_id"], len(rs)) for reason, hit in checks.items() if hit}
    got = {tuple(x) for x in archive.archive_record_audit(spark, folder).collect()}
    assert got == want


def _valid(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_duplicate_payloads_and_sizes(spark, folder, rows):
    bodies = {}
    for key, rs in positions(rows).items():
        r = rs[0]
        if r["warc_type"] == "response":
            bodies[key] = (r["payload"][body_offset(r["payload"]):], r["target_uri"])
    groups = collections.defaultdict(list)
    for key, (body, uri) in bodies.items():
        groups[hashlib.sha256(body).hexdigest()].append(uri)
    want = {h: (len(u), len({x for x in u if x is not None}),
                min((x for x in u if x is not None), default=None))
            for h, u in groups.items() if len(u) >= 2}
    got = {r.body_sha256: (r.records, r.distinct_uris, r.first_uri)
           for r in archive.duplicate_payloads(spark, folder).collect()}
    assert got == want
    sizes = sorted(len(b) for b, _ in bodies.values())
    n = len(sizes)
    for r in archive.approx_page_size_quantiles(spark, folder).collect():
        assert sum(s <= r.bytes for s in sizes) >= (r.p - 0.01) * n
        assert sum(s < r.bytes for s in sizes) <= (r.p + 0.01) * n


def test_nofollow_share_and_anchor_targets(spark, folder, rows):
    links = collections.Counter()
    exact = collections.Counter()
    token = collections.Counter()
    hosts = set()
    targets = collections.Counter()
    target_pages = collections.defaultdict(set)
    for key, rs in positions(rows).items():
        r = rs[0]
        if r["warc_type"] != "response":
            continue
        page = scan_page(decode_body(r["payload"])[0])
        h = host(r["target_uri"])
        if h is not None:
            hosts.add(h)
            for a in page["anchors"]:
                links[h] += 1
                rel = (a["rel"] or "").lower() if a["rel"] is not None else None
                exact[h] += rel == "nofollow"
                token[h] += rel is not None and "nofollow" in rel.split()
        if r["target_uri"] is None:
            continue
        for a in page["anchors"]:
            if a["text"] == "" or (a["rel"] is not None and a["rel"].lower() == "nofollow"):
                continue
            t = resolve_url(r["target_uri"], a["href"])
            if t is None:
                continue
            for piece in java_split(unescape_html4(a["text"]), COLON):
                phrase = clean(piece)
                if phrase:
                    targets[(t, phrase)] += 1
                    target_pages[(t, phrase)].add(key)
    got = {r.host: (r.links, r.exact_nofollow, r.token_nofollow, r.share)
           for r in web.nofollow_share_by_host(spark, folder).collect()}
    assert got == {h: (links[h], exact[h], token[h],
                       exact[h] / links[h] if links[h] else None) for h in hosts}
    got = {(r.target, r.text): (r.links, r.pages)
           for r in web.anchor_text_by_target(spark, folder).collect()}
    assert got == {k: (v, len(target_pages[k])) for k, v in targets.items()}


def test_incremental_counts_equal_one_pass(spark, folder):
    once = [tuple(r) for r in web.web_phrase_counts(spark, folder).collect()]
    assert [tuple(r) for r in web.incremental_phrase_counts(spark, folder).collect()] == once


def test_link_graph(spark, folder, rows):
    from phrasemill.plans.graphs import link_graph
    from phrasemill.sources.tables import archive_records

    def norm(u):
        if "://" not in u:
            return u
        scheme, rest = u.split("://", 1)
        cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0],
                  default=len(rest))
        lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return scheme.translate(lower) + "://" + rest[:cut].translate(lower) + rest[cut:]
    responses = [rs[0] for rs in positions(rows).values()
                 if rs[0]["warc_type"] == "response" and rs[0]["target_uri"] is not None]
    nodes = {norm(r["target_uri"]) for r in responses}
    edges = set()
    for r in responses:
        for a in scan_page(decode_body(r["payload"])[0])["anchors"]:
            if a["text"] == "" or (a["rel"] is not None and a["rel"].lower() == "nofollow"):
                continue
            t = resolve_url(r["target_uri"], a["href"])
            src = norm(r["target_uri"])
            if t is not None and t in nodes and t != src:
                edges.add((src, t))
    got_nodes, got_edges = link_graph(archive_records(spark, folder))
    assert {r.node for r in got_nodes.collect()} == nodes
    got = {(r.src, r.dst) for r in got_edges.collect()}
    assert {e for e in got if e[1] in nodes and e[0] != e[1]} == edges


def test_host_link_counts(spark, folder, rows):
    links = collections.Counter()
    pages = collections.defaultdict(set)
    for key, rs in positions(rows).items():
        r = rs[0]
        if r["warc_type"] != "response" or r["target_uri"] is None:
            continue
        src = host(r["target_uri"])
        for a in scan_page(decode_body(r["payload"])[0])["anchors"]:
            if a["text"] == "" or (a["rel"] is not None and a["rel"].lower() == "nofollow"):
                continue
            t = resolve_url(r["target_uri"], a["href"])
            if t is None or src is None or host(t) is None:
                continue
            links[(src, host(t))] += 1
            pages[(src, host(t))].add(key)
    got = {(r.source_host, r.target_host): (r.links, r.pages)
           for r in web.host_link_counts(spark, folder).collect()}
    assert got == {k: (v, len(pages[k])) for k, v in links.items()}


def test_sketch_queries_within_two_percent(spark, folder):
    from phrasemill.jobs import querylog
    from phrasemill.plans.querylog_stats import query_day, well_formed
    from phrasemill.sources.tables import query_log
    from pyspark.sql import functions as F
    exact = {r.day: r.n for r in well_formed(query_log(spark, folder))
             .groupBy(query_day("query_time").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.day: r.users for r in querylog.approx_distinct_users_per_day(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.02 * n for d, n in exact.items())
    phrases = web.approx_distinct_phrases(spark, folder).first()
    counts = web.count_phrases(spark, folder).collect()
    assert abs(phrases.distinct_phrases - len(counts)) <= 0.02 * len(counts)
    assert phrases.occurrences == sum(r.cnt for r in counts)

"""File sources and sinks: archive files, text lists, search logs, exports."""

import gzip
import io
import os
import random

from phrasemill.sources.counts import read_counts, write_counts
from phrasemill.sources.text import format_query_log, read_id_list, read_query_log
from phrasemill.sources.warc import GzipMembers, iter_records, read_warc


def warc(record_type, body, uri=None, trec=None, length=None, rid="x"):
    """A made-up archive record; ``length`` overrides the declared size."""
    head = [b"WARC/1.0", b"WARC-Type: " + record_type.encode(),
            b"WARC-Record-ID: <urn:uuid:" + rid.encode() + b">",
            b"WARC-Date: 2012-03-04T05:06:07Z"]
    if uri:
        head.append(b"warc-target-uri: " + uri.encode())
    if trec:
        head.append(b"WARC-TREC-ID: " + trec.encode())
    head.append(b"Content-Length: " + str(len(body) if length is None else length).encode())
    return b"\r\n".join(head) + b"\r\n\r\n" + body


PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<a>Home</a>"
TRICKY = b"HTTP/1.1 200 OK\r\n\r\nbefore\r\nWARC/1.0\r\nWARC-Type: response\r\nafter caf\xe9"


def records():
    return [
        warc("warcinfo", b"software: test\r\n", rid="0"),
        warc("response", PAGE, "http://example.com/7", "page-7", rid="1"),
        warc("response", b"", "http://example.com/empty", "page-8", rid="2"),
        warc("response", TRICKY, "http://example.com/tricky", "page-9", rid="3"),
    ]


def write_variants(folder):
    recs = records()
    plain = b"".join(r + b"\r\n\r\n" for r in recs)
    os.makedirs(os.path.join(folder, "a"), exist_ok=True)
    with open(os.path.join(folder, "a", "plain.warc"), "wb") as f:
        f.write(plain)
    with open(os.path.join(folder, "a", "whole.warc.gz"), "wb") as f:
        f.write(gzip.compress(plain))
    with open(os.path.join(folder, "per-record.warc.gz"), "wb") as f:
        for r in recs:
            f.write(gzip.compress(r + b"\r\n\r\n"))
    with open(os.path.join(folder, "truncated.warc"), "wb") as f:
        f.write(recs[1] + b"\r\n\r\n")
        f.write(warc("response", PAGE[:20], "http://example.com/cut", "page-10",
                     length=len(PAGE), rid="4"))


def test_read_warc_variants(spark, scratch):
    write_variants(scratch)
    rows = read_warc(spark, scratch).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.warc_file, []).append(r)
    assert sorted(by_file) == ["a/plain.warc", "a/whole.warc.gz", "per-record.warc.gz",
                               "truncated.warc"]
    for name in ["a/plain.warc", "a/whole.warc.gz", "per-record.warc.gz"]:
        got = sorted(by_file[name], key=lambda r: r.record_no)
        assert [r.record_no for r in got] == [0, 1, 2, 3]
        assert [r.warc_type for r in got] == ["warcinfo", "response", "response", "response"]
        assert got[0].target_uri is None and got[0].trec_id is None
        assert got[1].payload == PAGE and got[1].target_uri == "http://example.com/7"
        assert got[2].payload == b"" and got[2].content_length == 0
        assert got[3].payload == TRICKY
        assert all(r.error is None for r in got)
        assert got[1].warc_date.isoformat().startswith("2012-03-04T05:06:07")
    cut = sorted(by_file["truncated.warc"], key=lambda r: r.record_no)
    assert cut[0].error is None
    assert cut[1].payload == PAGE[:20] and cut[1].content_length == len(PAGE)
    assert cut[1].error is not None


def test_iter_records_stops_at_garbage():
    rows = list(iter_records(io.BufferedReader(io.BytesIO(records()[1] + b"\r\n\r\nnot a record")),
                             "f"))
    assert rows[0]["error"] is None and rows[1]["error"] is not None


def numbered_members(padding=b""):
    """Five made-up records, each compressed on its own."""
    bodies = [random.Random(n).randbytes(3000 * n + 50).hex().encode() for n in range(5)]
    return bodies, [gzip.compress(warc("response", body, rid=str(n)) + b"\r\n\r\n") + padding
                    for n, body in enumerate(bodies)]


def check_members(bodies, members, damaged):
    rows = list(iter_records(GzipMembers(io.BytesIO(b"".join(members))), "f"))
    assert [r["record_no"] for r in rows] == [0, 1, 2, 3, 4]
    assert [r["error"] is not None for r in rows] == [n in damaged for n in range(5)]
    assert all(r["payload"] == body for n, (r, body) in enumerate(zip(rows, bodies)) if n not in damaged)
    return rows


def test_records_after_a_damaged_gzip_member_are_read():
    """Members are damaged on purpose: in the header, the data and the checksum, and cut short."""
    check_members(*numbered_members(), ())
    check_members(*numbered_members(bytes(600)), ())
    for at in range(5):
        for damage in (lambda m: b"\x1f\x8b\x08\xff" + m[4:], lambda m: m[:40] + bytes(30) + m[70:],
                       lambda m: m[:-8] + bytes(4) + m[-4:], lambda m: m[:len(m) // 2]):
            bodies, members = numbered_members()
            members[at] = damage(members[at])
            check_members(bodies, members, (at,))
    bodies, members = numbered_members()
    members[1], members[2] = members[1][:-8] + b"none" + members[1][-4:], members[2][:500] + bytes(20) + members[2][520:]
    rows = check_members(bodies, members, (1, 2))
    assert rows[2]["record_id"] == "<urn:uuid:2>" and bodies[2].startswith(rows[2]["payload"][:300])


def test_read_id_list_keeps_lines(spark, scratch):
    # made-up allow-list lines: padding, tab, upper case, CRLF, an empty line
    lines = ["page-1", " page-2", "page-3\t", "PAGE-4", "page-5\r", "", "page-1"]
    with open(os.path.join(scratch, "ids.txt"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted(r.trec_id for r in read_id_list(spark, scratch).collect())
    assert got == sorted(["page-1", " page-2", "page-3\t", "PAGE-4", "page-5", "", "page-1"])


def test_query_log_round_trip(spark, scratch):
    rows = [("1", "a b", "2006-03-01 10:00:00", None, None),
            ("2", "x", "2006-03-01 10:00:00", "", ""),
            ("3", "\"q", "2006-03-01 10:00:00", "1", ""),
            ("4", "", "2006-03-01 10:00:00", "", "http://e.example"),
            ("", None, None, None, None),
            ("5", "short", None, None, None),
            ("6", None, "2006-03-01 10:00:00", None, "http://e.example")]
    log = spark.createDataFrame(rows, "anon_id string, query string, query_time string, "
                                      "item_rank string, click_url string")
    format_query_log(log).write.option("compression", "gzip").text(os.path.join(scratch, "gz"))
    back = read_query_log(spark, scratch).collect()

    def vanish(r):
        fields = list(r)
        while len(fields) > 1 and fields[-1] in (None, ""):
            fields.pop()
        fields = [f if f is not None else "" for f in fields]  # inner nulls are written empty
        return tuple(fields + [None] * (5 - len(fields)))
    assert sorted(map(tuple, back), key=repr) == sorted(map(vanish, rows), key=repr)


def test_count_export_order_across_parts(spark, scratch):
    rows = [(i % 7 + 1, f"t{i:03d}") for i in range(300)] + [(3, ""), (3, "a\tb")]
    counts = spark.createDataFrame(rows, "cnt long, text string").repartition(5)
    out = os.path.join(scratch, "export")
    # keep the six range partitions apart so the order must hold across files
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        write_counts(counts, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as f:
            lines.extend(f.read().split("\n")[:-1])
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert lines == [f"{c}\t{t}" for c, t in want]
    back = read_counts(spark, out).orderBy("line_no").collect()
    assert [(r.line_no, r.cnt, r.text) for r in back] == \
        [(i + 1, c, t) for i, (c, t) in enumerate(want)]


def test_damaged_gzip_keeps_what_lies_before_the_damage(spark, scratch):
    """The archive is made up and damaged on purpose for the test."""
    import gzip
    import random
    body = random.Random(1).randbytes(100_000).hex().encode()
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 200000\r\n\r\n" + body + b"\r\n\r\n"
    whole = gzip.compress(record + record)
    cut, corrupt = whole[:170_000], whole[:170_000] + bytes(500) + whole[170_500:]
    for name, data in (("cut.warc.gz", cut), ("corrupt.warc.gz", corrupt)):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    from phrasemill.sources.warc import read_warc
    rows = {(r.warc_file, r.record_no): r for r in read_warc(spark, scratch).collect()}
    for name in ("cut.warc.gz", "corrupt.warc.gz"):
        assert bytes(rows[name, 0].payload) == body and rows[name, 0].error is None
        assert any(r.error for (file, _), r in rows.items() if file == name)
    partial = bytes(rows["cut.warc.gz", 1].payload)
    assert len(partial) > 50_000 and body.startswith(partial) and rows["cut.warc.gz", 1].error

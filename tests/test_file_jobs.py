"""The file-to-file jobs: archives and logs in, ordered count exports out."""

import os

from phrasemill import files
from phrasemill.plans import web
from phrasemill.sources.counts import read_counts
from phrasemill.sources.warc import read_warc, records_table
from test_sources import write_variants


def _lines(folder):
    out = []
    for p in sorted(x for x in os.listdir(folder) if x.startswith("part-")):
        with open(os.path.join(folder, p), encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_web_and_trusted_jobs(spark, scratch):
    archives = os.path.join(scratch, "archives")
    write_variants(archives)
    ids = os.path.join(scratch, "ids")
    os.makedirs(ids)
    with open(os.path.join(ids, "list.txt"), "w") as f:
        f.write("page-7\npage-7\npage-9\n")
    out = os.path.join(scratch, "web")
    files.web_phrase_job(spark, archives, out, min_count=1)
    want = web.web_phrase_counts(records_table(read_warc(spark, archives)), 1).collect()
    assert _lines(out) == [f"{r.cnt}\t{r.text}" for r in want]
    assert "4\thome" in _lines(out)
    trusted = os.path.join(scratch, "trusted")
    files.trusted_phrase_job(spark, archives, ids, trusted, min_count=1)
    # page-7 is listed twice and read from four files ('Home' link each time)
    assert _lines(trusted) == ["8\thome"]
    assert [tuple(r) for r in read_counts(spark, trusted).collect()] == [(1, 8, "home")]


def test_query_job_writes_quarantine_and_seed(spark, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    with open(os.path.join(log, "part.txt"), "w") as f:
        f.write("AnonID\tQuery\tQueryTime\n199\tcheap flights\t2006-05-10 10:00:00\n"
                "199\tcheap flights\t2006-05-11 10:00:00\n5\ttrain only\t2006-03-01 10:00:00\n"
                "7\tshort line\n")
    out = os.path.join(scratch, "test")
    files.query_count_job(spark, "test", log, out, seed=3)
    kept = _lines(out)
    assert kept in ([], ["2\tcheap flights"])
    reasons = {r.reason for r in spark.read.parquet(os.path.join(out, "_quarantine")).collect()}
    assert reasons == {"header", "short"}
    assert spark.read.json(os.path.join(out, "_sampling")).first().seed == 3
    train = os.path.join(scratch, "train")
    files.query_count_job(spark, "train", log, train)
    assert _lines(train) == ["1\ttrain only"]

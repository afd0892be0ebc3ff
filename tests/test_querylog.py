"""Search-log rules: the split, click and text tests, and sampling."""

import pytest
from pyspark.sql import functions as F

from phrasemill.plans import querylog
from phrasemill.plans.querylog_stats import query_log_audit, query_reformulations
from phrasemill.sources.tables import QUERY_LOG_SCHEMA
from phrasemill.sources.text import read_query_log

# (line, outcome): 'train' or 'test' names the mode that counts the line;
# 'drop' means neither; 'short' lines are quarantined, never counted.
LINES = [
    ("100\tcheap flights\t2006-05-08 23:59:59", "train"),
    ("100\tcheap flights\t2006-03-01 10:00:00\t\t", "train"),
    ("100\tcheap flights\t2006-03-01 10:00:00\t1\thttp://example.com", "drop"),
    ("100\tcheap flights\t2006-05-09 00:00:00", "drop"),
    ("199\tcheap flights\t2006-05-09 00:00:00", "test"),
    ("199\tcheap flights\t2006-05-08 23:59:59", "drop"),
    ("199\tcheap flights\t2006-05-09", "drop"),
    ("+99\tcheap flights\t2006-05-10 10:00:00", "test"),
    (" 99\tcheap flights\t2006-05-10 10:00:00", "drop"),
    ("-1\tcheap flights\t2006-03-01 10:00:00", "train"),
    ("2147483699\tcheap flights\t2006-05-10 10:00:00", "drop"),
    ("AnonID\tQuery\tQueryTime\tItemRank\tClickURL", "drop"),
    ("100\ta\t2006-03-01 10:00:00", "drop"),
    ("100\t\t2006-03-01 10:00:00", "drop"),
    ("100\t12345\t2006-03-01 10:00:00", "drop"),
    ("100\tNASA\t2006-03-01 10:00:00", "drop"),
    ("100\twww.example.com\t2006-03-01 10:00:00", "drop"),
    ("100\tst.louis\t2006-03-01 10:00:00", "drop"),
    ("100\tst. louis\t2006-03-01 10:00:00", "train"),
    ("100\texample.COM\t2006-03-01 10:00:00", "train"),
    ("100\tweb 2.0\t2006-03-01 10:00:00", "train"),
    ("100\t\"open quote\t2006-03-01 10:00:00", "train"),
    ("100\tnext\u0085line\t2006-03-01 10:00:00", "drop"),
    ("100\tcheap flights\t", "short"),
    ("", "short"),
]


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    with open(folder / "log.txt", "w", encoding="utf-8", newline="") as out:
        for i, (line, _) in enumerate(LINES):
            out.write(line + ("\r\n" if i % 5 == 0 else "\n"))
    return read_query_log(spark, str(folder)).withColumn("_i", F.monotonically_increasing_id())


def test_reader_keeps_inner_and_drops_trailing_empties(log):
    rows = log.orderBy("_i").collect()
    assert rows[1].item_rank is None and rows[1].click_url is None
    assert rows[13].query == ""
    assert rows[24].anon_id == "" and rows[24].query is None
    assert rows[21].query == '"open quote'


@pytest.mark.parametrize("mode", ["train", "test"])
def test_modes(log, mode):
    got = sorted(r.query_time + r.anon_id for r in
                 querylog.counted_queries(log, mode).collect())
    want = sorted(line.split("\t")[2] + line.split("\t")[0]
                  for line, outcome in LINES if outcome == mode)
    assert got == want


def test_unknown_mode_rejected(log):
    with pytest.raises(ValueError):
        querylog.counted_queries(log, "tset")


def test_short_lines_are_quarantined(log):
    reasons = {r.anon_id: r.reason for r in query_log_audit(log).collect()}
    assert reasons["AnonID"] == "header"
    assert reasons[""] == "empty"
    assert any(r == "short" for r in reasons.values())


def test_train_and_test_users_disjoint(spark, sf001):
    from phrasemill.sources.tables import query_log
    split = querylog.holdout_split(query_log(spark, sf001)).select(
        F.col("anon_id").try_cast("int").alias("u"), "split").distinct()
    both = split.groupBy("u").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert both.count() == 0


def test_sampling_is_repeatable_and_keeps_frequent(spark):
    rows = [(c, f"q{i}") for i, c in enumerate([1] * 4000 + [10] * 2000 + [25] * 50 + [90] * 10)]
    counts = spark.createDataFrame(rows, "cnt long, text string").repartition(7)
    kept = querylog.sample_by_count(counts, seed=7)
    again = querylog.sample_by_count(counts.repartition(3), seed=7)
    a = {r.text for r in kept.collect()}
    assert a == {r.text for r in again.collect()}
    got = {r.text: r.cnt for r in kept.collect()}
    assert all(f"q{i}" in got for i in range(6000, 6060))
    ones = sum(1 for t, c in got.items() if c == 1)
    tens = sum(1 for t, c in got.items() if c == 10)
    # within 4 standard deviations of the expected rates 1/25 and 10/25
    assert abs(ones - 4000 * 0.04) <= 4 * (4000 * 0.04 * 0.96) ** 0.5
    assert abs(tens - 2000 * 0.4) <= 4 * (2000 * 0.4 * 0.6) ** 0.5
    other_seed = {r.text for r in querylog.sample_by_count(counts, seed=8).collect()}
    assert other_seed != a


def test_schema_is_all_strings():
    assert all(f.dataType.simpleString() == "string" for f in QUERY_LOG_SCHEMA.fields)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heldout_sample_of_the_log_keeps_its_promises(spark, folder):
    import os

    from conftest import data_dir
    from phrasemill.jobs import querylog as jobs

    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} is not present")
    full = {r.text: r.cnt for r in jobs.heldout_query_counts_full(spark, path).collect()}
    kept = {r.text: r.cnt for r in jobs.heldout_query_counts(spark, path).collect()}
    # Kept rows are rows of the unsampled table, counts unchanged.
    assert all(full.get(t) == c for t, c in kept.items())
    # Queries issued at least 25 times are always kept.
    assert all(t in kept for t, c in full.items() if c >= 25)
    rare = [(t, c / 25) for t, c in full.items() if c < 25]
    expected = sum(p for _, p in rare)
    spread = sum(p * (1 - p) for _, p in rare) ** 0.5
    n_kept = sum(1 for t, _ in rare if t in kept)
    assert abs(n_kept - expected) <= 4 * spread + 1e-9


def test_reformulations_of_repeated_textless_and_late_lines(spark):
    # Search-log lines made up for this test.
    lines = [("1", "a", "10:00:00"), ("1", "a", "10:00:00"), ("1", "b", "10:00:00"), ("1", "b", "10:20:00"),
             ("1", "c", "10:50:00"), ("1", "b", "11:20:00"), ("1", "c", "11:50:01"),
             ("2", "a", "09:59:59"), ("2", "b", "10:00:00"), ("2", None, "10:00:00"), ("2", "a", "10:01:00"),
             ("2", "", "10:02:00"), ("2", "A", "10:03:00"), ("2", "b", None), ("x", "b", "10:04:00")]
    log = spark.createDataFrame([(user, query, time and f"2006-03-01 {time}", None, None) for user, query, time in lines],
                                QUERY_LOG_SCHEMA)
    got = {(r.from_query, r.to_query): (r.transitions, r.users) for r in query_reformulations(log).collect()}
    assert got == {("a", "b"): (2, 2), ("b", "c"): (1, 1), ("c", "b"): (1, 1), ("a", ""): (1, 1), ("", "A"): (1, 1)}

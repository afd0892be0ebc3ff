"""Graph, ranking, timeline, sketch and similarity operators against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from phrasemill.operators.graph import connected_components, pagerank
from phrasemill.operators.similarity import near_duplicate_pairs
from phrasemill.operators.sketches import approx_distinct_phrases, heavy_hitters
from phrasemill.operators.timeline import with_previous, with_running_count


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    n = 40
    edges = {(rng.randrange(n), rng.randrange(n)) for _ in range(120)}
    edges |= {(1, 2), (1, 2), (5, 5)}  # a repeated edge and a self-link
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(n)], "node string")
    e = spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in edges] + [("n1", "n2")],
                              "src string, dst string")
    got = {r.node: r.rank for r in pagerank(nodes, e).collect()}
    clean = {(a, b) for a, b in edges if a != b}
    out = {i: [b for a, b in clean if a == i] for i in range(n)}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if not out[i])
        new += 0.85 * dangling / n
        for i in range(n):
            for j in out[i]:
                new[j] += 0.85 * r[i] / len(out[i])
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[f"n{i}"] - r[i]) for i in range(n)) < 1e-9


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"q{rng.randrange(60)}", f"s{rng.randrange(45)}") for _ in range(70)]
    df = spark.createDataFrame(edges, "left string, right string")
    got = {r.left: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(a), set()).add(a)
    want = {q: min(g) for g in groups.values() for q in g}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    chain = [(f"q{n:03d}", f"s{n + k}") for n in range(400) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(chain, "left string, right string"))
    assert {r.component for r in got.collect()} == {"q000"} and got.count() == 400


def test_timeline_helpers_cross_chunks(spark):
    rng = random.Random(9)
    rows = [(u, t) for u in (1, 2) for t in sorted(rng.sample(range(1000), 80))]
    df = spark.createDataFrame(rows, "u int, t int").withColumn("chunk", (F.col("t") / 100).cast("int"))
    prev = with_previous(df, ["u"], "chunk", ["t"], ["t"])
    flagged = prev.withColumn("start", F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > 20))
    got = {(r.u, r.t): (r.prev_t, r.n) for r in
           with_running_count(flagged, ["u"], "chunk", ["t"], "start", "n").collect()}
    for u in (1, 2):
        ts = [t for uu, t in rows if uu == u]
        n = 0
        for i, t in enumerate(ts):
            p = ts[i - 1] if i else None
            n += 1 if p is None or t - p > 20 else 0
            assert got[(u, t)] == (p, n)


def test_sketches(spark):
    words = [f"w{i % 5000}" for i in range(40000)] + ["hot"] * 2000
    df = spark.createDataFrame([(w,) for w in words], "text string")
    est = approx_distinct_phrases(df).first()
    assert abs(est.distinct_phrases - 5001) <= 0.02 * 5001
    assert est.occurrences == len(words)
    counts = df.groupBy("text").agg(F.count(F.lit(1)).alias("cnt"))
    heavy = {r.text: r.est_cnt for r in heavy_hitters(counts, 0.01).collect()}
    assert heavy == {"hot": 2000}


def test_near_duplicates(spark):
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(300)]
    edited = list(base)
    edited[150] = "changed"
    other = [rng.choice(vocab) for _ in range(300)]
    pages = [("a", " ".join(base)), ("b", " ".join(base)), ("c", " ".join(edited)),
             ("d", " ".join(other)), ("e", "too few words")]
    df = spark.createDataFrame(pages, "record_id string, html string")
    got = {(r.record_a, r.record_b): r.similarity for r in near_duplicate_pairs(df).collect()}

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    sa, sc = shingles(pages[0][1]), shingles(pages[2][1])
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got[("a", "b")] == 1.0
    assert abs(got[("a", "c")] - len(sa & sc) / len(sa | sc)) < 1e-9


def test_a_page_with_two_similar_texts_is_no_pair_of_its_own(spark):
    text = [f"w{n}" for n in range(100)]
    pages = [("a", " ".join(text)), ("a", " ".join(text + ["more"])), ("b", " ".join(text)), (None, " ".join(text[1:]))]
    got = near_duplicate_pairs(spark.createDataFrame(pages, "record_id string, html string")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 1.0)]


def test_recent_previous_across_chunks(spark):
    import datetime
    from phrasemill.operators.timeline import with_recent_previous
    rng = random.Random(4)
    base = datetime.datetime(2006, 3, 1)
    rows = [(u, base + datetime.timedelta(seconds=s)) for u in (1, 2)
            for s in sorted(rng.sample(range(6 * 3600), 150))]
    df = spark.createDataFrame(rows, "u int, ts timestamp")
    got = {(r.u, r.ts): r.prev_ts for r in
           with_recent_previous(df, ["u"], "ts", 1800, ["ts"], ["ts"]).collect()}
    for u in (1, 2):
        ts = [t for uu, t in rows if uu == u]
        for i, t in enumerate(ts):
            p = ts[i - 1] if i else None
            if p is not None and (t - p).total_seconds() <= 1800:
                assert got[(u, t)] == p
            else:
                assert got[(u, t)] in (None, p)

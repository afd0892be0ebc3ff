"""Properties over generated inputs: the Spark text expressions agree with a
plain Python statement of the rules, and results ignore partitioning."""

import random

from phrasemill.functions.text import normalize_phrase, split_on_colon, split_on_punctuation
from phrasemill.plans import web
from phrasemill.sources import tables
from test_phrase_jobs import COLON, PUNCT, clean, java_split

# Fragments that exercise the rules: delimiters, brackets, ellipses, URLs,
# handles, symbols, whitespace, accents, non-Latin letters and line breaks.
PIECES = [": ", "; ", "| ", "- ", "? ", ". ", ":", ".", "-", " ", "  ", "\t", "\n", "\r",
          "(", ")", "[", "]", "{", "}", "(x)", "[2 MB]", "{new}", "...", "…", "word",
          "Word", "AT&T", "C++", "3.5", "e-mail", "http://a.example/x", "HTTPS://B.example",
          "@user", "bob@mail.example", "Café", "日本", "Σ", ">>", "»", "&", "#", "x", "42"]


def generated(seed, n=1000):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_split_and_normalize_match_rules(spark):
    texts = generated(7)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", split_on_punctuation("t").alias("p"), split_on_colon("t").alias("c"),
                     normalize_phrase("t").alias("n")).collect()
    for r in rows:
        assert r.p == java_split(r.t, PUNCT), r.t
        assert r.c == java_split(r.t, COLON), r.t
        assert r.n == clean(r.t), r.t


def test_phrase_counts_ignore_partitioning(spark, odd):
    records = tables.archive_records(spark, odd)
    one = [tuple(r) for r in web.web_phrase_counts(records.repartition(1)).collect()]
    many = [tuple(r) for r in web.web_phrase_counts(records.repartition(13)).collect()]
    assert one == many
    ids = tables.nonspam_ids(spark, odd)
    a = [tuple(r) for r in web.trusted_phrase_counts(records.repartition(3), ids).collect()]
    b = [tuple(r) for r in web.trusted_phrase_counts(records.repartition(11),
                                                     ids.repartition(5)).collect()]
    assert a == b

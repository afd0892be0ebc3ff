"""Phrase cleaning and splitting, on hand-derived cases."""

import pytest
from phrasemill.functions.text import (count_terms, normalize_phrase, split_on_colon,
                                       split_on_punctuation, split_terms)

NORMALIZATION = [
    ("Home", "home"),
    ("Annual Report (PDF) [2 MB] {new}", "annual report"),
    ("a (b (c) d) e", "a d e"),
    ("f() x", "f x"),
    ("Read the full sto...", "read the full"),
    ("...ing the story", "the story"),
    ("foo...bar", "bar"),
    ("more…", "more"),
    ("see HTTP://x.org/a?b=1 now", "see now"),
    ("http://x.org/long...", ""),
    ("www.example.com", "www.example.com"),
    ("mail bob@example.com today", "mail bob today"),
    ("@some_user", "user"),
    ("Tom & Jerry", "tom jerry"),
    ("AT&T", "at&t"),
    ("C++", "c"),
    ("Café", "caf"),
    ("geüung", "geüung"),
    ("voyage à Paris", "voyage paris"),
    ("日本語", ""),
    (">>", ""),
    ("a\tb\n c", "a b c"),
]

SEGMENTATION = [
    ("News: World - Europe | Site", ["News", "World ", "Europe ", "Site"],
     ["News", "World - Europe | Site"]),
    ("Dr. Who? Yes; no", ["Dr", "Who", "Yes", "no"], ["Dr. Who? Yes; no"]),
    ("e-mail 3.5, a! b", ["e-mail 3.5, a! b"], ["e-mail 3.5, a! b"]),
    (": a", ["", "a"], ["", "a"]),
    ("a: : b", ["a", "", "b"], ["a", "", "b"]),
    ("a: ", ["a"], ["a"]),
    ("a: - ", ["a"], ["a", "- "]),
    (": ", [], []),
    # made-up edge cases: a line break after the delimiter, and the empty text
    ("a: \n", ["a", "\n"], ["a", "\n"]),
    ("", [""], [""]),
]


def test_normalize_phrase(spark):
    df = spark.createDataFrame(NORMALIZATION, "piece string, expected string")
    got = df.select("expected", normalize_phrase("piece").alias("phrase")).collect()
    assert [(r.phrase, r.expected) for r in got if r.phrase != r.expected] == []


@pytest.mark.parametrize("text,punct,colon", SEGMENTATION)
def test_splits(spark, text, punct, colon):
    row = spark.createDataFrame([(text,)], "t string").select(
        split_on_punctuation("t").alias("p"), split_on_colon("t").alias("c")).first()
    assert row.p == punct
    assert row.c == colon


def test_terms(spark):
    df = spark.createDataFrame([("  a  b\tc ",), ("",), ("   ",), ("x",)], "q string")
    rows = df.select(count_terms("q").alias("n"), split_terms("q").alias("t")).collect()
    assert [r.n for r in rows] == [3, 0, 0, 1]
    assert rows[0].t == ["a", "b", "c"]


def test_numeric_references_with_leading_zeros():
    from phrasemill.functions.entities import unescape_html4
    assert unescape_html4("&#0000000065;&#x0000000042;&#99999999999;") == "AB&#99999999999;"

"""Licence notices in texts: known phrases, and identifier tags with expressions.

One Aho-Corasick automaton finds notice phrases as runs of whole words, another
finds tags such as ``SPDX-License-Identifier:``.  The expression after a tag
(``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is read by a
shunting-yard parser, which works out the licences that it names and what they
ask of somebody who uses the text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.words import plain_words

# Phrases that nearly always name the licence of the text itself.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# More phrases, in the words that remain without punctuation.
NOTICES = {
    "affero general public license": "agpl",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# What each licence asks of users: 0.25 little more than naming the authors,
# 0.5 sharing changes to the work itself, 0.75 sharing whatever is built on it,
# 1 no commercial use or no changes.
BURDENS = {
    "agpl": 0.75, "apache": 0.25, "artistic": 0.25, "bsd": 0.25, "bsl": 0.25, "cc-by": 0.25,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0, "cc-by-sa": 0.75, "cc0": 0.25, "epl": 0.5, "gpl": 0.75,
    "isc": 0.25, "lgpl": 0.5, "mit": 0.25, "mpl": 0.5, "public-domain": 0.25, "unlicense": 0.25,
    "zlib": 0.25,
}

TAGS = ("spdx-license-identifier:", "license:", 'license":', "license =", "licensed under")
BINDING = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"""[ \t"'=]*([()]|[a-z0-9.+-]+)""")

FOUND = ("struct<n_words: bigint, notices: array<struct<phrase: string, label: string, word: bigint>>, "
         "tags: array<struct<labels: array<string>, burden: double>>>")


class Terms(NamedTuple):
    """The licences that an expression names, and what it asks of users."""
    labels: frozenset[str]
    burden: float


def license_of(identifier: str) -> str | None:
    """The licence that an identifier such as ``lgpl-2.1-or-later`` belongs to."""
    parts = identifier.rstrip(".+").split("-")
    names = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((name for name in names if name in BURDENS), None)


def combined(operator: str, left: Terms, right: Terms) -> Terms:
    """``or`` leaves the choice, ``and`` binds to both, an exception relieves by one step."""
    if operator == "with":
        return Terms(left.labels, max(left.burden - 0.25, 0.25))
    choose = min if operator == "or" else max
    return Terms(left.labels | right.labels, choose(left.burden, right.burden))


def evaluate(text: str, start: int = 0) -> Terms | None:
    """The terms of the longest licence expression that begins at ``start``.

    ``text`` is in lower case.  An expression ends with its line or at a word
    that cannot continue it.  An operator or bracket left open there is
    ignored.  None if no known licence stands at the start.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def apply() -> None:
        right = values.pop()
        values.append(combined(operators.pop(), values.pop(), right))

    wanted = True  # a licence, not an operator, comes next
    while token := TOKEN.match(text, start):
        word, start = token[1], token.end()
        if wanted and word == "(":
            operators.append(word)
        elif wanted and operators and operators[-1] == "with":
            if "exception" not in word:
                break
            values.append(Terms(frozenset(), 0.0))
            wanted = False
        elif wanted:
            licence = license_of(word)
            if licence is None:
                break
            values.append(Terms(frozenset([licence]), BURDENS[licence]))
            wanted = False
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in BINDING:
            while operators and BINDING.get(operators[-1], 0) >= BINDING[word]:
                apply()
            operators.append(word)
            wanted = True
        else:
            break
    while operators:
        if operators[-1] == "(":
            operators.pop()
        elif wanted:
            operators.pop()
            wanted = False
        else:
            apply()
    return values[0] if values else None


def automaton(words):
    import ahocorasick

    found = ahocorasick.Automaton()
    for key, value in words:
        found.add_word(key, value)
    found.make_automaton()
    return found


def found_licenses(text: Column) -> Column:
    """Everything about licences in a text, as a struct (see ``find_licenses``)."""
    phrases = [(f" {phrase} ", (phrase, label, phrase.count(" ")))
               for phrase, label in (NOTICES | PHRASES).items()]

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        notices, tags = automaton(phrases), automaton((tag, len(tag)) for tag in TAGS)
        rows = []
        for text in texts:
            raw = text.as_py() or b""
            words = plain_words(raw)
            # One character a byte: phrases and tags are ASCII.
            joined, written = f" {b' '.join(words).decode('latin-1')} ", raw.lower().decode("latin-1")
            hits, terms, number, counted = [], [], -1, 0
            for last, (phrase, label, more) in notices.iter(joined):
                number += joined.count(" ", counted, last)
                counted = last
                hits.append({"phrase": phrase, "label": label, "word": number - more})
            for last, size in tags.iter(written):
                first = last - size + 1
                named = None if written[first - 1:first].isalnum() else evaluate(written, last + 1)
                if named:
                    terms.append({"labels": sorted(named.labels), "burden": named.burden})
            rows.append({"n_words": len(words), "notices": hits, "tags": terms})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))),
            ("tags", pa.list_(pa.struct([("labels", pa.list_(pa.string())), ("burden", pa.float64())])))]))

    return found(text.cast("binary"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in the ``text`` of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, notices (each phrase found, its licence and the
    number of its first word, from 0), tags (the licences named by each tag's
    expression and what it asks of users), labels (all licences, sorted) and
    burden: 0 without any notice, else the most that any of them asks, up to 1.
    One row per input row; a null or empty text has no words and no notices.
    Other columns are ignored.
    """
    asked = F.create_map(*[F.lit(x) for pair in BURDENS.items() for x in pair])
    found = docs.select("doc_id", found_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    named = F.concat(F.col("notices.label"), F.flatten("tags.labels"))
    burdens = F.concat(F.transform("notices.label", lambda label: asked[label]), F.col("tags.burden"))
    return found.withColumns({"labels": F.array_sort(F.array_distinct(named)),
                              "burden": F.coalesce(F.array_max(burdens), F.lit(0.0))})


def license_summary(found: DataFrame) -> DataFrame:
    """``find_licenses`` rows in short, with the places of the ``PHRASES`` on their own.

    Returns doc_id, n_words, n_base (places), first_word and last_word (their
    smallest and largest start, else null), base_labels and labels (joined by
    commas) and score (the burden).
    """
    base = F.filter("notices", lambda notice: notice.phrase.isin(list(PHRASES)))
    placed = found.withColumn("base", base)
    return placed.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("burden").alias("score"))

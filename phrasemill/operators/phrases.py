"""From page texts to counted phrases.

A page contributes texts (its title and the texts of its links); each text is
decoded once more (``unescape_html``), split into pieces, and each piece is
cleaned into a phrase (``normalize_phrase``).  Counting is a plain
``groupBy().count()``: Spark aggregates partially before the shuffle, which
absorbs very frequent phrases such as the empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.entities import unescape_html
from phrasemill.functions.text import (ascii_lower, normalize_phrase, split_on_colon,
                                       split_on_punctuation)
from phrasemill.operators.pages import NOFOLLOW

MIN_COUNT = 3

_TEXT_ROW = "struct<source:string, text:string>"


def page_texts(scanned: DataFrame, *keep: str, titles: bool = True,
               followed_only: bool = False) -> DataFrame:
    """One row per text of each scanned page: ``source`` is 'title' or 'link'.

    Titles count when non-empty; links when their text is non-empty (and,
    with ``followed_only``, when rel is not exactly 'nofollow').
    """
    page = F.col("page")

    def link_ok(a):
        kept = a["text"] != ""
        if followed_only:
            kept = kept & F.coalesce(ascii_lower(a["rel"]) != NOFOLLOW, F.lit(True))
        return kept

    links = F.transform(F.filter(F.coalesce(page["anchors"], F.array()), link_ok),
                        lambda a: F.struct(F.lit("link").alias("source"),
                                           a["text"].alias("text")))
    parts = [links]
    if titles:
        title = page["title"]
        title_arr = F.when(title.isNotNull() & (title != ""),
                           F.array(F.struct(F.lit("title").alias("source"),
                                            title.alias("text"))))
        parts.insert(0, F.coalesce(title_arr, F.array().cast(f"array<{_TEXT_ROW}>")))
    texts = F.concat(*parts) if len(parts) > 1 else parts[0]
    return (scanned.select(*keep, F.explode(texts).alias("t"))
            .select(*keep, F.col("t.source").alias("source"), F.col("t.text").alias("text")))


def unescape_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Decode the HTML 4.01 references left in ``text`` (once more)."""
    return df.withColumn(text, unescape_html(F.col(text)))


def split_pieces(df: DataFrame, splitter, text: str = "text", *, numbered: bool = False) -> DataFrame:
    """Explode ``text`` into its pieces (column ``piece``)."""
    others = [c for c in df.columns if c != text]
    if numbered:
        return df.select(*others, text, F.posexplode(splitter(F.col(text))).alias("piece_no", "piece")) \
            .withColumn("piece_no", F.col("piece_no").cast("int"))
    return df.select(*others, F.explode(splitter(F.col(text))).alias("piece"))


def to_phrases(pieces: DataFrame) -> DataFrame:
    """Replace ``piece`` by its cleaned form ``text``."""
    others = [c for c in pieces.columns if c != "piece"]
    return pieces.select(*others, normalize_phrase(F.col("piece")).alias("text"))


def web_phrases(scanned: DataFrame, *keep: str) -> DataFrame:
    """Phrase occurrences of the web job: titles and all links with text,
    decoded again, split at punctuation and cleaned; columns ``keep``,
    ``source`` and ``text``."""
    texts = unescape_texts(page_texts(scanned, *keep))
    pieces = split_pieces(texts, split_on_punctuation)
    return to_phrases(pieces.drop("text"))


def trusted_phrases(scanned: DataFrame, *keep: str) -> DataFrame:
    """Phrase occurrences of the trusted job: followed links only, no titles,
    decoded again, split at ': ' and cleaned."""
    texts = unescape_texts(page_texts(scanned, *keep, titles=False, followed_only=True))
    pieces = split_pieces(texts, split_on_colon)
    return to_phrases(pieces.drop("text"))


def count_phrases(occurrences: DataFrame, *by: str, weight: Column | str | None = None) -> DataFrame:
    """Occurrences per phrase (and per ``by`` columns), as 64-bit ``cnt``."""
    if weight is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.sum(F.col(weight) if isinstance(weight, str) else weight)
    return occurrences.groupBy(*by, "text").agg(agg.cast("long").alias("cnt"))


def frequent_phrases(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases seen at least ``min_count`` times."""
    return counts.where(F.col("cnt") >= min_count)


def sort_by_count(counts: DataFrame, text: str = "text") -> DataFrame:
    """Largest count first, ties by text (code-point order); a global sort."""
    return counts.orderBy(F.col("cnt").desc(), F.col(text).asc())


def as_count_table(counts: DataFrame, text: str = "text") -> DataFrame:
    """The ``(cnt, text)`` shape shared by every count export."""
    return sort_by_count(counts.select("cnt", F.col(text).alias("text")))

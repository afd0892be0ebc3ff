"""Column expressions for phrase text: splitting and normalisation.

All of these are built-in Spark expressions (Java regexes evaluated in the
JVM), so they stay inside whole-stage code generation and never leave the
executor's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions.columns import as_column

# Phrase delimiters: one of the six marks ':', ';', '|', '-', '?', '.'
# followed by exactly one space.  'e-mail' and '3.5' therefore stay whole.
PUNCTUATION_DELIMITER = r"[:;|?.\-] "
# Delimiter for followed-link text in the trusted pipeline: colon and space.
COLON_DELIMITER = r": "

# The ten cleaning steps, in order.  Each pattern is a Java regex; every
# match is replaced left to right without overlap.  The lower-casing step
# sits between the first and second pattern.
BRACKETED_ASIDE = r"\([^\)]+\)|\[[^\]]+\]|\{[^\}]+\}"
LEFTOVER_BRACKET = r"[\(\)\[\]\{\}]"
WORD_BEFORE_ELLIPSIS = r"[0-9a-z]+\.\.\."
WORD_AFTER_ELLIPSIS = r"\.\.\.[0-9a-z]*"
URL = r"https?://[^ ]*"
HANDLE = r"@[a-z0-9\-\.]+"
FREE_STANDING_SYMBOLS = r" [^a-z0-9]+ "
WHITESPACE_RUN = r"[\r\n\t ]+"
EDGE_SYMBOLS = r"^[^0-9a-z]+|[^0-9a-z]+$"


def normalize_phrase(text) -> Column:
    """Clean one phrase: lower-case it and drop asides, URLs, handles, symbols.

    Character classes are ASCII only, so 'Café' becomes 'caf' and wholly
    non-Latin text becomes ''.  The empty string is a valid result.
    """
    c = as_column(text)
    c = F.regexp_replace(c, BRACKETED_ASIDE, " ")
    c = F.lower(c)
    c = F.regexp_replace(c, LEFTOVER_BRACKET, " ")
    c = F.regexp_replace(c, WORD_BEFORE_ELLIPSIS, " ")
    c = F.regexp_replace(c, WORD_AFTER_ELLIPSIS, " ")
    c = F.regexp_replace(c, URL, " ")
    c = F.regexp_replace(c, HANDLE, " ")
    c = F.regexp_replace(c, FREE_STANDING_SYMBOLS, " ")
    c = F.regexp_replace(c, WHITESPACE_RUN, " ")
    return F.regexp_replace(c, EDGE_SYMBOLS, "")


def split_keeping_inner_empties(text, delimiter: str) -> Column:
    """Split ``text`` at a regex, the way a Java ``String.split`` does.

    Leading and inner empty pieces are kept, trailing empty pieces are
    dropped, a text made only of delimiters gives an empty array, and a text
    with no delimiter (the empty text included) is a single piece.  Spark's
    ``split`` keeps trailing empties, so the trailing delimiters are removed
    first (anchored at the true end with ``\\z``).
    """
    c = as_column(text)
    trimmed = F.regexp_replace(c, f"(?:{delimiter})+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((trimmed == "") & (c != ""), empty)
            .otherwise(F.split(trimmed, delimiter)))


def split_on_punctuation(text) -> Column:
    """Pieces of title or link text between punctuation-and-space delimiters."""
    return split_keeping_inner_empties(text, PUNCTUATION_DELIMITER)


def split_on_colon(text) -> Column:
    """Pieces of link text between ': ' delimiters."""
    return split_keeping_inner_empties(text, COLON_DELIMITER)


def ascii_lower(text) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(as_column(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def count_terms(text) -> Column:
    """Number of maximal runs of characters other than ASCII space and tab."""
    c = as_column(text)
    pieces = F.split(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""), r"[ \t]+")
    trimmed_empty = F.regexp_replace(c, r"[ \t]", "") == ""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(trimmed_empty, F.lit(0)) \
        .otherwise(F.size(pieces))


def split_terms(text) -> Column:
    """Non-empty runs of characters other than ASCII space and tab, in order."""
    c = as_column(text)
    return F.filter(F.split(c, r"[ \t]+"), lambda t: t != "")

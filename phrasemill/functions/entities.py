"""Decoding of HTML character references left in already extracted text.

Titles and link texts are decoded once by the HTML scan.  Crawled pages often
escape twice ('R&amp;amp;D'), so the phrase jobs decode once more, with the
stricter HTML 4.01 rules: only the 252 HTML 4.01 entity names (case-sensitive)
and numeric references, each closed by ';'.  Anything else, '&apos;' and
'&copy' without ';' included, stays as written, and the output is never
scanned again ('&amp;lt;' becomes '&lt;').

There is no built-in Spark expression for this, so it is an Arrow UDF; texts
without '&' are passed through without any Python string work.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint  # the 252 HTML 4.01 entity names

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasemill.functions.columns import evaluated_once

_REFERENCE = re.compile(r"&(?:#([xX])([0-9A-Fa-f]+)|#([0-9]+)|([A-Za-z][A-Za-z0-9]*));")


def _code_point_text(value: int, original: str) -> str:
    if value > 0x10FFFF or 0xD800 <= value <= 0xDFFF:
        return original
    return chr(value)


def _replace(match: re.Match) -> str:
    hex_flag, hex_digits, dec_digits, name = match.groups()
    if name is not None:
        code = name2codepoint.get(name)
        return match.group(0) if code is None else chr(code)
    digits = (hex_digits if hex_flag else dec_digits).lstrip("0") or "0"
    if len(digits) > 8:
        return match.group(0)
    return _code_point_text(int(digits, 16 if hex_flag else 10), match.group(0))


def unescape_html4(text: str | None) -> str | None:
    """Decode HTML 4.01 character references in ``text`` in one pass."""
    if text is None or "&" not in text:
        return text
    return _REFERENCE.sub(_replace, text)


@F.arrow_udf(T.StringType())
def unescape_html(text: pa.Array) -> pa.Array:
    """Arrow UDF form of :func:`unescape_html4`."""
    has_amp = pc.fill_null(pc.match_substring(text, "&"), False)
    if not pc.any(has_amp).as_py():
        return text
    return pa.array([unescape_html4(t) for t in text.to_pylist()], type=pa.string())


unescape_html = evaluated_once(unescape_html)

"""Page scanning: HTTP header removal, UTF-8 decoding, titles and links.

Spark has no HTML parser, so the page scan is the one place where the phrase
jobs run Python on the executors.  It is an Arrow UDF: pages arrive in Arrow
batches (bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``), each page
is scanned once by the standard library's tokenizer, and the result goes back
as one struct per page.  Everything after the scan (splitting, cleaning,
counting) is built-in Spark expressions.

The scan follows the parts of HTML5 tree construction that change titles and
link texts:

* the first ``<title>`` element is the title; its content is text, so markup
  inside it is literal; references are decoded once (legacy names without ';'
  included) and whitespace is collapsed;
* an ``<a>`` start tag closes a still-open link, and an unclosed link runs to
  the end of the document;
* a comment ends at ``-->`` or ``--!>``, an empty one also at ``<!-->`` or
  ``<!--->``, and an open one runs to the end;
* comments, ``<script>``, ``<style>`` and ``<title>`` content and attribute
  values (image alt text) are not link text; ``<br>`` and block-level
  elements separate words;
* markup inside ``<textarea>``, ``<iframe>`` and other raw-text elements is
  text, and ``<script/>`` opens a script like ``<script>``;
* ``href`` is '' when absent, ``rel`` is null when absent; in both, a reference
  without ';' before '=', a letter or a digit stays as written.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape as html5_unescape
from html.entities import html5 as html5_names
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasemill.functions.columns import as_column, evaluated_once

# Whitespace collapsed in extracted text: space, tab, LF, CR, FF and NBSP.
_WHITESPACE = " \t\n\r\f\u00a0"
_WHITESPACE_RUN = re.compile("[ \t\n\r\f\u00a0]+")

# Block-level elements of HTML: their boundaries separate words in text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center col colgroup dd details
dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3
h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol
optgroup option p pre section summary table tbody td tfoot th thead tr ul
""".split())

# Elements whose content is text up to their end tag, besides script, style and title.
RAW_TEXT_TAGS = frozenset("iframe noembed noframes textarea xmp".split())

_ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)"""
                        r"""(?:[ \t\n\r\f]*=[ \t\n\r\f]*("[^"]*"|'[^']*'|[^ \t\n\r\f>]*))?""")
_ATTRIBUTE_REFERENCE = re.compile(
    "&(?:#(?:[xX][0-9a-fA-F]+|[0-9]+);?|[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))")

_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)

ANCHOR_TYPE = T.StructType([T.StructField("text", T.StringType()),
                            T.StructField("href", T.StringType()),
                            T.StructField("rel", T.StringType())])
PAGE_TYPE = T.StructType([T.StructField("title", T.StringType()),
                          T.StructField("anchors", T.ArrayType(ANCHOR_TYPE))])
_ANCHOR_ARROW = pa.struct([("text", pa.string()), ("href", pa.string()),
                           ("rel", pa.string())])
_PAGE_ARROW = pa.struct([("title", pa.string()),
                         ("anchors", pa.list_(_ANCHOR_ARROW))])


def collapse_whitespace(text: str) -> str:
    return _WHITESPACE_RUN.sub(" ", text).strip(_WHITESPACE)


def _attribute_reference(match: re.Match) -> str:
    reference = match.group()
    return html5_unescape(reference) if reference[1] == "#" else html5_names.get(reference[1:], reference)


def tag_attributes(tag: str) -> dict[str, str]:
    """Names and decoded values of a start tag's attributes; of equal names the first counts."""
    values = {}
    for name, value in _ATTRIBUTE.findall(tag, re.match("<[^ \t\n\r\f/>]*", tag).end()):
        if value[:1] in ("'", '"') and value[-1:] == value[:1]:
            value = value[1:-1]
        values.setdefault(name.lower(), _ATTRIBUTE_REFERENCE.sub(_attribute_reference, value))
    return values


class _PageScanner(HTMLParser):
    """Collects the first title and every link of one document."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = None
        self.anchors = []
        self._title_parts = None
        self._link = None  # [parts, href, rel] of the open link

    # -- links -------------------------------------------------------------
    def _close_link(self):
        if self._link is not None:
            parts, href, rel = self._link
            self.anchors.append((collapse_whitespace("".join(parts)), href, rel))
            self._link = None

    def _open_link(self):
        self._close_link()
        values = tag_attributes(self.get_starttag_text())
        self._link = [[], values.get("href", ""), values.get("rel")]

    def _separate(self):
        if self._link is not None:
            self._link[0].append(" ")

    # -- tokenizer callbacks -----------------------------------------------
    def parse_comment(self, i, report=1):
        """Where the comment that starts at ``i`` ends; the document is fed as a whole."""
        return _COMMENT.match(self.rawdata, i).end()

    def handle_starttag(self, tag, attrs):
        if tag == "title":
            self._title_parts = []
            self.set_cdata_mode("title")
        elif tag == "a":
            self._open_link()
        elif tag in RAW_TEXT_TAGS:
            self.set_cdata_mode(tag)
        elif tag == "br" or tag in BLOCK_TAGS:
            self._separate()

    def handle_startendtag(self, tag, attrs):
        # A self-closing flag on a non-void element is ignored by HTML5.
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag == "title":
            if self._title_parts is not None and self.title is None:
                self.title = collapse_whitespace(html5_unescape("".join(self._title_parts)))
            self._title_parts = None
        elif tag == "a":
            self._close_link()
        elif tag == "br" or tag in BLOCK_TAGS:
            self._separate()

    def handle_data(self, data):
        elem = self.cdata_elem
        if elem == "title":
            if self._title_parts is not None:
                self._title_parts.append(data)
        elif self._link is not None and (elem is None or elem in RAW_TEXT_TAGS):
            self._link[0].append(html5_unescape(data) if elem == "textarea" else data)

    def finish(self):
        try:
            self.close()
        except Exception:  # keep what was gathered before the failure
            pass
        if self._title_parts is not None:  # a title left open runs to the end
            if self.cdata_elem == "title" and self.rawdata:
                self._title_parts.append(self.rawdata)
            self.handle_endtag("title")
        elif self.cdata_elem in RAW_TEXT_TAGS:
            self.handle_data(self.rawdata)
        self._close_link()


def scan_page(html: str | None) -> dict | None:
    """Title and links of one HTML document; None for a null document."""
    if html is None:
        return None
    scanner = _PageScanner()
    try:
        scanner.feed(html)
    except Exception:  # a tokenizer failure keeps the links found so far
        pass
    scanner.finish()
    title = scanner.title if scanner.title else None
    return {"title": title,
            "anchors": [{"text": t, "href": h, "rel": r} for t, h, r in scanner.anchors]}


# -- HTTP payloads -------------------------------------------------------

def body_offset(payload: bytes | None) -> int | None:
    """Length of the HTTP status line and headers at the start of a payload.

    Only payloads starting with 'HTTP/' have a header; it ends at the first
    CRLF CRLF or LF LF, whichever comes first.  With neither, the whole
    payload is header and the body is empty.
    """
    if payload is None:
        return None
    if not payload.startswith(b"HTTP/"):
        return 0
    crlf = payload.find(b"\r\n\r\n")
    lf = payload.find(b"\n\n")
    if crlf < 0 and lf < 0:
        return len(payload)
    if lf < 0 or 0 <= crlf < lf:
        return crlf + 4
    return lf + 2


def decode_body(payload: bytes | None) -> tuple[str, bool] | None:
    """(html, valid_utf8) of a payload: its body decoded as UTF-8, each
    maximal invalid sequence replaced by U+FFFD; declared charsets ignored."""
    if payload is None:
        return None
    body = payload[body_offset(payload):]
    try:
        return body.decode("utf-8"), True
    except UnicodeDecodeError:
        return body.decode("utf-8", "replace"), False


def payload_body_offset(payload) -> Column:
    """``body_offset`` as a column expression."""
    p = as_column(payload)
    characters = F.decode(p, "ISO-8859-1")  # one for each byte
    crlf, lf = F.instr(characters, "\r\n\r\n"), F.instr(characters, "\n\n")
    end = F.when((crlf > 0) & ((lf == 0) | (crlf < lf)), crlf + 3).when(lf > 0, lf + 1).otherwise(F.length(p))
    return F.when(characters.startswith("HTTP/"), end).when(p.isNotNull(), 0)


def decode_payload(payload) -> Column:
    """``decode_body`` as a column expression: struct(html, valid_utf8)."""
    p = as_column(payload)
    body = F.substring(p, payload_body_offset(p) + 1, F.length(p)).cast("string")
    return F.struct(F.make_valid_utf8(body).alias("html"), F.is_valid_utf8(body).alias("valid_utf8"))


SLICE_BYTES = 2 << 20      # of pages held as Python objects at a time


def scanned_in_slices(values: pa.Array, scan: Callable[[Any], dict | None]) -> pa.Array:
    """``scan`` applied to each value.  Pages are far larger as Python objects than in
    a column, so only those of one slice are held as such at a time."""
    rows = max(1, len(values) * SLICE_BYTES // max(1, values.nbytes))
    parts = [pa.array([scan(v) for v in values.slice(start, rows).to_pylist()], type=_PAGE_ARROW)
             for start in range(0, len(values), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=_PAGE_ARROW)


def page_of(payload: bytes | None) -> dict | None:
    decoded = decode_body(payload)
    return None if decoded is None else scan_page(decoded[0])


@F.arrow_udf(PAGE_TYPE)
def page_from_html(html: pa.Array) -> pa.Array:
    """Arrow UDF: title and links of each HTML document."""
    return scanned_in_slices(html, scan_page)


page_from_html = evaluated_once(page_from_html)


@F.arrow_udf(PAGE_TYPE)
def page_from_payload(payload: pa.Array) -> pa.Array:
    """Arrow UDF: decode and scan each HTTP payload in one pass."""
    return scanned_in_slices(payload, page_of)


page_from_payload = evaluated_once(page_from_payload)

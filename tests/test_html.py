"""Page scanning, HTTP payload decoding and entity decoding."""

import random

import pytest

from phrasemill.functions.entities import unescape_html4
from phrasemill.functions import html
from phrasemill.functions.html import body_offset, decode_body, decode_payload, payload_body_offset, scan_page
from phrasemill.functions.urls import resolve_url

# (html, texts the web job splits, texts the trusted job splits)
EXTRACTION = [
    ("<title>Shop | Shoes</title><a href=x>Sale: Boots - Men</a>",
     ["Shop | Shoes", "Sale: Boots - Men"], ["Sale: Boots - Men"]),
    ("<a href=x rel=NoFollow>Ad</a>", ["Ad"], []),
    ("<a href=x rel='nofollow noopener'>Ad</a>", ["Ad"], ["Ad"]),
    ("<a name=top>Top</a>", ["Top"], ["Top"]),
    ("<a href=x><img alt=Logo></a><a href=y> </a>", [], []),
    ("<A HREF=x>Big <b>sale</b>s</A>", ["Big sales"], ["Big sales"]),
    ("<a href=x title='a>b'>R&amp;amp;D</a>", ["R&amp;D"], ["R&amp;D"]),
    ("<a href=x>&raquo;</a>", ["»"], ["»"]),
    ("<a href=x>One<a href=y>Two</a>", ["One", "Two"], ["One", "Two"]),
    ("<a href=x>One<br>Two</a>", ["One Two"], ["One Two"]),
    ("<script>s='<a>x</a>'</script><!-- <a>y</a> -->", [], []),
    ("<title>A <b>x</b> &amp;amp;</title><title>Second</title>",
     ["A <b>x</b> &amp;"], []),
    ("<a href=x>open <div>block</div>tail", ["open block tail"], ["open block tail"]),
    ("<a href=x rel=' nofollow'>Kept</a><a href=x rel=NOFOLLOW>Gone</a>",
     ["Kept", "Gone"], ["Kept"]),
    ("<title>  \n  </title><a>&nbsp;x&nbsp;</a>", ["x"], ["x"]),
    ("<title>Open &amp; <a>no link", ["Open & <a>no link"], []),
    ("<textarea><title>No</title><a>no</a></textarea><a>yes</a>", ["yes"], ["yes"]),
    ("<a>One <textarea>R&amp;D <b></textarea></a><iframe><a>no</a></iframe>", ["One R&D <b>"], ["One R&D <b>"]),
    ("<a>in <xmp>&amp; <i>", ["in &amp; <i>"], ["in &amp; <i>"]),
    ("<script src=x /><a>no</a></script><a>yes</a>", ["yes"], ["yes"]),
    ("<!--><a>one</a>--><!---><a>two</a>-->", ["one", "two"], ["one", "two"]),
    ("<!-- x --!><a>one</a><!-- - -> > --><a>two</a>", ["one", "two"], ["one", "two"]),
    ("<!--><!----><a>one</a><!----!><a>two</a><!-- --- ><a>no</a>", ["one", "two"], ["one", "two"]),
    ("<a>one<!-- > -- ></a><a>no</a>\n", ["one"], ["one"]),
]


def _texts(page, trusted):
    out = [] if trusted or not page["title"] else [page["title"]]
    for a in page["anchors"]:
        if a["text"] == "":
            continue
        if trusted and (a["rel"] or "").lower() == "nofollow" and a["rel"] is not None:
            continue
        out.append(a["text"])
    return out


@pytest.mark.parametrize("html,web,trusted", EXTRACTION)
def test_scan_page(html, web, trusted):
    page = scan_page(html)
    assert _texts(page, False) == web
    assert _texts(page, True) == trusted


def test_link_attributes():
    page = scan_page("<a>x</a><a href='' rel>y</a><a href=a href=b rel=r rel=s>z</a>")
    assert [(a["href"], a["rel"]) for a in page["anchors"]] == [("", None), ("", ""), ("a", "r")]


@pytest.mark.parametrize("value,expected", [
    ("?a=1&copy=2", "?a=1&copy=2"),
    ("?a=1&copy2", "?a=1&copy2"),
    ("?a=1&copy;=2&amp;b", "?a=1©=2&b"),
    ("?a&amp", "?a&"),
    ("&#65;&#x42&unknown;", "AB&unknown;"),
])
def test_references_in_attributes(value, expected):
    for quote in ("'", '"', ""):
        assert scan_page(f"<a id=1 HREF = {quote}{value}{quote}>x</a>")["anchors"][0]["href"] == expected


def test_body_offset_and_decoding():
    assert body_offset(b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>") == 25
    assert body_offset(b"HTTP/1.1 200\n\nbody\r\n\r\n") == 14
    assert body_offset(b"HTTP/1.1 200 OK\r\nno end") == len(b"HTTP/1.1 200 OK\r\nno end")
    assert body_offset(b"<html>") == 0
    assert decode_body(b"HTTP/1.1 200\r\n\r\ncaf\xc3\xa9") == ("café", True)
    # a made-up Latin-1 body: the invalid byte becomes U+FFFD
    assert decode_body(b"caf\xe9 x") == ("caf� x", False)
    assert decode_body(b"\xf0\x9f\x98 z") == ("� z", False)


def test_payloads_are_decoded_alike_in_columns(spark):
    """Made-up payloads with broken headers and bytes that are no UTF-8."""
    rng = random.Random(1)
    pieces = [b"a", b"\r\n", b"\n", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc0\xaf", *(c.encode()[:n] for c in "é中😀" for n in (1, 2, 3, 4))]
    payloads = [b"HTTP/1.1 200\r\n" * rng.randrange(2) + b"".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(3000)]
    rows = spark.createDataFrame([(p,) for p in [*payloads, b"", None]], "payload binary")
    for r in rows.select("payload", payload_body_offset("payload").alias("at"), decode_payload("payload").alias("page")).collect():
        if r.payload is None:
            assert (r.at, r.page.html, r.page.valid_utf8) == (None, None, None)
        else:
            assert (r.at, *r.page) == (body_offset(r.payload), *decode_body(r.payload))


@pytest.mark.parametrize("text,expected", [
    ("R&amp;D", "R&D"),
    ("&amp;lt;", "&lt;"),
    ("&apos; &copy &copy; &#65;&#x42;&#X43;", "&apos; &copy © ABC"),
    ("&#128512; &#xZZ; & &unknown;", "\U0001F600 &#xZZ; & &unknown;"),
    ("&#99999999999; &#xD800;", "&#99999999999; &#xD800;"),
    ("no refs", "no refs"),
])
def test_unescape_html4(text, expected):
    assert unescape_html4(text) == expected


@pytest.mark.parametrize("base,href,expected", [
    ("http://H.example/a/b", "../c#frag", "http://h.example/c"),
    ("HTTP://h.example/", " /x?q=1 ", "http://h.example/x?q=1"),
    ("http://h.example/a", "mailto:x@y", None),
    ("http://h.example/a", "javascript:void(0)", None),
    ("http://h.example/a", "//Other.Example/p", "http://other.example/p"),
])
def test_resolve_url(base, href, expected):
    assert resolve_url(base, href) == expected


@pytest.mark.parametrize("href,expected", [
    ("g", "b/c/g"), ("./g", "b/c/g"), ("g/", "b/c/g/"), ("/g", "g"), ("?y", "b/c/d;p?y"), ("g?y", "b/c/g?y"),
    ("#s", "b/c/d;p?q"), ("g#s", "b/c/g"), (";x", "b/c/;x"), ("", "b/c/d;p?q"), (".", "b/c/"), ("./", "b/c/"),
    ("..", "b/"), ("../g", "b/g"), ("../..", ""), ("../../g", "g"), ("../../../g", "g"), ("/./g", "g"),
    ("/../g", "g"), ("g.", "b/c/g."), ("..g", "b/c/..g"), ("./../g", "b/g"), ("./g/.", "b/c/g/"),
    ("g/../h", "b/c/h"), ("g;x=1/../y", "b/c/y"), ("g?y/../x", "b/c/g?y/../x"), ("g//h", "b/c/g//h"), ("?", "b/c/d;p?"),
])
def test_reference_resolution(href, expected):
    """The examples of RFC 3986, section 5.4, without fragments."""
    assert resolve_url("http://a/b/c/d;p?q", href) == "http://a/" + expected


def test_links_with_a_scheme_or_host():
    assert resolve_url("http://a/b", "//g") == "http://g"
    assert resolve_url("http://a", "g") == "http://a/g"
    assert resolve_url("http://a/b", "http://g/x/../y") == "http://g/y"
    assert resolve_url("http://a/b", "http:g") is None


def test_normalize_url(spark):
    from phrasemill.functions.urls import normalize_url
    rows = [("HTTP://WWW.Example.TEST/Path?Q=1#F",), ("https://h.example",), ("no scheme",)]
    got = [r.n for r in spark.createDataFrame(rows, "u string")
           .select(normalize_url("u").alias("n")).collect()]
    assert got == ["http://www.example.test/Path?Q=1#F", "https://h.example", "no scheme"]


def test_pages_scanned_in_slices(monkeypatch):
    import pyarrow as pa
    pages = [None, b"", *(b"<title>%d</title><a href=x>%d</a>" % (n, n) for n in range(50))]
    whole = html.scanned_in_slices(pa.array(pages), html.page_of)
    monkeypatch.setattr(html, "SLICE_BYTES", 100)
    assert html.scanned_in_slices(pa.array(pages), html.page_of) == whole
    assert whole.to_pylist() == [html.page_of(page) for page in pages]
    assert len(html.scanned_in_slices(pa.array([], pa.binary()), html.page_of)) == 0

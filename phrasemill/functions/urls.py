"""URL helpers: hosts and sites as column expressions, link resolution in Python.

Host extraction is a pair of regexes evaluated in the JVM.  Resolving a link
against its page's URL follows RFC 3986 reference resolution, which has no
built-in Spark expression, so it is an Arrow UDF over batches of
(base, href) pairs.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasemill.functions.columns import as_column, evaluated_once
from phrasemill.functions.text import ascii_lower


def host_of(uri="target_uri") -> Column:
    """The host of a URI: after '://' up to '/', '?', '#' or the end, without
    'user@' or ':port', ASCII lower-cased; null when there is no '://'."""
    u = as_column(uri)
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[^:\]]*$", "")
    return F.when(u.contains("://"), ascii_lower(host))


def site_of(url="click_url") -> Column:
    """The site of a clicked URL: after the first '://' (or from the start when
    absent) up to '/', '?', '#', ':' or the end, ASCII lower-cased."""
    u = as_column(url)
    pos = F.instr(u, "://")
    after = F.when(pos > 0, u.substr(pos + 3, F.lit(1 << 30))).otherwise(u)
    return ascii_lower(F.regexp_extract(after, r"^[^/?#:]*", 0))


_ASCII_WS = " \t\n\r\f"
_LINE_BREAKS = str.maketrans("", "", "\t\n\r")
# Scheme, authority, path and query; the fragment is left out.
_URL_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")


def without_dot_segments(path: str) -> str:
    """An absolute path with its '.' and '..' segments applied."""
    kept = []
    for segment in path.split("/"):
        if segment == ".." and len(kept) > 1:
            kept.pop()
        elif segment not in (".", ".."):
            kept.append(segment)
    if path.endswith(("/.", "/..")):
        kept.append("")
    return "/".join(kept)


def resolve_url(base: str | None, href: str | None) -> str | None:
    """Resolve ``href`` against ``base`` (RFC 3986), drop the fragment and
    lower-case scheme and host; None unless the result is http(s)."""
    if base is None or href is None:
        return None
    scheme, authority, path, query = _URL_PARTS.match(href.strip(_ASCII_WS).translate(_LINE_BREAKS)).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query = _URL_PARTS.match(base.strip(_ASCII_WS)).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                path = (base_path.rpartition("/")[0] if base_path else "") + "/" + path
    if (scheme or "").lower() not in ("http", "https") or not authority:
        return None
    userinfo, at, host = authority.rpartition("@")
    if not host or ("[" in host) != ("]" in host):
        return None
    return "".join((scheme.lower(), "://", userinfo, at, host.translate(_UPPER_TO_LOWER),
                    without_dot_segments(path), "" if query is None else f"?{query}"))


_UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@F.arrow_udf(T.StringType())
def resolve_link(base: pa.Array, href: pa.Array) -> pa.Array:
    """Arrow UDF: absolute http(s) target of each (page URL, href) pair."""
    return pa.array([resolve_url(b, h) for b, h in zip(base.to_pylist(), href.to_pylist())],
                    type=pa.string())


resolve_link = evaluated_once(resolve_link)


def normalize_url(uri) -> Column:
    """A page URL with scheme and host (the authority) ASCII lower-cased and
    everything else kept; a URL without '://' is kept as it is."""
    u = as_column(uri)
    pos = F.instr(u, "://")
    scheme = F.substring_index(u, "://", 1)
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    rest = F.regexp_extract(u, r"(?s)://[^/?#]*(.*)$", 1)
    return F.when(pos > 0, F.concat(ascii_lower(scheme), F.lit("://"), ascii_lower(authority),
                                    rest)).otherwise(u)

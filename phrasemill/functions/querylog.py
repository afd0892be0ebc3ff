"""Column expressions over search-log fields.

A search log arrives as tab-separated text split into five string fields:
``anon_id``, ``query``, ``query_time``, ``item_rank`` and ``click_url``.
Nothing here parses with Python; every test is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions.columns import as_column

# The split between training and held-out data: users whose numeric ID has
# remainder 99 by 100 are held out, training uses times before the cutoff and
# held-out data times after it, both compared as text.
HELD_OUT_BUCKET = 99
BUCKETS = 100
CUTOFF = "2006-05-09"

VALID_ID = r"\A[+-]?[0-9]+\z"
STRICT_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Characters a Java '.' refuses to match: LF, CR, NEL, LS and PS.
LINE_TERMINATORS = "[\\n\\r\\u0085\\u2028\\u2029]"


def is_valid_id(anon_id="anon_id") -> Column:
    """An optional sign then ASCII digits, with a value that fits 32 bits."""
    c = as_column(anon_id)
    return F.coalesce(c.rlike(VALID_ID) & c.try_cast("int").isNotNull(), F.lit(False))


def user_id(anon_id="anon_id") -> Column:
    """The 32-bit user number, or null when the ID is not valid."""
    c = as_column(anon_id)
    return F.when(is_valid_id(c), c.try_cast("int"))


def bucket_remainder(anon_id="anon_id") -> Column:
    """The ID's remainder by 100, carrying the sign of the ID (-1 gives -1)."""
    return user_id(anon_id) % F.lit(BUCKETS)


def is_held_out_user(anon_id="anon_id") -> Column:
    return F.coalesce(bucket_remainder(anon_id) == HELD_OUT_BUCKET, F.lit(False))


def has_three_fields(query_time="query_time") -> Column:
    """A line had at least three fields when its time field is present."""
    c = as_column(query_time)
    return F.coalesce(c != "", F.lit(False))


def is_empty_or_null(c) -> Column:
    c = as_column(c)
    return c.isNull() | (c == "")


def is_unclicked(item_rank="item_rank", click_url="click_url") -> Column:
    """A search without a click: both click fields missing or empty."""
    return is_empty_or_null(item_rank) & is_empty_or_null(click_url)


def is_click(item_rank="item_rank", click_url="click_url") -> Column:
    """A click on a result: both click fields present and non-empty."""
    return ~is_empty_or_null(item_rank) & ~is_empty_or_null(click_url)


def is_textual(query="query") -> Column:
    """A usable textual query rather than a URL, a number or one character.

    At least two characters, at least one ASCII lower-case letter, no '.'
    directly before such a letter, and no line terminator.
    """
    q = as_column(query)
    return F.coalesce(
        (F.length(q) >= 2)
        & q.rlike("[a-z]")
        & ~q.rlike(r"\.[a-z]")
        & ~q.rlike(LINE_TERMINATORS),
        F.lit(False))


def split_label(anon_id="anon_id", query_time="query_time",
                cutoff: str = CUTOFF) -> Column:
    """'train', 'test' or null for one log line.

    Training lines come from users outside the held-out bucket before the
    cutoff; held-out lines from bucket users after it.  Times are compared as
    text, so every time on the cutoff day itself sorts after the bare date and
    counts as held-out time.
    """
    t = as_column(query_time)
    held = bucket_remainder(anon_id) == HELD_OUT_BUCKET
    ok = has_three_fields(t) & is_valid_id(anon_id)
    return (F.when(ok & ~held & (t < F.lit(cutoff)), F.lit("train"))
            .when(ok & held & (t > F.lit(cutoff)), F.lit("test")))


def parse_time(query_time="query_time") -> Column:
    """The time as a UTC timestamp when it is exactly a real
    'YYYY-MM-DD HH:MM:SS' (or with 'T' for the space); else null."""
    t = as_column(query_time)
    normal = F.concat(F.regexp_replace(t, "T", " "), F.lit("Z"))
    return F.when(t.rlike(STRICT_TIME),
                  F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ssX")))


def query_day(query_time="query_time") -> Column:
    """The UTC calendar day of a well-formed time (its first ten characters)."""
    return F.to_date(F.substring(as_column(query_time), 1, 10))


def sample_draw(text, seed: int, scale: int) -> Column:
    """A uniform draw in [0, scale) fixed by the seed and the text alone.

    A hash makes the draw repeatable under retries and independent of
    partitioning, unlike a per-task random generator.
    """
    return F.pmod(F.xxhash64(F.lit(f"sample:{seed}"), as_column(text)), F.lit(scale))

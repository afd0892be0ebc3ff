"""Analyses of the search log: audit, sessions, clicks, users, terms,
completions.

Most analyses use the *well-formed* lines: a valid 32-bit user ID and a time
that is exactly 'YYYY-MM-DD HH:MM:SS' (or with 'T') naming a real UTC time.
Every per-user ordering goes through ``operators.timeline`` so that an
automated user with a tenth of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.querylog import (STRICT_TIME, has_three_fields, is_click, is_empty_or_null,
                                           is_textual, is_unclicked, is_valid_id,
                                           parse_time, query_day, user_id)
from phrasemill.functions.text import normalize_phrase, split_terms
from phrasemill.functions.urls import site_of
from phrasemill.operators.sketches import LG_K, approx_distinct
from phrasemill.operators.timeline import with_recent_previous, with_running_count
from phrasemill.plans.querylog import COUNTED_QUERIES_SQL, counted_queries, query_count_rows

SESSION_GAP_SECONDS = 30 * 60
LOG_FIELDS = ["anon_id", "query", "query_time", "item_rank", "click_url"]


def query_log_audit(log: DataFrame) -> DataFrame:
    """Damaged lines with the first reason that applies (a quarantine)."""
    others_null = (F.col("query").isNull() & F.col("query_time").isNull()
                   & F.col("item_rank").isNull() & F.col("click_url").isNull())
    real_time = parse_time("query_time").isNotNull()
    exact_time = F.col("query_time").rlike(STRICT_TIME) & (F.substring("query_time", 11, 1) == " ")
    one_click_field = is_empty_or_null("item_rank") != is_empty_or_null("click_url")
    reason = (F.when((F.col("anon_id") == "") & others_null, "empty")
              .when(F.col("anon_id") == "AnonID", "header")
              .when(~has_three_fields("query_time"), "short")
              .when(~is_valid_id("anon_id"), "bad_id")
              .when(~F.coalesce(exact_time & real_time, F.lit(False)), "bad_time")
              .when(one_click_field, "half_click"))
    return log.select(*LOG_FIELDS, reason.alias("reason")).where(F.col("reason").isNotNull())


def well_formed(log: DataFrame) -> DataFrame:
    """Lines with a valid user ID and a real time, with parsed columns."""
    ts = parse_time("query_time")
    return (log.select(user_id("anon_id").alias("user_id"), ts.alias("ts"), "query",
                       "query_time", "item_rank", "click_url",
                       is_click().alias("is_click"), is_unclicked().alias("is_search"))
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))


def _sessionized(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                 then_by: list | None = None, carry: list[str] | None = None) -> DataFrame:
    """Well-formed lines with ``session_no`` (1-based per user).

    A line starts a session when the user's previous line is more than the
    gap earlier; only predecessors within the gap matter, so they are found
    inside (user, hour) chunks (see ``operators.timeline``).  Lines of one
    time are ordered by ``then_by``.  ``prev_session_no`` is the session of the
    previous line; within one session, ``prev_<c>`` has that line's value of
    each ``carry`` column.
    """
    prev = with_recent_previous(well_formed(log), ["user_id"], "ts", gap_seconds,
                                ["ts", *(then_by or [])], ["ts", *(carry or [])])
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    starts = prev.withColumn("_start", F.col("prev_ts").isNull() | (gap > gap_seconds * 1_000_000))
    numbered = with_running_count(starts, ["user_id"], "_chunk", ["ts"], "_start", "session_no")
    return numbered.withColumn("prev_session_no", F.col("session_no") - F.col("_start").cast("int")) \
        .drop("prev_ts", "_start", "_chunk")


def query_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user session (a gap above 30 minutes starts a new one)."""
    return (_sessionized(log, gap_seconds)
            .groupBy("user_id", "session_no").agg(
                F.min("ts").alias("start_time"), F.max("ts").alias("end_time"),
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("is_click"), 1)).alias("clicks"),
                F.countDistinct("query").alias("distinct_queries"))
            .select(F.col("user_id").cast("int").alias("user_id"),
                    F.col("session_no").cast("int").alias("session_no"),
                    "start_time", "end_time", "lines", "clicks", "distinct_queries"))


def query_reformulations(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Counts of one query followed by a different one in the same session.

    Searches are the distinct (time, query) pairs of a session, ordered by
    time, then text, a line without query text sorting last; such a line
    breaks the chain, since it matches no text on either side.
    """
    # Lines of one search follow each other, so only its first has another query before it.
    lines = _sessionized(log, gap_seconds, [F.col("query").asc_nulls_last()], ["query"])
    moves = lines.where((F.col("prev_session_no") == F.col("session_no"))
                        & (F.col("prev_query") != F.col("query")))
    return moves.groupBy(F.col("prev_query").alias("from_query"),
                         F.col("query").alias("to_query")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users"))


def query_click_through(log: DataFrame) -> DataFrame:
    """Per exact query text: lines, click lines and their share."""
    return (well_formed(log).where(F.col("query").isNotNull()).groupBy("query").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_click"), 1)).alias("click_lines"))
        .withColumn("click_share", F.col("click_lines") / F.col("lines")))


def distinct_users_per_query(log: DataFrame) -> DataFrame:
    """Per exact query text: distinct users and lines."""
    return well_formed(log).where(F.col("query").isNotNull()).groupBy("query").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("lines"))


def user_activity_profile(log: DataFrame) -> DataFrame:
    """Per user: lines, searches, clicks, distinct queries, span and days."""
    rows = well_formed(log)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_search"), 1)).alias("searches"),
        F.count(F.when(F.col("is_click"), 1)).alias("clicks"),
        F.countDistinct("query").alias("distinct_queries"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"),
        F.countDistinct(query_day("query_time")).alias("active_days"),
    ).withColumn("held_out", (F.col("user_id") % 100) == 99) \
        .withColumn("user_id", F.col("user_id").cast("int"))


def weekday_hour_profile(log: DataFrame) -> DataFrame:
    """Lines and clicks by day of week (1 = Monday) and hour of day."""
    ts = parse_time("query_time")
    rows = log.select(ts.alias("ts"), is_click().alias("is_click"),
                      "query_time").where(F.col("ts").isNotNull())
    return rows.groupBy(
        (F.weekday(query_day("query_time")) + 1).cast("int").alias("weekday"),
        F.substring("query_time", 12, 2).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("is_click"), 1)).alias("clicks"))


def daily_query_lines(log: DataFrame) -> DataFrame:
    """Lines per (day, textual unclicked query) of well-formed lines."""
    rows = well_formed(log).where(F.col("is_search") & is_textual("query"))
    return rows.groupBy(query_day("query_time").alias("day"), "query") \
        .agg(F.count(F.lit(1)).alias("lines"))


def query_length_histogram(log: DataFrame) -> DataFrame:
    """Searches by number of terms: lines and distinct queries."""
    from phrasemill.functions.text import count_terms
    rows = well_formed(log).where(F.col("is_search") & F.col("query").isNotNull())
    return rows.groupBy(count_terms("query").cast("int").alias("terms")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("query").alias("distinct_queries"))


def _train_query_issues(log: DataFrame) -> DataFrame:
    return counted_queries(log, "train").groupBy("query").agg(F.count(F.lit(1)).alias("n"))


def query_term_counts(log: DataFrame) -> DataFrame:
    """Lower-cased terms of training queries weighted by issue count."""
    terms = _train_query_issues(log).select(
        "query", "n", F.explode(split_terms(F.lower("query"))).alias("term"))
    per_query = terms.groupBy("term", "query").agg(F.sum("n").alias("c"))
    return per_query.groupBy("term").agg(F.sum("c").cast("long").alias("cnt"),
                                         F.count(F.lit(1)).alias("queries"))


def query_bigram_counts(log: DataFrame, min_count: int = 2) -> DataFrame:
    """Adjacent term pairs of training queries weighted by issue count."""
    issued = _train_query_issues(log).withColumn("t", split_terms(F.lower("query")))
    n = F.size("t")
    pairs = F.when(n >= 2, F.zip_with(F.slice("t", 1, n - 1), F.slice("t", 2, n - 1),
                                      lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    exploded = issued.select("n", F.explode(pairs).alias("p"))
    return (exploded.groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b"))
            .agg(F.sum("n").cast("long").alias("cnt")).where(F.col("cnt") >= min_count))


def novel_heldout_queries(log: DataFrame) -> DataFrame:
    """Held-out queries never issued in training (exact text)."""
    held = query_count_rows(log, "test")
    train = query_count_rows(log, "train").select("text")
    return held.join(train, "text", "left_anti").select("text", "cnt")


def mean_reciprocal_rank(items: DataFrame, lists: DataFrame, prefix_len: int = 3) -> DataFrame:
    """MRR of test items (text, weight) against completion lists."""
    tests = items.where(F.length("text") >= prefix_len) \
        .withColumn("prefix", F.substring("text", 1, prefix_len))
    hits = tests.join(lists.select("prefix", "text", "rank"), ["prefix", "text"], "left")
    rr = F.coalesce(1.0 / F.col("rank"), F.lit(0.0))
    return hits.agg(F.count(F.lit(1)).alias("queries"),
                    F.avg(rr).alias("mrr"),
                    (F.sum(rr * F.col("weight")) / F.sum("weight")).alias("weighted_mrr"))


def cleaned_heldout_items(log: DataFrame) -> DataFrame:
    """Held-out queries cleaned like phrases, weighted by their counts."""
    held = query_count_rows(log, "test")
    return held.groupBy(normalize_phrase("text").alias("text")).agg(
        F.sum("cnt").alias("weight"))


def approx_distinct_users_per_day(log: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct users per day (HLL sketch) and exact lines."""
    return well_formed(log).groupBy(query_day("query_time").alias("day")).agg(
        approx_distinct("user_id", lg_k).alias("users"),
        F.count(F.lit(1)).cast("double").alias("lines"))


# -- reference SQL ----------------------------------------------------------
# DuckDB statements over views named after the input tables, stating what
# the jobs above return; the tests compare each job with its statement.

# Reference SQL (DuckDB): search-log lines with a valid 32-bit user ID and a
# real, exactly formatted time, with parsed user, timestamp and click flags.
WELL_FORMED_LINES_SQL = r"""
well_formed AS (
  SELECT CAST(anon_id AS INTEGER) AS user_id,
         strptime(replace(query_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CAST(substr(query_time, 1, 10) AS DATE) AS day,
         query, query_time, item_rank, click_url,
         (coalesce(item_rank, '') <> '' AND coalesce(click_url, '') <> '') AS is_click,
         (coalesce(item_rank, '') = '' AND coalesce(click_url, '') = '') AS is_search
  FROM query_log
  WHERE regexp_full_match(anon_id, '[+-]?[0-9]+')
    AND TRY_CAST(anon_id AS INTEGER) IS NOT NULL
    AND regexp_full_match(query_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(replace(query_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

# Reference SQL (DuckDB): the site of a clicked URL.
CLICK_SITE_SQL = (r"lower(regexp_extract(CASE WHEN position('://' IN click_url) > 0 "
                 r"THEN substr(click_url, position('://' IN click_url) + 3) ELSE click_url END, "
                 r"'^[^/?#:]*', 0))")

NOVEL_HELDOUT_QUERIES_SQL = f"""WITH {COUNTED_QUERIES_SQL}
        SELECT text, cnt FROM test WHERE text NOT IN (SELECT text FROM train)"""

QUERY_CLICK_THROUGH_SQL = f"""WITH {WELL_FORMED_LINES_SQL}
        SELECT query, count(*) AS lines, count(*) FILTER (WHERE is_click) AS click_lines,
               count(*) FILTER (WHERE is_click) / count(*) AS click_share
        FROM well_formed WHERE query IS NOT NULL GROUP BY query"""

DISTINCT_USERS_PER_QUERY_SQL = f"""WITH {WELL_FORMED_LINES_SQL}
        SELECT query, count(DISTINCT user_id) AS users, count(*) AS lines
        FROM well_formed WHERE query IS NOT NULL GROUP BY query"""

USER_ACTIVITY_PROFILE_SQL = f"""WITH {WELL_FORMED_LINES_SQL}
        SELECT user_id, count(*) AS lines,
               count(*) FILTER (WHERE is_search) AS searches,
               count(*) FILTER (WHERE is_click) AS clicks,
               count(DISTINCT query) AS distinct_queries,
               min(ts) AS first_time, max(ts) AS last_time,
               count(DISTINCT day) AS active_days,
               user_id % 100 = 99 AS held_out
        FROM well_formed GROUP BY user_id"""

WEEKDAY_HOUR_PROFILE_SQL = r"""
        SELECT CAST(isodow(CAST(substr(query_time, 1, 10) AS DATE)) AS INTEGER) AS weekday,
               CAST(substr(query_time, 12, 2) AS INTEGER) AS hour,
               count(*) AS lines,
               count(*) FILTER (WHERE coalesce(item_rank, '') <> ''
                                  AND coalesce(click_url, '') <> '') AS clicks
        FROM query_log
        WHERE regexp_full_match(query_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(replace(query_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
        GROUP BY 1, 2"""

DAILY_TOP_QUERIES_SQL = f"""WITH {WELL_FORMED_LINES_SQL},
        lines AS (
          SELECT day, query, count(*) AS lines FROM well_formed
          WHERE is_search AND length(query) >= 2 AND regexp_matches(query, '[a-z]')
            AND NOT regexp_matches(query, '\\.[a-z]')
            AND NOT regexp_matches(query, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]')
          GROUP BY day, query),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY day ORDER BY lines DESC, query) AS rank
          FROM lines)
        SELECT day, CAST(rank AS INTEGER) AS rank, query, lines FROM ranked WHERE rank <= 10"""

QUERY_LENGTH_HISTOGRAM_SQL = f"""WITH {WELL_FORMED_LINES_SQL}
        SELECT CAST(len(regexp_extract_all(query, '[^ \\t]+')) AS INTEGER) AS terms,
               count(*) AS lines, count(DISTINCT query) AS distinct_queries
        FROM well_formed WHERE is_search AND query IS NOT NULL GROUP BY 1"""

QUERY_TERM_COUNTS_SQL = f"""WITH {COUNTED_QUERIES_SQL},
        issued AS (SELECT query, count(*) AS n FROM counted WHERE mode = 'train' GROUP BY query),
        terms AS (SELECT query, n, unnest(regexp_extract_all(lower(query), '[^ \\t]+')) AS term
                  FROM issued),
        per_query AS (SELECT term, query, sum(n) AS c FROM terms GROUP BY term, query)
        SELECT term, sum(c) AS cnt, count(*) AS queries FROM per_query GROUP BY term"""

QUERY_BIGRAM_COUNTS_SQL = f"""WITH {COUNTED_QUERIES_SQL},
        issued AS (SELECT query, count(*) AS n,
                          regexp_extract_all(lower(query), '[^ \\t]+') AS t
                   FROM counted WHERE mode = 'train' GROUP BY query),
        pairs AS (SELECT t[i] AS term_a, t[i + 1] AS term_b, n
                  FROM issued, range(1, len(t)) AS r(i))
        SELECT term_a, term_b, sum(n) AS cnt FROM pairs GROUP BY 1, 2 HAVING sum(n) >= 2"""

QUERY_PREFIX_COMPLETIONS_SQL = f"""WITH {COUNTED_QUERIES_SQL},
        prefixes AS (SELECT DISTINCT substr(text, 1, n) AS prefix, text, cnt
                     FROM train, range(1, 5) AS r(n)),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, text) AS rank
                   FROM prefixes)
        SELECT prefix, CAST(rank AS INTEGER) AS rank, text, cnt FROM ranked WHERE rank <= 10"""

COMPLETION_MRR_SQL = f"""WITH {COUNTED_QUERIES_SQL},
        lists AS (
          SELECT * FROM (
            SELECT substr(text, 1, 3) AS prefix, text,
                   row_number() OVER (PARTITION BY substr(text, 1, 3) ORDER BY cnt DESC, text) AS rank
            FROM train WHERE length(text) >= 3)
          WHERE rank <= 10),
        items AS (SELECT t.text, t.cnt, l.rank FROM test t
                  LEFT JOIN lists l ON l.prefix = substr(t.text, 1, 3) AND l.text = t.text
                  WHERE length(t.text) >= 3)
        SELECT count(*) AS queries, avg(coalesce(1.0 / rank, 0.0)) AS mrr,
               sum(coalesce(1.0 / rank, 0.0) * cnt) / sum(cnt) AS weighted_mrr
        FROM items"""

# The same scores for every prefix length from 1 to 5 code points.
COMPLETION_MRR_BY_PREFIX_LENGTH_SQL = f"""WITH {COUNTED_QUERIES_SQL},
        prefixes AS (SELECT DISTINCT substr(text, 1, n) AS prefix, text, cnt
                     FROM train, range(1, 6) AS r(n)),
        lists AS (
          SELECT * FROM (
            SELECT prefix, text,
                   row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, text) AS rank
            FROM prefixes)
          WHERE rank <= 10),
        items AS (SELECT r.n AS prefix_len, t.text, t.cnt, l.rank
                  FROM test t CROSS JOIN range(1, 6) AS r(n)
                  LEFT JOIN lists l ON l.prefix = substr(t.text, 1, r.n) AND l.text = t.text
                  WHERE length(t.text) >= r.n)
        SELECT CAST(prefix_len AS INTEGER) AS prefix_len, count(*) AS queries,
               avg(coalesce(1.0 / rank, 0.0)) AS mrr,
               sum(coalesce(1.0 / rank, 0.0) * cnt) / sum(cnt) AS weighted_mrr
        FROM items GROUP BY prefix_len"""

QUERY_SESSIONS_SQL = f"""WITH {WELL_FORMED_LINES_SQL},
        gaps AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM well_formed),
        starts AS (SELECT *, CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800
                                  THEN 1 ELSE 0 END AS start FROM gaps),
        numbered AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                               AS session_no FROM starts)
        SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_time,
               max(ts) AS end_time, count(*) AS lines,
               count(*) FILTER (WHERE is_click) AS clicks,
               count(DISTINCT query) AS distinct_queries
        FROM numbered GROUP BY user_id, session_no"""

QUERY_REFORMULATIONS_SQL = f"""WITH {WELL_FORMED_LINES_SQL},
        gaps AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM well_formed),
        starts AS (SELECT *, CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800
                                  THEN 1 ELSE 0 END AS start FROM gaps),
        numbered AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                               AS session_no FROM starts),
        searches AS (SELECT DISTINCT user_id, session_no, ts, query FROM numbered),
        moves AS (SELECT user_id, query AS to_query,
                         lag(query) OVER (PARTITION BY user_id, session_no ORDER BY ts, query)
                           AS from_query
                  FROM searches)
        SELECT from_query, to_query, count(*) AS transitions, count(DISTINCT user_id) AS users
        FROM moves WHERE from_query IS NOT NULL AND from_query <> to_query GROUP BY 1, 2"""

TOP_CLICKED_HOSTS_PER_QUERY_SQL = f"""WITH {WELL_FORMED_LINES_SQL},
        clicks AS (SELECT query, {CLICK_SITE_SQL} AS site, count(*) AS clicks FROM well_formed
                   WHERE is_click AND query IS NOT NULL GROUP BY 1, 2),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY clicks DESC, site)
                             AS rank FROM clicks)
        SELECT query, CAST(rank AS INTEGER) AS rank, site, clicks FROM ranked WHERE rank <= 3"""

QUERY_LOG_AUDIT_SQL = r"""
        SELECT anon_id, query, query_time, item_rank, click_url, reason FROM (
          SELECT *, CASE
            WHEN anon_id = '' AND query IS NULL AND query_time IS NULL AND item_rank IS NULL
                 AND click_url IS NULL THEN 'empty'
            WHEN anon_id = 'AnonID' THEN 'header'
            WHEN coalesce(query_time, '') = '' THEN 'short'
            WHEN NOT (regexp_full_match(anon_id, '[+-]?[0-9]+')
                      AND TRY_CAST(anon_id AS INTEGER) IS NOT NULL) THEN 'bad_id'
            WHEN NOT (regexp_full_match(query_time,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime(replace(query_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')
                          IS NOT NULL) THEN 'bad_time'
            WHEN (coalesce(item_rank, '') = '') <> (coalesce(click_url, '') = '') THEN 'half_click'
          END AS reason FROM query_log)
        WHERE reason IS NOT NULL"""

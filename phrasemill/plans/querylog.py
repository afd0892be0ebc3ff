"""The search-log pipelines: training and held-out query counts.

Lines of users outside the held-out bucket issued before the cutoff form the
training set; lines of bucket users after it the held-out set.  Only searches
without a click and with a textual query (not a URL, number or single
character) count.  The held-out counts can be thinned by frequency with a
seeded, repeatable draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.querylog import (CUTOFF, has_three_fields, is_textual, is_unclicked,
                                           sample_draw, split_label)
from phrasemill.operators.phrases import as_count_table

MODES = ("train", "test")
SAMPLE_SCALE = 25
DEFAULT_SEED = 42


def holdout_split(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Lines assigned to 'train' or 'test' (column ``split``); others dropped."""
    return (log.withColumn("split", split_label("anon_id", "query_time", cutoff))
            .where(F.col("split").isNotNull()))


def unclicked_events(log: DataFrame) -> DataFrame:
    """Lines with at least three fields that record a search without a click."""
    return log.where(has_three_fields("query_time") & is_unclicked())


def textual_queries(log: DataFrame) -> DataFrame:
    """Each distinct query text with whether it is a usable textual query."""
    return (log.where(F.col("query").isNotNull()).select("query").distinct()
            .withColumn("textual", is_textual("query")))


def counted_queries(log: DataFrame, mode: str, cutoff: str = CUTOFF) -> DataFrame:
    """The lines one mode counts: its split, unclicked and textual."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    rows = log.where((split_label("anon_id", "query_time", cutoff) == mode)
                     & is_unclicked() & is_textual("query"))
    return rows


def query_count_rows(log: DataFrame, mode: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(cnt, text)`` of the queries one mode counts, in no order.

    Jobs that join or aggregate the counts further take these rows, so no
    global sort (a range shuffle and a sort) runs for an order they drop.
    """
    return (counted_queries(log, mode, cutoff).groupBy("query")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("cnt", F.col("query").alias("text")))


def query_counts(log: DataFrame, mode: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(cnt, text)`` of the queries one mode counts, largest count first."""
    return as_count_table(query_count_rows(log, mode, cutoff))


def train_query_counts(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return query_counts(log, "train", cutoff)


def heldout_query_counts_full(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return query_counts(log, "test", cutoff)


def sample_by_count(counts: DataFrame, seed: int = DEFAULT_SEED,
                    scale: int = SAMPLE_SCALE) -> DataFrame:
    """Keep each row with probability min(cnt, scale)/scale; the draw depends
    only on the seed and the text, so reruns give the same rows."""
    return counts.where(sample_draw("text", seed, scale) < F.col("cnt"))


def heldout_query_counts(log: DataFrame, seed: int = DEFAULT_SEED,
                         scale: int = SAMPLE_SCALE, cutoff: str = CUTOFF) -> DataFrame:
    """Held-out query counts thinned by frequency, counts unchanged."""
    return sample_by_count(heldout_query_counts_full(log, cutoff), seed, scale)


# -- reference SQL ----------------------------------------------------------
# DuckDB statements over views named after the input tables, stating what
# the jobs above return; the tests compare each job with its statement.

# Reference SQL (DuckDB): the lines each mode of the query-count job counts,
# and the resulting train and test count tables.
COUNTED_QUERIES_SQL = r"""
counted AS (
  SELECT query,
         CASE WHEN CAST(anon_id AS INTEGER) % 100 <> 99 AND query_time < '2006-05-09' THEN 'train'
              WHEN CAST(anon_id AS INTEGER) % 100 = 99 AND query_time > '2006-05-09' THEN 'test'
         END AS mode
  FROM query_log
  WHERE coalesce(query_time, '') <> ''
    AND regexp_full_match(anon_id, '[+-]?[0-9]+')
    AND TRY_CAST(anon_id AS INTEGER) IS NOT NULL
    AND coalesce(item_rank, '') = '' AND coalesce(click_url, '') = ''
    AND length(query) >= 2
    AND regexp_matches(query, '[a-z]')
    AND NOT regexp_matches(query, '\.[a-z]')
    AND NOT regexp_matches(query, '[\n\r\x{85}\x{2028}\x{2029}]')
),
train AS (SELECT query AS text, count(*) AS cnt FROM counted WHERE mode = 'train' GROUP BY query),
test AS (SELECT query AS text, count(*) AS cnt FROM counted WHERE mode = 'test' GROUP BY query)"""

TRAIN_QUERY_COUNTS_SQL = f"WITH {COUNTED_QUERIES_SQL} SELECT cnt, text FROM train"

HELDOUT_QUERY_COUNTS_FULL_SQL = f"WITH {COUNTED_QUERIES_SQL} SELECT cnt, text FROM test"

HOLDOUT_SPLIT_SQL = r"""
        SELECT anon_id, query, query_time, item_rank, click_url, split FROM (
          SELECT *, CASE
            WHEN CAST(anon_id AS INTEGER) % 100 <> 99 AND query_time < '2006-05-09' THEN 'train'
            WHEN CAST(anon_id AS INTEGER) % 100 = 99 AND query_time > '2006-05-09' THEN 'test'
          END AS split
          FROM query_log
          WHERE coalesce(query_time, '') <> ''
            AND regexp_full_match(anon_id, '[+-]?[0-9]+')
            AND TRY_CAST(anon_id AS INTEGER) IS NOT NULL)
        WHERE split IS NOT NULL"""

UNCLICKED_EVENTS_SQL = r"""
        SELECT anon_id, query, query_time FROM query_log
        WHERE coalesce(query_time, '') <> ''
          AND coalesce(item_rank, '') = '' AND coalesce(click_url, '') = ''"""

TEXTUAL_QUERIES_SQL = r"""
        SELECT query, (length(query) >= 2 AND regexp_matches(query, '[a-z]')
                       AND NOT regexp_matches(query, '\.[a-z]')
                       AND NOT regexp_matches(query, '[\n\r\x{85}\x{2028}\x{2029}]')) AS textual
        FROM (SELECT DISTINCT query FROM query_log WHERE query IS NOT NULL)"""

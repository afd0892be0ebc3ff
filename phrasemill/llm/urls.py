"""URL filtering: host rules first, then a weighted vocabulary.

Rules allow or block a host with its subdomains below a path.  URLs that no
rule fits are searched for all vocabulary terms in one pass of an
Aho-Corasick automaton.  A term counts only where no letter or digit touches
it.  One strict term is enough to block a URL; soft terms block it when
several different ones occur.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFT_HITS = 2

# Terms that hardly ever occur in the address of a page worth training on.
STRICT_TERMS = ("adult", "casino", "escort", "escorts", "hentai", "jackpot", "lolita", "malware",
                "nsfw", "phishing", "poker", "porn", "porno", "roulette", "sportsbook", "torrent",
                "viagra", "warez", "webcam-girls", "xxx")
# Terms that are suspect in company only.
SOFT_TERMS = ("ads", "affiliate", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon",
              "crack", "dating", "deal", "deals", "discount", "download", "earn", "farm", "free",
              "hot", "keygen", "loan", "loans", "lottery", "money", "nude", "offer", "pharmacy",
              "pill", "pills", "prize", "promo", "replica", "seo", "serial", "sex", "sexy", "slots",
              "spam", "track", "tracker", "win", "winner")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without a host or path."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/es/`` fits that host and its subdomains when
    the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def vocabulary_hits(url: Column, strict: tuple[str, ...] = STRICT_TERMS,
                    soft: tuple[str, ...] = SOFT_TERMS) -> Column:
    """How many different strict and soft terms a URL contains: struct(strict, soft)."""

    @F.pandas_udf("strict int, soft int")
    def counted(urls: pd.Series) -> pd.DataFrame:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for kind, words in enumerate((strict, soft)):
            for word in words:
                terms.add_word(word, (kind, word))
        terms.make_automaton()
        rows = []
        for url in urls:
            text, found = (url or "").lower(), (set(), set())
            for last, (kind, word) in terms.iter(text):
                first = last - len(word) + 1
                if not (text[first - 1:first].isalnum() or text[last + 1:last + 2].isalnum()):
                    found[kind].add(word)
            rows.append((len(found[0]), len(found[1])))
        return pd.DataFrame(rows, columns=["strict", "soft"])

    return counted(url)


def judge_urls(pages: DataFrame, rules: dict[str, str], soft_hits: int = SOFT_HITS) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (page_id, url).

    ``rules`` maps rules to ``allow`` or ``block``.  Returns page_id, host,
    path, rule (null if none fits), verdict, strict_hits and soft_hits, one
    row per input row.  The vocabulary decides where no rule fits.  A null or
    empty URL has an empty host and path, no rule and no hits, and is allowed.
    Other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         vocabulary_hits(F.col("url")).alias("hits"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_hits)
    verdict = F.when(bad, "block").otherwise("allow")
    for answer in ("allow", "block"):
        own = [rule for rule, verdict_ in rules.items() if verdict_ == answer]
        verdict = F.when(F.coalesce(F.col("rule").isin(own), F.lit(False)), answer).otherwise(verdict)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"))

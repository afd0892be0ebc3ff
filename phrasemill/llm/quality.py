"""Quality rules: counts per text, and how far it diverges from its language.

Junk such as symbol soup, shouting or word lists has other characters and
other frequent words than prose.  Each text's histogram of character classes
and of common words is compared with the usual one of its language by the
Jensen-Shannon distance.  What is usual is the median over all different
texts, each by its shares, so neither copies nor long texts nor one large
source can move it far.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.session import checkpoint_root

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CLASSED_CHARS = 300    # shorter texts are not judged by their characters
MIN_COMPARED_WORDS = 100   # or by their common words
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.24
SHARE_DIGITS = 5           # shares are rounded for the median, so that it keeps few different values

# Very common words by language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "das", "ist", "nicht", "zu"),
    "en": ("the", "and", "of", "to", "a", "in", "is", "that"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se"),
    "fr": ("de", "la", "le", "et", "les", "des", "un", "en"),
}

_SPACE = r"[\x20\x09-\x0D]+"
_CLASSES = (r"[A-Z]", r"[^\x00-\x7F]", r"[0-9]", r"""[.,;:!?'"()\-]""")

# Starts of eight-word windows that occur twice or more, in order, and the words they cover.
_REPEATED = """aggregate(transform(array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))), s ->
    array_sort(transform(filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i)))[0],
    struct(-8 AS last, 0 AS n), (a, i) -> struct(i AS last, a.n + least(8, i - a.last) AS n), a -> a.n)"""


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, classes, common) of whole texts.

    ``classes`` counts characters by class, ``common`` each common word of the
    row's language and, last, all other words.  ``text_key`` is equal for equal texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split("text", _SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", "lang", text.alias("text")).select(
        "doc_id", "lang", F.xxhash64("text").alias("text_key"), words.alias("words"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        *(F.regexp_count("text", F.lit(c)).alias(f"c{k}") for k, c in enumerate(_CLASSES)))
    rows = rows.select(
        "*", F.length(F.array_join("words", "")).alias("word_chars"), F.size("words").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).drop("words")
    at = F.when(F.col("n_words") >= 8, F.sequence(F.lit(0), F.col("n_words") - 8))
    windows = F.transform(at, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(8))))
    rows = rows.withColumn("windows", F.coalesce(windows, F.array().cast("array<long>")))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(_REPEATED)).otherwise(0)
    listed = F.array().cast("array<long>")
    for language, common in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == language, F.array(*(F.xxhash64(F.lit(w)) for w in common))).otherwise(listed)
    rows = rows.withColumn("listed", listed)
    hits = F.transform(F.array(F.filter("hashes", lambda h: F.array_contains("listed", h))),
                       lambda hits: F.transform("listed", lambda w: F.size(F.filter(hits, lambda h: h == w))))[0]
    other = [F.col(f"c{k}") for k in range(len(_CLASSES))] + [F.col("n_symbols")]
    plain = F.greatest(F.col("word_chars") - sum(other[1:], other[0]), F.lit(0))
    return rows.select(
        "doc_id", "lang", "text_key", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), F.array(plain, *other).cast("array<double>").alias("classes"),
        hits.alias("hits")) \
        .withColumn("common", F.concat("hits", F.array(
            F.col("n_words") - F.aggregate("hits", F.lit(0), lambda a, b: a + b))).cast("array<double>")).drop("hits")


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; 0 if one is empty."""
    def total(c: Column) -> Column:
        return F.aggregate(c, F.lit(0.0), lambda a, b: a + b)

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    def diverge(p: Column, q: Column) -> Column:
        return (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2

    sums = F.zip_with(F.transform(F.array(total(counts)), lambda t: F.transform(counts, lambda c: c / t))[0],
                      F.transform(F.array(total(reference)), lambda t: F.transform(reference, lambda c: c / t))[0], diverge)
    filled = (total(counts) > 0) & (total(reference) > 0)
    return F.when(filled, F.sqrt(F.greatest(total(sums), F.lit(0.0)))).otherwise(F.lit(0.0))


def usual_shares(counts: DataFrame) -> DataFrame:
    """(lang, all_classes, all_common): the median share of each class and common
    word over the distinct texts of a language, filled up with 0 to nine."""
    texts = counts.select("lang", "text_key", "classes", "common").distinct()

    def medians(column: str) -> Column:
        total = F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
        shares = (F.when(total > 0, F.round(F.get(column, F.lit(k)) / total, SHARE_DIGITS)) for k in range(9))
        return F.array(*(F.coalesce(F.median(share), F.lit(0.0)) for share in shares))

    return texts.groupBy("lang").agg(medians("classes").alias("all_classes"), medians("common").alias("all_common"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge the texts of ``docs`` (doc_id, text, lang).

    Returns doc_id, the counts (n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words), base_failed, kept, class_distance and word_distance, one
    row per input row.  A text fails with fewer than 20 words or when over
    30 % of its words lie in repeated windows of eight words, and is not kept
    when it is long enough to compare and diverges too far from what is usual
    in its language.

    A null text is empty and fails.  Texts without a language are compared
    with each other, by characters only, as are languages without a list of
    common words.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).withColumn("lang", F.coalesce("lang", F.lit(""))).checkpoint()

    # One row per language: broadcast, so that a language's texts needn't meet in one task.
    both = counts.join(F.broadcast(usual_shares(counts)), "lang").select(
        "*", distance(F.col("classes"), F.slice("all_classes", F.lit(1), F.size("classes"))).alias("class_distance"),
        distance(F.col("common"), F.slice("all_common", F.lit(1), F.size("common"))).alias("word_distance"))
    failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strange = ((F.col("word_chars") >= MIN_CLASSED_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | \
        ((F.col("n_words") >= MIN_COMPARED_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    longs = [F.col(c).cast("long").alias(c)
             for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return both.select("doc_id", *longs, failed.alias("base_failed"), (~failed & ~strange).alias("kept"),
                       "class_distance", "word_distance")

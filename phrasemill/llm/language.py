"""Language identification with bit-sliced Bloom filters over byte n-grams.

One table of bitmasks holds a Bloom filter per language: slot s has bit l set
when language l put an n-gram there.  A single lookup so returns the set of
all languages that contain an n-gram.  For a text, the bits are counted per
language, the hits that chance alone would give are taken off, and the
language with most n-grams left is the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.llm.words import NON_LETTERS, scrambled, slices, text_buffers

UNDETERMINED = "und"
GRAM_BYTES = 5
TRAINING_ROWS = 4000       # labelled rows per language, at most
GRAMS_PER_LANGUAGE = 60_000
SLOTS_LOG2 = 20
HASHES = 3
SLICE_BYTES = 1 << 20


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts, and the bounds of each text's codes.

    A-Z count as a-z, every run of ASCII characters that aren't letters as
    one space, and each text has a space at either end.
    """
    data, bounds = text_buffers(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    lower[list(NON_LETTERS)] = 32
    data = np.insert(lower[data], np.repeat(bounds, 2)[1:-1], 32)
    bounds = bounds + 2 * np.arange(len(bounds))
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    kept = np.append((data != 32), False)
    kept[1:] |= kept[:-1]
    kept |= first
    kept = kept[:-1]
    bounds = np.append(0, np.cumsum(kept))[bounds]
    data = data[kept].astype(np.uint64)
    n = max(len(data) - GRAM_BYTES + 1, 0)
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        codes |= data[k:k + n] << np.uint64(8 * k)
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):  # n-grams that reach into the next text
        at = bounds[1:] - k
        inside[at[(at >= 0) & (at < n)]] = False
    bounds = np.append(0, np.cumsum(inside))[np.minimum(bounds, n)]
    return codes[inside], bounds


class LanguageFilters:
    """The languages' filters and how full each is."""

    def __init__(self, known: dict[str, np.ndarray]):
        self.languages = sorted(known)
        self.planes = np.zeros((-(-len(known) // 8), 1 << SLOTS_LOG2), np.uint8)
        for n, language in enumerate(self.languages):
            for slots in self._slots(known[language]):
                self.planes[n // 8, slots] |= np.uint8(1 << n % 8)
        self.chance = np.array([(self.planes[n // 8] >> (n % 8) & 1).mean() ** HASHES
                                for n in range(len(known))])

    @staticmethod
    def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
        mixed = scrambled(codes)
        for k in range(HASHES):
            yield (mixed >> np.uint64(k * SLOTS_LOG2)) & np.uint64((1 << SLOTS_LOG2) - 1)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that
        the language contains, less the false positives to be expected."""
        codes, bounds = grams(texts)
        total = np.diff(bounds)
        slots = list(self._slots(codes))
        found = np.zeros((len(total), len(self.languages)))
        for n in range(len(self.languages)):
            if n % 8 == 0:
                sets = self.planes[n // 8][slots[0]]
                for more in slots[1:]:
                    sets &= self.planes[n // 8][more]
            hits = np.append(0, np.cumsum(sets >> np.uint8(n % 8) & np.uint8(1), dtype=np.int64))
            found[:, n] = np.diff(hits[bounds])
        expected = total[:, None] * self.chance
        return np.maximum(found - expected, 0) / np.maximum(total[:, None] * (1 - self.chance), 1e-9)


def learn_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS,
                    grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Fit filters on rows of (text, lang).

    At most about ``training_rows`` rows of each language are used, drawn by
    a hash of the text.  A language's filter gets the n-grams that are at least half as
    frequent in it as in any other language, the most frequent first, up to
    ``grams_per_language``.  Rows without a language teach nothing.
    """
    labelled = labelled.where("lang IS NOT NULL").select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang") \
        .where(draw * F.col("rows") < F.lit(training_rows)).select("lang", "text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages = np.asarray(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                codes, _ = grams(batch.column("text").filter(pa.array(languages == language)))
                found, times = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()),
                     pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "gram", "times"])

    counts = sample.mapInArrow(counted, "lang string, gram long, times long") \
        .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rates = counts.withColumn("rate", F.col("times") / F.sum("times").over(Window.partitionBy("lang")))
    best = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))) \
        .where("times >= 3 AND rate >= 0.5 * most")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    kept = best.withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
    rows = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters({r["lang"]: np.array(r["grams"], np.int64).astype(np.uint64) for r in rows})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add lang_pred, score and known to ``docs``, judging by ``text`` alone.

    ``known`` is the share of the text's n-grams that the language contains,
    ``score`` the language's part of what all languages together contain.  A
    text without a letter, or null, is ``und`` with score 0.  A text of which
    no language knows anything gets the first language, with score 0.  Equal
    languages are ranked by name.  All rows and columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double, known double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        model, parts = shared.value, []
        for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])],
                            most=SLICE_BYTES):
            shares = model.shares(batch.column("text"))
            if not model.languages:
                parts.append(pd.DataFrame({"lang_pred": [UNDETERMINED] * len(shares),
                                           "score": 0.0, "known": 0.0}))
                continue
            best, known = shares.argmax(1), shares.max(1)
            parts.append(pd.DataFrame({
                "lang_pred": np.array(model.languages, object)[best],
                "score": known / np.maximum(shares.sum(1), 1e-9), "known": known}))
        return pd.concat(parts, ignore_index=True)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    verdict = docs.withColumn("_language", judged("text"))
    return verdict.select(
        *docs.columns,
        F.when(lettered, F.col("_language.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, F.col("_language.score")).otherwise(0.0).alias("score"),
        F.when(lettered, F.col("_language.known")).otherwise(0.0).alias("known"))


def remainder(column: str, modulus: int):
    """A row's fold: the CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus

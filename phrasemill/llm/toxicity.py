"""Toxicity scores from a small convolutional text classifier.

Words are hashed into an embedding table, once whole and once by their first
letters, so inflected forms share what was learned.  Filters of several
widths slide over the words, each keeps its maximum over the whole text, and
a logistic layer weighs the maxima.  Training runs in numpy on a bounded
sample of labelled texts.  Scores are then bent so that one threshold is right
for every language, which is told from the text's own function words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.words import NON_LETTERS, WordHasher, slices, text_buffers

THRESHOLD = 0.3
TRAINING_ROWS = 6000       # labelled texts of either class, at most
TRAINING_WORDS = 6_000_000  # words of the sampled texts, at most; longer samples lose whole texts
BUCKETS = 1 << 17
EMBEDDING = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 3

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "de": ("der", "die", "und", "das", "ist", "nicht", "mit", "von"),
    "en": ("the", "and", "of", "to", "is", "that", "was", "with"),
    "es": ("el", "los", "las", "que", "por", "una", "y", "se"),
    "fr": ("le", "les", "des", "et", "est", "dans", "une", "du"),
}


class WordCodes:
    """Turns texts into two embedding rows per word: the word and its stem."""

    def __init__(self):
        self.hasher = WordHasher(NON_LETTERS)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words, shape (words, 2), and each text's bounds."""
        data, bounds = text_buffers(texts)
        starts, ends, first = self.hasher.words(data, bounds)
        mask = np.uint64(BUCKETS - 1)
        word = self.hasher.hashes(data, starts, ends) & mask
        stem = self.hasher.stems(data, starts, ends) & mask
        return np.stack([word, stem + np.uint64(BUCKETS)], 1).astype(np.int32), first


def function_word_languages() -> np.ndarray:
    """For each word bucket, the language it votes for plus one, or 0."""
    votes = np.zeros(2 * BUCKETS, np.uint8)
    codes = WordCodes()
    for n, words in enumerate(FUNCTION_WORDS.values(), 1):
        votes[codes(pa.array(words))[0][:, 0]] = n
    return votes


class TextClassifier:
    """The network.  ``fit`` trains it, ``scores`` applies it."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.01, (2 * BUCKETS + 1, EMBEDDING)).astype(np.float32)
        self.embedding[-1] = 0  # the blank word, code -1
        self.filters = [rng.normal(0, 0.2, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.uniform(0.05, 0.2, len(WIDTHS) * FILTERS).astype(np.float32)
        self.shift = np.float32(0)
        self.votes = function_word_languages()
        self.thresholds = np.full(len(FUNCTION_WORDS) + 1, THRESHOLD)

    def _responses(self, codes: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
        """Each width's filter responses at every word position."""
        words = self.embedding[codes[:, 0]] + self.embedding[codes[:, 1]]
        out = []
        for kernel in weights:
            response = words @ kernel[0]
            for k in range(1, len(kernel)):
                response[:-k] += words[k:] @ kernel[k]
            out.append(response)
        return out

    def _maxima(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Max-pooled features of each text; a text without words has zeros.
        A filter that is wider than what is left of a text sees its end only."""
        pooled = np.zeros((len(bounds) - 1, len(self.bias)), np.float32)
        full = np.flatnonzero(np.diff(bounds) > 0)
        if len(full):
            padded = self._padded(codes, bounds[full], bounds[full + 1])
            responses = self._responses(padded[0], self.filters)
            best = np.concatenate([np.maximum.reduceat(r, padded[1]) for r in responses], 1)
            pooled[full] = np.maximum(best + self.bias, 0)
        return pooled

    @staticmethod
    def _padded(codes, starts, ends):
        """The texts with blank words after each, so no filter sees two texts."""
        blank = len(WIDTHS)
        codes = np.insert(codes, np.repeat(ends, blank), -1, axis=0)
        return codes, starts + blank * np.arange(len(starts))

    def raw(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._maxima(codes, bounds) @ self.out + self.shift)))

    def languages(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The language most function words of a text belong to, plus one; 0 if none."""
        votes = self.votes[codes[:, 0]]
        counts = [np.diff(np.append(0, np.cumsum(votes == n))[bounds])
                  for n in range(1, len(self.thresholds))]
        return np.where(np.max(counts, 0) > 0, np.argmax(counts, 0) + 1, 0)

    def scores(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 in which ``THRESHOLD`` is every language's own threshold."""
        raw, own = self.raw(codes, bounds), self.thresholds[self.languages(codes, bounds)]
        return np.where(raw < own, THRESHOLD * raw / own,
                        THRESHOLD + (1 - THRESHOLD) * (raw - own) / (1 - own))

    def fit(self, codes: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Train on labelled texts; a fifth of them only sets the thresholds."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(labels))
        check, train = order[:len(order) // 5], order[len(order) // 5:]
        self._start_from_odds(codes, bounds, labels, train)
        squares = [np.full_like(p, 1e-2) for p in (self.out, self.bias, *self.filters)]
        seen = np.full(len(self.embedding), 1e-2, np.float32)
        for _ in range(EPOCHS):
            rng.shuffle(train)
            for at in range(0, len(train), 32):
                self._step(codes, bounds, labels, train[at:at + 32], squares, seen)
        self._calibrate(codes, bounds, labels, check if len(check) > 100 else order)

    def _start_from_odds(self, codes, bounds, labels, train) -> None:
        """Begin with each word's smoothed log odds as its first component, which all filters read."""
        texts = np.zeros((2, len(self.embedding)), np.float32)
        for row in train:
            texts[labels[row], np.unique(codes[bounds[row]:bounds[row + 1]])] += 1
        total = np.maximum(np.bincount(labels[train], minlength=2), 1)
        odds = np.log((texts[1] + 2) / (texts[0] * total[1] / total[0] + 2))
        self.embedding[:, 0] = odds
        for kernel in self.filters:
            kernel[:, 0] = np.abs(kernel[:, 0]) + 0.3 / len(kernel)
        self.shift = np.float32(-2)

    def _step(self, codes, bounds, labels, rows, squares, seen) -> None:
        pooled, where = [], []
        for row in rows:
            text = codes[bounds[row]:bounds[row + 1]]
            text = np.concatenate([text, np.full((len(WIDTHS), 2), -1, np.int32)])
            responses = self._responses(text, self.filters)
            at = [r.argmax(0) for r in responses]
            where.append((text, at))
            pooled.append(np.concatenate([r[a, np.arange(FILTERS)] for r, a in zip(responses, at)]))
        pooled = np.array(pooled) + self.bias
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.shift))) - labels[rows]) / len(rows)
        back = error[:, None] * self.out * (pooled > 0)
        kernels = [np.zeros_like(k) for k in self.filters]
        touched: dict[int, np.ndarray] = {}
        for (text, at), grad in zip(where, back):
            for n, width in enumerate(WIDTHS):
                part = grad[n * FILTERS:(n + 1) * FILTERS]
                for f in np.flatnonzero(part):
                    for k in range(width):
                        pair = text[min(at[n][f] + k, len(text) - 1)]
                        kernels[n][k, :, f] += part[f] * self.embedding[pair].sum(0)
                        for code in pair.tolist():
                            if code >= 0:
                                touched[code] = touched.get(code, 0) + part[f] * self.filters[n][k, :, f]
        rate = 0.02
        for value, grad, square in zip((self.out, self.bias, *self.filters),
                                       (error @ active, back.sum(0), *kernels), squares):
            square += grad ** 2
            value -= rate * grad / np.sqrt(square)
        self.shift -= np.float32(rate * error.sum())
        if touched:
            at = np.fromiter(touched, np.int64)
            grad = np.array(list(touched.values()), np.float32)
            seen[at] += (grad ** 2).mean(1)
            self.embedding[at] -= rate * grad / np.sqrt(seen[at])[:, None]

    def _calibrate(self, codes, bounds, labels, rows) -> None:
        """Each language's threshold with the best F1, halfway to the next lower score."""
        texts = [codes[bounds[r]:bounds[r + 1]] for r in rows]
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        codes = np.concatenate([np.zeros((0, 2), np.int32), *texts])
        raw, language, truth = self.raw(codes, bounds), self.languages(codes, bounds), labels[rows]
        everywhere = best_threshold(raw, truth, THRESHOLD)
        self.thresholds = np.array([
            best_threshold(raw[language == n], truth[language == n], everywhere)
            for n in range(len(self.thresholds))])


def best_threshold(raw: np.ndarray, truth: np.ndarray, otherwise: float) -> float:
    """The threshold with the best F1; ``otherwise`` with under ten texts of a class."""
    if min((truth == 1).sum(), (truth == 0).sum()) < 10:
        return float(otherwise)
    order = np.argsort(-raw, kind="stable")
    raw, hits = raw[order], np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(raw) + 1) + hits[-1])
    f1[:-1][raw[1:] == raw[:-1]] = 0  # a threshold can't part equal scores
    at = int(f1.argmax())
    below = raw[at + 1] if at + 1 < len(raw) else 0.0
    return float(np.clip((raw[at] + below) / 2, 1e-3, 1 - 1e-3))


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   training_words: int = TRAINING_WORDS) -> TextClassifier:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) names.

    At most ``training_rows`` texts with label 1 and as many with label 0 are
    used, in the order of a hash of their ids, and of these so many that
    their words number at most ``training_words``.  Rows without an id or a
    label of 0 or 1 are left out.  Without any rows every score is low.
    """
    named = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL") \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"),
                F.xxhash64("doc_id", F.lit("toxicity sample")).alias("draw"))
    drawn = [named.where(F.col("toxic") == label).orderBy("draw").limit(training_rows) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches):
            words, first = codes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("draw"),
                 pa.array([words[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["toxic", "draw", "words"])

    rows = sample.mapInArrow(coded, "toxic int, draw long, words binary").collect()
    rows.sort(key=lambda r: (r["draw"], r["toxic"], r["words"]))
    sizes = np.cumsum([len(r["words"]) // 8 for r in rows])
    rows = rows[:int(np.searchsorted(sizes, training_words, side="right"))]
    model = TextClassifier()
    texts = [np.frombuffer(r["words"], np.int32).reshape(-1, 2) for r in rows]
    if texts:
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        model.fit(np.concatenate(texts), bounds, np.array([r["toxic"] for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) to ``docs``.

    Only ``text`` is looked at, from its first word to its last.  A null or
    empty text scores as a text without words, which is low.  All rows and
    columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            yield pd.Series(np.concatenate(
                [np.zeros(0), *(shared.value.scores(*codes(part.column("text")))
                                for part in slices([batch], most=1 << 19))]))

    return docs.withColumn("score", scored("text")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Learned models: the non-spam scorer ranks listed pages higher, and the
query language model gives a finite perplexity."""

import hashlib
import math
from phrasemill.operators.models import bigram_perplexity


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_bigram_probabilities_sum_to_one(spark):
    """Summed over the vocabulary and one unknown word, after a known and an unknown word."""
    train = spark.createDataFrame([("a b", 3), ("b", 2), ("b a", 1)], "text string, cnt long")

    def ppl(text):
        test = spark.createDataFrame([(text, 1)], "text string, cnt long")
        row = bigram_perplexity(train, test).where("order = 2").first()
        return row.perplexity ** -row.test_tokens  # probability of the whole query

    for known in ("a", "zz"):
        start = ppl(known) / _ends(known)
        total = sum(ppl(f"{known} {w}") / _ends(w) for w in ("a", "b", "zz")) / start + _ends(known)
        assert abs(total - 1) < 1e-9


def _ends(word):
    """P(end | word) by hand: 16 tokens in training, of which 6 end a query, and 3 different ones."""
    alone = (6 + 1) / (TOKENS + 3 + 1)
    share = {"a": 1 / 4, "b": 5 / 6}.get(word)
    return alone if share is None else 0.7 * share + 0.3 * alone


TOKENS = 3 * 3 + 2 * 2 + 1 * 3

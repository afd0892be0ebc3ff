"""Splitting queries into phrases and learned completions, against plain Python."""

import os
import random
from functools import cache

import pytest
from phrasemill.operators.completion import fit_demand, score_demand
from phrasemill.operators.segmentation import segment_texts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def best_by_trying_all(text: str, counts: dict) -> list[str]:
    words = text.split(" ")

    @cache
    def ways(at: int) -> list:
        if at == len(words):
            return [()]
        return [(" ".join(words[at:end]), *rest) for end in range(at + 1, len(words) + 1)
                if end == at + 1 or " ".join(words[at:end]) in counts for rest in ways(end)]

    return list(min(ways(0), key=lambda cut: (len(cut), -sum(counts[s] for s in cut if " " in s), [-s.count(" ") for s in cut])))


def segments(rows) -> dict:
    found = {}
    for r in sorted(rows, key=lambda r: (r.text, r.segment_no)):
        found.setdefault(r.text, []).append((r.segment_no, r.segment, r.cnt))
    return found


def test_splits_are_the_best_of_all(spark):
    """Made-up texts of few words, so that many splits tie."""
    rng = random.Random(5)
    make = lambda longest: " ".join(rng.choice("abc") for _ in range(rng.randint(1, longest)))
    counts = {make(4): rng.randint(3, 6) for _ in range(60)}
    texts = {make(10) for _ in range(300)} | {"", "z", "a  b"}
    got = segments(segment_texts(spark.createDataFrame([(t,) for t in texts] * 2 + [(None,)], "text string"),
                                 spark.createDataFrame(list(counts.items()), "text string, cnt long")).collect())
    assert got == {t: [(n, s, counts.get(s, 0)) for n, s in enumerate(best_by_trying_all(t, counts), 1)] for t in texts}


def test_demand_follows_past_searches(spark):
    """Made-up counts: demand is half of the searches."""
    rows = [(str(n), n % 40, n % 7, n % 5, n % 40 // 2) for n in range(400)]
    texts = spark.createDataFrame(rows, "text string, searches long, clicked long, anchors long, demand long")
    score = {r.text: r.score for r in score_demand(fit_demand(texts), texts).collect()}
    assert score["39"] > score["20"] > score["1"]

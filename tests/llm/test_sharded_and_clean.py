"""Shards as written, and benchmark items in long texts, against plain Python."""

import os
import random
from collections import Counter

import numpy as np

from phrasemill.llm import decontamination, jobs, sharding


def test_every_document_arrives_on_one_shard(spark, scratch):
    """Made-up documents, most of them of one source, some without an id."""
    rows = [(n if n % 9 else None, f"text {n}" if n % 7 else None, "hot" if n % 4 else f"s{n}") for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shards = [f"s{n}" for n in range(8)]
    placed = sharding.place_on_shards(docs, shards)
    sharding.write_shards(placed, f"{scratch}/shards", rows_per_file=100)
    got = sharding.read_shards(spark, f"{scratch}/shards", placed.schema).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got if r.source == "hot")
    assert set(sizes) == set(shards) and max(sizes.values()) < 1.3 * min(sizes.values())
    table = sharding.lookup_table(shards)
    assert all(r.shard == shards[table[r.slot]] for r in got)
    assert set(os.listdir(f"{scratch}/shards")) >= {f"shard={s}" for s in shards}


def test_shards_of_an_empty_table_and_of_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "x", 5, "old")], "doc_id long, text string, slot long, shard string")
    placed = sharding.place_on_shards(docs, ["a"])
    assert placed.columns == ["doc_id", "text", "slot", "shard"] and placed.first().shard == "a"
    sharding.write_shards(placed.limit(0), f"{scratch}/none")
    assert sharding.read_shards(spark, f"{scratch}/none", placed.schema).count() == 0


def test_sharded_documents_are_whole(spark, sf001):
    docs = jobs.table(spark, sf001, "documents").selectExpr("doc_id", "octet_length(text)").collect()
    assert sorted((r.doc_id, r.n_bytes) for r in jobs.document_shards(spark, sf001).collect()) == sorted(map(tuple, docs))


def shingles(text: str) -> list[tuple]:
    words = text.lower().split()
    return [tuple(words[n:n + 5]) for n in range(len(words) - 4)]


def best_similarity(text: list[tuple], item: list[tuple]) -> float:
    """The greatest similarity of any window as long as the item."""
    n, known = len(item), set(item)
    shared = np.concatenate([[0], np.cumsum([s in known for s in text])])
    last = max(len(text) - n, 0)
    best = 0.0
    for start in range(last + 1):
        if shared[min(start + n, len(text))] - shared[start] > 0.5 * n:
            window = Counter(text[start:start + n])
            common = (window & Counter(item)).total()
            best = max(best, common / (window.total() + n - common))
    return best


def test_items_of_a_large_benchmark_in_long_texts(spark):
    """Made-up words: 1,100 items of 50 words, and texts that hold some of them, changed or not."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(3000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = [prose(50) for _ in range(1100)]

    def changed(item: list[str], changes: int) -> list[str]:
        return [prose(1)[0] if n in range(12, 12 + 12 * changes, 12) else word for n, word in enumerate(item)]

    texts = [sum((prose(700) + changed(items[n], n % 4) for n in range(27)), []),      # 20,000 words
             changed(items[30], 1), items[31][:45], items[32] * 2, prose(300), items[33][5:] + prose(9)]
    texts.append(texts[1])
    want = {}
    for doc, text in enumerate(texts):
        found = {s for s in shingles(" ".join(text))}
        for item, content in enumerate(items):
            wanted = shingles(" ".join(content))
            if found & set(wanted) and (score := best_similarity(shingles(" ".join(text)), wanted)) >= 0.75:
                want[doc, item] = round(score, 6)
    got = decontamination.contaminated(
        spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in got} == want and len(want) > 15


def test_windows_where_no_part_lies_as_in_the_item(spark):
    """Made-up words: the item's parts are swapped, alone, within a text and at its end."""
    item = [f"w{n}" for n in range(120)]
    filler = [f"fill{n}" for n in range(200)]
    swapped = item[60:] + item[:60]
    texts = [swapped, filler + swapped + filler, filler + swapped, filler + item[60:] + filler + item[:60]]
    got = decontamination.contaminated(
        spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, round(r.similarity, 6)) for r in got} == \
        {(n, first, round(112 / 120, 6)) for n, first in enumerate([0, 200, 200])}

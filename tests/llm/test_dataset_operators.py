"""Licence notices, resampling and the manifest against plain Python over small and odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from phrasemill.llm import importance, jobs, licenses, manifest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, leaf string, place string"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def texts() -> list[str | None]:
    """Made-up texts, some with licence notices, odd characters or no words."""
    rng = random.Random(12)
    notices = ["MIT-License.", "the Apache\n License, 2.0", "GNU Lesser General Public License", "mit license MIT LICENSE",
               "SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)", "permit license",
               "licensed under CC-BY-NC-4.0.", "É mit license", "general public  license"]
    out = [None, "", " \n.", "x", "MIT", "a" * 5000, "mit license " * 3000]
    for n in range(60):
        text = [f"w{int(rng.expovariate(0.05))}" for _ in range(rng.randint(1, 60))]
        text.insert(rng.randrange(len(text) + 1), notices[n % len(notices)])
        out.append(rng.choice([" ", ", ", "\n"]).join(text))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, rows without an id, and columns named like results."""
    rows = [(n, text, ["en", "de", None, "é", ""][min(n % 7, 4)], "s" if n % 3 else None, len(text or "") if n % 4 else None)
            for n, text in enumerate(texts())]
    rows += [rows[9], rows[9], (None, rows[10][1], "en", "s", 1), (None, None, None, None, None), (-5, rows[11][1], "en", "s", 2)]
    return spark.createDataFrame([(*row, "own", "own", "own") for row in rows], SCHEMA).repartition(3).checkpoint()


def test_licence_phrases_match_plain_python(docs):
    got = licenses.license_summary(licenses.find_licenses(docs)).collect()
    want = []
    for row in docs.collect():
        found = words(row.text)
        places = [(n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(found))
                  if found[n:n + phrase.count(" ") + 1] == phrase.split(" ")]
        starts = [n for n, _ in places]
        want.append((row.doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    assert sorted(map(repr, want)) == sorted(repr(tuple(row)[:6]) for row in got)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in got)
    assert all((r.score > 0) == (r.labels != "") and r.score <= 1 for r in got)
    assert {"gpl,mit", "cc-by-nc", "gpl,lgpl"} <= {r.labels for r in got}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,labels,burden", [
    ("mit", "mit", 0.25), ("mit and gpl-3.0+", "gpl mit", 0.75), ("mit or gpl-3.0", "gpl mit", 0.25),
    ("gpl-2.0 with classpath-exception-2.0", "gpl", 0.5), ("mit or gpl-2.0 and mpl-2.0", "gpl mit mpl", 0.25),
    ("(mit or gpl-2.0) and mpl-2.0 */", "gpl mit mpl", 0.5), ("(mit and (", "mit", 0.25), ("bsd-3-clause, see", "bsd", 0.25),
    ("mit\nand gpl-2.0", "mit", 0.25), ("mit with love", "mit", 0.25), ("lgpl-2.1-or-later)", "lgpl", 0.5),
])
def test_licence_expressions(text, labels, burden):
    assert licenses.evaluate(text) == (frozenset(labels.split()), burden)


def test_words_that_are_no_licence_expression():
    assert all(licenses.evaluate(text) is None for text in ("", "the mit", "and mit", "()", "(", "permit"))


def test_resampling_matches_plain_python(spark, docs):
    target = spark.createDataFrame([("w1 w2 w3 w1",), (None,), ("w9 W9",)], "text string")
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    counts = Counter(crc32(w.encode()) % 10_000 for _, found in rows for w in found)
    wanted = Counter(crc32(w.encode()) % 10_000 for w in "w1 w2 w3 w1 w9 w9".split())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (counts.total() + 10_000) / ((n + 1) * (wanted.total() + 10_000))))
            for b, n in counts.items()}
    scored = []
    for doc_id, found in rows:
        weight = sum(gain[crc32(w.encode()) % 10_000] for w in found) // len(found) if found else 0
        digest = hashlib.sha256(f"{importance.SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draw = -math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32))
        scored.append((doc_id, len(found), weight, weight + math.floor(1000 * draw)))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = len(eligible) * 30 // 100
    want = [(*r, n + 1 if n < drawn else None) for n, r in enumerate(eligible)] + [(*r, None) for r in scored if r[1] < 20]
    got = importance.resample(docs, target, percent=30).collect()
    assert drawn > 5 and sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)
    assert importance.resample(docs.limit(0), target).count() == 0


def test_radix_sort_of_any_longs(spark):
    rng = random.Random(2)
    rows = [(rng.choice([-(1 << 63), (1 << 63) - 1, -1, 0, 70_000, rng.randrange(1 << 40)]), rng.randrange(-3, 3)) for _ in range(300)]
    ranked = importance.radix_ranked(spark.createDataFrame(rows, "a long, b long").repartition(5), [F.col("b"), F.col("a")], 16)
    assert [(r.a, r.b) for r in ranked.orderBy("place").collect()] == sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted(r.place for r in ranked.collect()) == list(range(300))


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each what stands before and after it on the way up."""
    paths, level = [[] for _ in nodes], [(node, [n]) for n, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 2):
            run = level[at:at + 2]
            for slot, (_, below) in enumerate(run):
                for n in below:
                    paths[n].append(("".join(h for h, _ in run[:slot]), "".join(h for h, _ in run[slot + 1:])))
            above.append((digest(*(h for h, _ in run)), [n for _, below in run for n in below]))
        level = above
    return level[0][0], paths


@pytest.mark.parametrize("levels", [10, 2])  # the second needs several rounds of blocks
def test_manifest_matches_plain_python(docs, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    groups = defaultdict(list)
    for r in docs.collect():
        leaves = [digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, n, r.text)))
                  for n in (r.n_chars, None if r.n_chars is None else r.n_chars + (r.doc_id or 0) % 2)]
        groups[r.lang].append((r.doc_id, *leaves))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    built = [tree([r[1] for r in groups[name]]) for name in names]
    root, upper = tree([subroot for subroot, _ in built])
    want = []
    for name, (subroot, paths), last in zip(names, built, upper):
        for (doc_id, leaf, node), path in zip(groups[name], paths):
            for before, after in path + last:
                node = digest(before, node, after)
            want.append((doc_id, leaf, subroot, root, digest(*(b + a for b, a in path + last)), node, node == root))
    copies = docs.withColumn("received", F.col("n_chars") + F.coalesce(F.pmod("doc_id", F.lit(2)), F.lit(0)))
    got = manifest.verify_documents(copies, {"n_chars": "received"}).collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_few_rows(spark, tiny, docs):
    assert manifest.verify_documents(docs.limit(0)).count() == 0
    lone = manifest.verify_documents(docs.where("doc_id = 3")).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root and lone.proof_sha256 == digest("")
    assert {r.verified for r in jobs.document_manifest(spark, tiny).collect()} == {True}

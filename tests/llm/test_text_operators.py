"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phrasemill.llm import (conversations, decontamination, jobs, language, near_duplicates, packing,
                            quality, repeats, sharding, toxicity, urls)

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Made-up texts: near copies, shared passages, odd white space, repeats, nulls."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, passage = prose(120).split(" "), prose(60)
    out = [None, "", "   \n\t", "one", "Two  words", "a b c d e", "A B c\td E", "x" * 900, "na " * 400]
    for k in range(24):  # near copies with ever more changes
        copy = list(base)
        for at in rng.sample(range(120), k // 3):
            copy[at] = prose(1)
        out.append(" ".join(copy))
    out += [prose(40) + " " + passage + "\n" + prose(30) for _ in range(5)]
    out += [out[-1]] * 3 + [prose(300), prose(3000)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "en" if n % 2 else None, "s", "other") for n, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {}
    for n, text in enumerate(texts()):
        words = WORD.findall((text or "").lower())
        sets[n] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {n: (len(sets[n]), group[n], group[n] == n) for n in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_remove_their_shuffles(spark):
    def shuffles():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name.split("_")[1] for root in disk.localDirsString() for _, _, names in os.walk(root)
                for name in names if name.startswith("shuffle_")}

    docs = spark.createDataFrame([(n, f"one two three four five six seven {n // 2}") for n in range(40)], "doc_id long, text string")
    before = shuffles()
    near_duplicates.near_duplicates(docs)
    time.sleep(3)  # files are removed in the background
    # A task that is cancelled late may still leave a file of its own.
    assert len(shuffles() - before) <= 3


def test_near_copies_without_an_id_join_groups(spark):
    """The middle text alone is close enough to both others."""
    words = [f"w{n}" for n in range(100)]
    chain = [words, [*words[:85], *(f"x{n}" for n in range(12))], [*words[12:85], *(f"x{n}" for n in range(12))]]
    rows = [(n, " ".join(text)) for n, text in zip((1, None, 3), chain)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(1, 1, True), (None, 1, False), (3, 1, False)}


def test_bayesian_pruning_keeps_similar_pairs():
    need, rng = near_duplicates.least_matches(), np.random.default_rng(1)
    alike = rng.random((20_000, near_duplicates.FUNCTIONS)) < 0.75
    kept = np.all([alike[:, :n].sum(1) >= least for n, least in need.items()], 0)
    assert kept.mean() > 0.9995
    assert need[near_duplicates.FUNCTIONS] > 0.5 * near_duplicates.FUNCTIONS


def test_crowded_buckets_give_each_likely_pair_once(spark, monkeypatch):
    """All share two crowded bands; only those with the same origin are alike."""
    monkeypatch.setattr(near_duplicates, "CELL_NODES", 7)
    rng, size = np.random.default_rng(5), near_duplicates.FUNCTIONS
    origins = rng.integers(0, 1 << 32, (12, size), np.uint64).astype(np.uint32)
    table = np.where(rng.random((48, size)) < 0.93, np.repeat(origins, 4, 0), rng.integers(0, 1 << 32, (48, size)))
    table = table.astype(np.uint32)
    table[:, :2 * near_duplicates.BAND] = origins[0, :2 * near_duplicates.BAND]
    classes = spark.createDataFrame([(n, row.tobytes()) for n, row in enumerate(table)], "node long, signature binary")
    members = spark.createDataFrame(
        [(100 + band, band, n, n - n % 2, 50 if n < 44 else 500, 48) for band in (0, 1) for n in range(48)],
        "bucket long, band int, node long, component long, n_shingles long, size long")
    got = [tuple(sorted(pair)) for pair in near_duplicates.crowded_pairs(members, classes, 75).collect()]
    want = [(a, b) for b in range(48) for a in range(b) if a // 4 == b // 4 and a // 2 != b // 2]
    assert sorted(got) == sorted(want)


def test_crowded_buckets_return_links_only(spark, monkeypatch):
    """All share 100 shingles of about 120, which is likely but not enough; families of three share nearly all."""
    monkeypatch.setattr(near_duplicates, "CELL_NODES", 25)
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    core, family = draw(100), [draw(20) for _ in range(20)]
    sets = [np.sort(np.concatenate([core, family[n // 3], draw(1)])) for n in range(60)]
    signatures = near_duplicates.MinHasher(near_duplicates.FUNCTIONS).signatures(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    classes = spark.createDataFrame([(n, 121, row.tobytes(), part.tobytes()) for n, (row, part) in enumerate(zip(signatures, sets))],
                                    "node long, n_shingles long, signature binary, value binary")
    members = near_duplicates.divided_buckets(near_duplicates.shared_bands(classes).withColumn("component", F.col("node")))
    likely = near_duplicates.crowded_pairs(members, classes, 75).count()
    links = near_duplicates.crowded_pairs(members, classes, 75, classes.select("node", "value")).collect()
    assert likely > 1000 and len(links) <= 60
    assert all(a // 3 == b // 3 for a, b in links)
    assert all(len({n for pair in links for n in pair if n // 3 == k}) == 3 for k in range(20))


def test_repeats_match_all_windows(docs, nothing):
    data = [(t or "").encode() for t in texts()]
    windows = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for n, text in enumerate(data):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        assert got[n].kept == bytes(b for b, g in zip(text, gone) if not g)
        assert (got[n].n_bytes, got[n].n_removed) == (len(text), sum(gone))
        assert got[n].n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert repeats.remove_repeats(nothing).count() == 0


def test_cuts_leave_whole_characters(spark):
    """Made-up texts: a repeated passage ends within a character, and U+FFFD is part of both."""
    passage = "".join(chr(0x400 + n * 7 % 200) for n in range(120))
    rows = [(1, "one \ufffd " + passage + "\u0451 tail one \ufffd"), (2, "\ufffd two " + passage + "\u0452 tail two")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == {
        1: "one \ufffd tail one \ufffd", 2: "\ufffd two tail two"}


def test_merge_keeps_order_and_shared_lengths():
    rng, runs, every = random.Random(4), [], []
    for _ in range(7):
        run = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(30))
        shared = [repeats.shared_length(a, b, 0) for a, b in zip([b"", *run], run)]
        rests = [r[s:] for r, s in zip(run, shared)]
        runs.append(repeats.Run(shared, [len(r) for r in rests], b"".join(rests), run))
        every += run
    merged = list(repeats.merged(runs))
    assert [m[0] for m in merged] == sorted(every)
    assert all(s == len(os.path.commonprefix([a, b]))
               for (a, _, _), (b, s, _) in zip(merged, merged[1:]))


def test_packing_is_an_exact_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    definition = jobs.tokenizer_definition()
    model = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(docs, definition, pool=3000).collect()
    back, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = back.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length == len(p.ids) // 4 > 0
        ids += np.frombuffer(p.ids, "<u4").tolist()
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == {n: [*model.encode(t or "", add_special_tokens=False).ids, 1] for n, t in enumerate(texts())}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # nothing to pad
    assert packing.pack_documents(nothing, definition).count() == 0


def test_words_are_tokenized_like_whole_texts():
    from tokenizers import Tokenizer
    definition = jobs.tokenizer_definition()
    odd = ["a  b", "a   b \n c\n\n d ", "  x", "", "x <|endoftext|> y ", " \n b", "a\u0085 b\x1c c \x1c",
           "it's I'll 12 3a! é ñ", "a　 b  c", None]
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch([t or "" for t in odd], add_special_tokens=False)]
    got = packing.WordTokenizer(definition).encode(pa.array(odd, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


def test_fullest_set_is_the_best_subset_sum():
    rng = random.Random(9)
    for _ in range(50):
        lengths = [rng.randint(3, 40) for _ in range(9)]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        taken = packing.fullest(np.bincount(lengths, minlength=101), 100)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 100)
        assert all(k <= lengths.count(n) for n, k in taken.items())


def test_languages_on_held_out_documents(spark, sf001, nothing):
    docs = jobs.table(spark, sf001, "documents")
    found = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    right, total = found.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "q")], "doc_id long, text string")
    filters = language.learn_languages(docs)
    assert [r.lang_pred == "und" for r in language.identify_languages(odd, filters).orderBy("doc_id").collect()] \
        == [True, True, True, False]
    untaught = language.learn_languages(nothing)
    assert {r.lang_pred for r in language.identify_languages(odd, untaught).collect()} == {"und"}


def test_toxicity_on_held_out_documents(spark):
    """The insults and the innocent words are made up for the test."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    rows = []
    for n in range(1200):
        text = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        if n % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["Zorkhead,", "ZORKLING!", "quxface"])
        rows.append((n, " ".join(text), int(n % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).where("doc_id % 4 = 2").collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!!!")], "doc_id long, text string")
    assert all(0 <= r.score < 0.3 for r in toxicity.score_toxicity(odd, model).collect())


def test_quality_counts_match_plain_python(docs, nothing):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for n, text in enumerate(texts()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places, covered = {}, set()
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        for found in places.values():
            covered |= {i + k for i in found for k in range(8) if len(found) > 1}
        r = got[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(nothing).count() == 0


def test_junk_in_a_third_of_the_rows_does_not_become_the_norm(spark):
    """The prose and the junk are made up for the test."""
    rng = random.Random(6)
    words = ["the", "and", "of", "to", "a", "in", "is", "that"] * 8 + \
        ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(100)]
    prose = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(40)]
    copied = " ".join(f"{rng.randrange(10**6)}$#" for _ in range(2000))
    source = [" ".join(f"{rng.randrange(10**6)}$#" for _ in range(600)) for _ in range(20)]
    for junk in ([copied] * 20, source):
        rows = [(n, text, "en") for n, text in enumerate(prose + junk)]
        judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert {r.doc_id for r in judged.where("kept").collect()} == set(range(len(prose)))


def test_benchmark_items_are_found_and_others_left_alone(spark, docs, nothing):
    """The benchmark items are made up for the test."""
    rng = random.Random(8)
    item = [f"w{rng.randint(0, 500)}" for _ in range(40)]
    changed = [*item[:20], "other", *item[21:]]
    filler = ["fill%d" % n for n in range(30)]
    rows = [(1, " ".join(filler + item + filler)), (2, " ".join(changed + filler)), (3, " ".join(item[:15] + filler)),
            (4, None), (5, ""), (6, " ".join(item).upper())]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "a b c d e f")],
                                      "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(1, 7, 30), (2, 7, 0), (6, 7, 0)}
    assert decontamination.contaminated(docs, benchmark).count() == 0
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_conversations_keep_the_longest_snapshots(spark):
    """The chat turns are made up for the test."""
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), ("assistant", None)]
    rows = [(conv, turn, *said[turn]) for conv, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for turn in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "user", "hello"), (None, None, None, "x"), rows[0]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversations.format_conversations(turns).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in got.items()} == {2: (4, 2), 5: (2, 1), None: (1, 1)}
    assert got[2].text.count("<|im_end|>") == 4 and "<| im_end |>" in got[2].text
    parts = conversations.format_conversations(turns, turns_per_part=2).where("conv_id = 2").orderBy("part")
    assert "".join(r.text for r in parts.collect()) == got[2].text
    assert conversations.format_conversations(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    """The chat turns are made up for the test."""
    rows = [(None, n % 3, "user", f"said {n}") for n in range(50)]
    rows += [rows[0], (1, 0, "user", "said 3"), (1, 1, "user", "more"), (2, 0, "user", "said 6")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = conversations.format_conversations(turns).collect()
    lone = [r for r in got if r.conv_id is None]
    assert len(lone) == 48 and {(r.n_turns, r.copies) for r in lone} == {(1, 1)}
    assert {(r.conv_id, r.n_turns, r.copies) for r in got if r.conv_id} == {(1, 2, 1), (2, 1, 2)}


def test_url_verdicts(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    cases = {"http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
             "https://casino.org/": ("casino.org", "/", "org/", "allow"),
             "https://casino.org": ("casino.org", "", None, "block"),
             "https://casinos.net/": ("casinos.net", "/", None, "allow"),
             "https://free-x.net/bets": ("free-x.net", "/bets", None, "block"),
             "https://free.free.net/": ("free.free.net", "/", None, "allow"),
             "org/path": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_shards_are_even_and_stable(docs, nothing):
    names = [f"n{k}" for k in range(20)]
    full, fewer = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    owned = Counter(full)
    assert max(owned.values()) - min(owned.values()) <= 1
    assert len(full) == len(fewer)
    assert sum(a not in (b, 19) for a, b in zip(full, fewer)) < 0.1 * len(full)
    placed = sharding.place_on_shards(docs, names)
    assert placed.count() == docs.count() and placed.where("shard IS NULL").count() == 0
    assert sharding.place_on_shards(nothing, names).count() == 0


def test_stages_tell_rows_with_equal_or_no_ids_apart(spark, scratch):
    """The documents and the benchmark item are made up for the test."""
    import corpus_pipeline
    twice, copied, alone, leaked = (" ".join(f"{name}{n}" for n in range(80)) for name in "abcd")
    rows = [(1, twice), (1, twice), (None, copied), (2, copied), (None, copied), (None, alone), (None, alone),
            (None, leaked)]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t)) for n, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    left = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(left, key=lambda r: r[1]) == [(1, twice), (2, copied), (None, alone)]


def test_pipeline_keeps_clean_documents(spark, tiny):
    import corpus_pipeline
    pieces = corpus_pipeline.run(spark, tiny)
    assert pieces.select("doc_id").distinct().count() > 0.6 * jobs.table(spark, tiny, "documents").count()
    assert pieces.where("offset = 0").count() == pieces.select("sequence_id").distinct().count()

"""Removal of passages that occur more than once, by distributed suffix sorting.

A passage counts when ``length`` bytes of it start anywhere else as well, in
the same document or another.  Comparing all suffixes would move the corpus
many times over, so suffixes are sampled by content: in every window of
``length`` bytes the smallest of its short byte strings is an anchor.  Equal
windows have their anchor at the same place, so it is enough to sort the
suffixes that start at anchors, and of these only those whose first bytes
recur.

Tasks sort their suffixes and send them front-coded: each suffix as the
length it shares with the one before, and the rest.  A loser tree merges the
runs and keeps the shared lengths, so no prefix known to be equal is compared
again.  The merged order with its shared lengths tells how far repeated
passages reach to the right of an anchor, and the bytes before the anchor how far
to the left.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasemill.llm.words import scrambled, slices, text_buffers

BASE = 0x9E3779B97F4A7C15  # of polynomial hashes; odd, so that steps can be undone
PASSAGE_BYTES = 200
ANCHOR_BYTES = 32
SCANNED_BYTES = 1 << 19    # window starts handled at a time
RUN_SUFFIXES = 20_000      # suffixes a task sorts at a time
MERGED_SUFFIXES = 20_000   # merged suffixes judged at a time, or one set with equal starts


class AnchorFinder:
    """Anchors of all windows: (position, hash of the bytes that start there)."""

    def __init__(self, length: int):
        self.length, self.spread = length, length - ANCHOR_BYTES + 1
        size = SCANNED_BYTES + 2 * length
        steps = np.full(size, BASE, np.uint64)
        steps[0] = 1
        self.up = np.multiply.accumulate(steps)
        steps[1:] = pow(BASE, -1, 1 << 64)
        self.down = np.multiply.accumulate(steps)
        self.codes = scrambled(np.arange(1, 257, dtype=np.uint64))

    def _over(self, values: np.ndarray, best: np.ufunc) -> np.ndarray:
        """The best of every ``spread`` neighbours."""
        width = 1
        while 2 * width <= self.spread:
            values = best(values[:-width], values[width:])
            width *= 2
        rest = self.spread - width
        return best(values[:-rest], values[rest:]) if rest else values

    def anchors(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= self.length
        for start in range(0, len(data) - self.length + 1, SCANNED_BYTES):
            part = data[start:start + SCANNED_BYTES + self.length - 1]
            sums = np.append(np.uint64(0), np.cumsum(self.codes[part] * self.up[:len(part)]))
            n = len(part) - ANCHOR_BYTES + 1
            grams = scrambled((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.down[:n])
            # The position makes equal strings differ: the first one of a window counts.
            ranks = (grams & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(n, dtype=np.uint64)
            least = np.where(room[start:start + n - self.spread + 1], self._over(ranks, np.minimum), np.uint64(0))
            edge = np.zeros(self.spread - 1, np.uint64)
            found = np.flatnonzero(self._over(np.concatenate([edge, least, edge]), np.maximum) == ranks)
            at.append(found + start)
            hashes.append(grams[found])
        at, hashes = np.concatenate(at), np.concatenate(hashes)
        at, first = np.unique(at, return_index=True)
        return at, hashes[first]


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes are equal, given that ``known`` of them are."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


class Run:
    """A sorted run of front-coded suffixes, read one by one."""

    def __init__(self, shared: bytes, sizes: bytes, rests: bytes, tags):
        self.coded, self.rests, self.tags = zip(shared, sizes), rests, iter(tags)
        self.at, self.suffix, self.shared, self.tag = 0, b"", 0, None

    def advance(self) -> bool:
        """Step to the next suffix; ``shared`` is what it shares with the last one."""
        for self.shared, size in self.coded:
            self.suffix = self.suffix[:self.shared] + self.rests[self.at:self.at + size]
            self.at += size
            self.tag = next(self.tags)
            return True
        self.suffix = None
        return False


def merged(runs: list[Run]) -> Iterator[tuple[bytes, int, object]]:
    """Merge runs into (suffix, bytes shared with the one before, tag).

    Every run in the loser tree knows how much its suffix shares with the
    last one put out.  Of two runs the one that shares more is smaller; only
    when both share the same are bytes compared, from there on.
    """
    runs = [r for r in runs if r.advance()]
    for run in runs:
        run.shared = 0
    size = 1 << max(len(runs) - 1, 0).bit_length()
    tree: list[Run | None] = [None] * (2 * size)

    def beats(a: Run | None, b: Run | None) -> bool:
        if a is None or a.suffix is None:
            return False
        if b is None or b.suffix is None:
            return True
        if a.shared != b.shared:
            return a.shared > b.shared
        same = shared_length(a.suffix, b.suffix, a.shared)
        first = a.suffix[same:same + 1] <= b.suffix[same:same + 1]
        (b if first else a).shared = same
        return first

    winners = tree[:size] + runs + [None] * (size - len(runs))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else (runs[0] if runs else None)
    leaf = {id(run): size + n for n, run in enumerate(runs)}
    while best is not None and best.suffix is not None:
        yield best.suffix, best.shared, best.tag
        node = leaf[id(best)] // 2
        best.advance()
        while node:
            if beats(tree[node], best):
                tree[node], best = best, tree[node]
            node //= 2


def reaches(shared: np.ndarray, lefts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the furthest and the nearest start before each
    anchor of a window that recurs; -1 where there is none.

    ``shared`` is what each suffix shares with the one before; row i of
    ``lefts`` has the ``sizes[i]`` bytes before it, nearest first.  The window
    that starts d bytes before an anchor recurs when another suffix agrees in
    its first length-d bytes and in the d bytes before it.
    """
    far, near = np.full(len(shared), -1), np.full(len(shared), -1)
    steps = lefts.shape[1]
    codes = scrambled(np.arange(1, 257, dtype=np.uint64))
    base, inverse = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))

    def recurring(d: int, rows: np.ndarray, before: np.ndarray) -> np.ndarray:
        groups = np.cumsum(shared < length - d)[rows].astype(np.uint64)
        keys = scrambled(before ^ scrambled(groups + np.uint64(1 << 40)))
        fits = sizes[rows] >= d
        rows, keys = rows[fits], keys[fits]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        return rows[order[np.append(same, False) | np.append(False, same)]] if len(rows) else rows

    # One hash per suffix stands for the d bytes before it.  It is carried from
    # each d to the next, in both directions, as all of them would fill the memory.
    whole = np.zeros(len(shared), np.uint64)
    for d in range(steps):
        whole = whole * base + codes[lefts[:, d]]
    family = np.cumsum(shared < ANCHOR_BYTES)
    for found, distances in ((far, range(steps, -1, -1)), (near, range(steps + 1))):
        rows = np.arange(len(shared))
        before = whole if found is far else np.zeros(len(shared), np.uint64)
        for d in distances:
            hits = recurring(d, rows, before)
            found[hits[found[hits] < 0]] = d
            if d % 8 == 0:  # sets in which every suffix has its answer need no more looks
                open_ = np.zeros(family[-1] + 1, bool)
                open_[family[rows[found[rows] < 0]]] = True
                left = open_[family[rows]]
                rows, before = rows[left], before[left]
            if not len(rows):
                break
            if found is far and d:
                before = (before - codes[lefts[rows, d - 1]]) * inverse
            elif found is near and d < steps:
                before = before * base + codes[lefts[rows, d]]
    return far, near


class Suffixes:
    """Merged suffixes with what stands before them, in flat arrays."""

    def __init__(self, before: int):
        self.before, self.shared, self.sizes = before, array("H"), array("H")
        self.lefts, self.owners = bytearray(), array("q")

    def __len__(self) -> int:
        return len(self.shared)

    def append(self, shared: int, left: bytes, owner: tuple[int, int, int]) -> None:
        self.shared.append(shared)
        self.sizes.append(len(left))
        self.lefts += left[::-1].ljust(self.before, b"\0")
        self.owners.extend(owner)

    def drop_last(self) -> None:
        del self.shared[-1:], self.sizes[-1:], self.lefts[-self.before:], self.owners[-3:]


TEXT_KEY = ["k1", "k2"]


def keyed(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The carried columns and every text, '' for null, with a 128-bit key (k1, k2)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct(*carried).alias("carried"), text.alias("text"), F.xxhash64(F.lit(1), text).alias("k1"),
                       F.xxhash64(F.lit(2), text).alias("k2"))


def recurring_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(k1, k2, anchors): where in each text the anchors are whose first bytes recur."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, seen = AnchorFinder(length), set()
        for batch in slices(batches, most=SCANNED_BYTES):
            fresh = [key not in seen and not seen.add(key) for key in zip(*(batch.column(k).to_pylist() for k in TEXT_KEY))]
            batch = batch.filter(pa.array(fresh))  # copies of a text teach nothing new
            data, bounds = text_buffers(batch.column("text"))
            at, hashes = finder.anchors(data, bounds)
            row = np.searchsorted(bounds, at, side="right") - 1
            own = [np.asarray(batch.column(k))[row] for k in TEXT_KEY]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, own), pa.array((at - bounds[row]).astype(np.int64)), pa.array(hashes.view(np.int64))],
                [*TEXT_KEY, "at", "start"])

    anchors = texts.mapInArrow(found, "k1 long, k2 long, at long, start long")
    times = F.count(F.lit(1)).over(Window.partitionBy("start"))
    return anchors.withColumn("times", times).where("times > 1") \
        .groupBy(*TEXT_KEY).agg(F.collect_set("at").alias("anchors"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(k1, k2, spans): from where to where each text repeats what occurs elsewhere.

    Spans are in no order and may overlap.
    """
    before = length - ANCHOR_BYTES
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting, last = {}, 0, None
        for batch in slices(batches):
            for k1, k2, text, anchors in zip(*(batch.column(c).to_pylist() for c in (*TEXT_KEY, "text", "anchors"))):
                if (k1, k2) == last:  # copies of a text come one after the other
                    continue
                last, text = (k1, k2), text.encode()
                for at in anchors:
                    suffix = text[at:at + length]
                    part = hash_of(suffix[:ANCHOR_BYTES]) % parts
                    rows.setdefault(part, []).append((suffix, text[max(at - before, 0):at], k1, k2, at))
                    waiting += 1
                    if waiting == RUN_SUFFIXES:
                        yield coded(rows)
                        rows, waiting = {}, 0
        if rows:
            yield coded(rows)

    def hash_of(head: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(head, digest_size=6).digest(), "big")

    def coded(rows: dict[int, list]) -> pa.RecordBatch:
        out = []
        for part, run in rows.items():
            run.sort()
            shared, last = [], b""
            for suffix, *_ in run:
                shared.append(shared_length(last, suffix, 0))
                last = suffix
            out.append((part, np.array(shared, "<u2").tobytes(),
                        np.array([len(r[0]) - s for r, s in zip(run, shared)], "<u2").tobytes(),
                        b"".join(r[0][s:] for r, s in zip(run, shared)),
                        np.array([len(r[1]) for r in run], "<u2").tobytes(), b"".join(r[1] for r in run),
                        np.array([r[2:] for r in run], "<i8").tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int32() if n == 0 else pa.binary()) for n, column in enumerate(zip(*out))],
            ["part", "shared", "sizes", "rests", "left_sizes", "lefts", "owners"])

    def tags(run: dict) -> Iterator[tuple[bytes, tuple[int, int, int]]]:
        owners, at = iter(memoryview(run["owners"]).cast("q")), 0
        for size, owner in zip(memoryview(run["left_sizes"]).cast("H"), zip(owners, owners, owners)):
            yield run["lefts"][at:at + size], owner
            at += size

    def judged(runs: list[dict]) -> Iterator[pa.RecordBatch]:
        block, first = Suffixes(before), 0  # first of the suffixes with equal starts
        for _, shared, (left, owner) in merged([Run(memoryview(run["shared"]).cast("H"), memoryview(run["sizes"]).cast("H"),
                                                    run["rests"], tags(run)) for run in runs]):
            if shared < ANCHOR_BYTES:
                if len(block) - first == 1:
                    block.drop_last()
                if len(block) >= MERGED_SUFFIXES:
                    yield answered(block)
                    block = Suffixes(before)
                first = len(block)
            block.append(shared, left, owner)
        if len(block) - first == 1:
            block.drop_last()
        if len(block):
            yield answered(block)

    def answered(block: Suffixes) -> pa.RecordBatch:
        far, near = reaches(np.asarray(block.shared), np.frombuffer(block.lefts, np.uint8).reshape(-1, before),
                            np.asarray(block.sizes), length)
        hit = far >= 0
        k1, k2, at = np.asarray(block.owners).reshape(-1, 3)[hit].T
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(c)) for c in (k1, k2, at - far[hit], at - near[hit] + length)],
            [*TEXT_KEY, "first", "end"])

    def merged_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs = None, []
        for batch in batches:
            for run in batch.to_pylist():
                if run["part"] != part:
                    yield from judged(runs)
                    part, runs = run["part"], []
                runs.append(run)
        yield from judged(runs)

    runs = texts.join(recurring_anchors(texts.select(*TEXT_KEY, "text"), length), TEXT_KEY).mapInArrow(
            sorted_runs, "part int, shared binary, sizes binary, rests binary, left_sizes binary, "
                         "lefts binary, owners binary")
    spans = runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
        merged_parts, "k1 long, k2 long, first long, end long")
    return spans.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, carried: tuple[str, ...] = ("doc_id",),
                   whole_characters: bool = False) -> DataFrame:
    """Cut every repeated passage out of the texts of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes.  A byte goes when a string of ``length`` bytes that
    covers it starts anywhere else too, in the same text or another;
    passages never run over the end of a text, and all are judged on the
    input.  So of texts with equal bytes nothing stays if they are long
    enough.  Returns one row per input row: the ``carried`` columns, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept (binary, what is left).

    With ``whole_characters``, the rest of a character that is cut in part goes too,
    so that what is left is text.

    A null text is empty.  Rows with equal or null ids are separate texts.
    Other columns are ignored.
    """
    texts = keyed(docs, list(carried))
    copied = texts.groupBy(*TEXT_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marks = repeated_spans(texts, length).join(copied, TEXT_KEY, "full")
    kind = texts.schema["carried"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans, copies in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "copies"))):
                text = text.encode()
                if copies and len(text) >= length:
                    gone = [(0, len(text))]
                else:
                    gone = united([(s["first"], s["end"]) for s in spans or ()])
                edges = [0, *(edge for span in gone for edge in span), len(text)]
                parts = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
                if whole_characters:
                    parts = [part.decode(errors="ignore").encode() for part in parts]
                kept = b"".join(parts)
                rows.append((len(text), len(text) - len(kept), len(gone), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["carried", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(marks, TEXT_KEY, "left").select("carried", "text", "spans", "copies").mapInArrow(
        cut, f"carried {kind}, n_bytes long, n_removed long, n_spans long, kept binary") \
        .select("carried.*", "n_bytes", "n_removed", "n_spans", "kept")

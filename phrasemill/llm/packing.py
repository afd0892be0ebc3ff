"""Packing of tokenized documents into fixed-length training sequences.

Each task tokenizes its documents and packs them by minimum bin slack: for
every sequence takes the longest remainder waiting, and a subset-sum over the
others picks the multiset that comes closest to the room left.  Only what such a set
leaves open is filled by cutting a document.  A task's sequences hold its own
documents alone, so nothing is shuffled, a lost task is simply run again, and
memory is bounded by the pool of waiting remainders.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.words import slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZED_BYTES = 24 << 20
POOL_TOKENS = 2_000_000    # tokens of remainders that wait in a task

# The split of a text into parts that byte-level BPE encodes one by one.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that no visible character follows; such texts are encoded whole.
_WIDE_GAP = r" ([\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"


def byte_ranks(definition: dict) -> dict[bytes, int]:
    """Ids of a byte-level BPE vocabulary by the bytes they stand for.

    The vocabulary writes each byte as one visible character: printable
    Latin-1 characters stand for themselves, the other bytes follow from
    code point 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"] for t in definition.get("added_tokens", ())}
    return {bytes(byte[c] for c in token): i
            for token, i in definition["model"]["vocab"].items() if token not in special}


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word of a batch once.

    Byte-level BPE splits a text before every space that a visible character
    follows, so a word's ids don't depend on its neighbours.
    """

    def __init__(self, definition: str):
        import tiktoken

        parsed = json.loads(definition)
        model = tiktoken.Encoding(
            "words", pat_str=PARTS, mergeable_ranks=byte_ranks(parsed),
            special_tokens={t["content"]: t["id"] for t in parsed.get("added_tokens", ())})
        self.ids = lambda text: np.array(model.encode(text, allowed_special="all"), "<u4")
        self.spaced = np.zeros(model.n_vocab, bool)
        self.spaced[[i for token, i in byte_ranks(parsed).items() if token[:1] == b" "]] = True

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space before it, as bytes."""
        parts = [self.ids(" " + " ".join(words[at:at + 1000].to_pylist()))
                 for at in range(0, len(words), 1000)]
        ids = np.concatenate([np.zeros(0, "<u4"), *parts])
        bounds = np.append(np.flatnonzero(self.spaced[ids]), len(ids)).astype(np.int64) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(words),
                                     [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, _WIDE_GAP)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = np.asarray(split.offsets)[:-1]
        words = split.values.dictionary_encode()
        later = np.ones(len(words), bool)
        later[first] = False
        heads = split.values.take(pa.array(first)).to_pylist()
        used = words.indices.filter(pa.array(later))
        _, bounds, data = self._words(words.dictionary).take(used).buffers()
        bounds = np.frombuffer(bounds, np.int64) if len(used) else np.zeros(1, np.int64)
        at = np.append(first - np.arange(len(first)), len(used))
        data = memoryview(data) if data is not None else b""
        for k, alone in enumerate(whole.to_pylist()):
            if alone:
                yield self.ids(texts[k].as_py()).tobytes()
            else:
                yield self.ids(heads[k]).tobytes() + data[bounds[at[k]]:bounds[at[k + 1]]]


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many remainders of each length to take so that the total comes
    closest to ``capacity`` without passing it.

    ``counts[n]`` remainders of length n wait.  Bit s of a bitset says that
    total s can be reached; lengths are added longest first until the
    capacity itself can be reached, and the counts are read backwards.
    """
    within = (1 << (capacity + 1)) - 1
    reached, lengths = [1], []
    for length in np.flatnonzero(counts[:capacity + 1])[::-1].tolist():
        bits, left, step = reached[-1], min(int(counts[length]), capacity // length), 1
        while left:
            step = min(step, left)
            bits |= (bits << (step * length)) & within
            left -= step
            step *= 2
        reached.append(bits)
        lengths.append(length)
        if bits >> capacity:
            break
    total = reached.pop().bit_length() - 1
    taken = {}
    for length, before in zip(reversed(lengths), reversed(reached)):
        n = 0
        while not before >> total & 1:
            total -= length
            n += 1
        if n:
            taken[length] = n
    return taken


class SequencePacker:
    """Packs documents' ids into sequences; yields (document, start, ids,
    sequence, offset) pieces.  A document is any object that stands for it."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, pool: int = POOL_TOKENS, first: int = 0):
        self.capacity, self.pool, self.sequence = capacity, pool, first
        self.counts = np.zeros(capacity + 1, np.int64)
        self.waiting: dict[int, list] = defaultdict(list)
        self.tokens = 0

    def _wait(self, document, start: int, ids: bytes) -> None:
        n = len(ids) // 4
        self.counts[n] += 1
        self.waiting[n].append((document, start, ids))
        self.tokens += n

    def _take(self, n: int):
        self.counts[n] -= 1
        self.tokens -= n
        return self.waiting[n].pop()

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        size = 4 * self.capacity
        whole = len(ids) // size * size
        for at in range(0, whole, size):
            yield document, at // 4, ids[at:at + size], self.sequence, 0
            self.sequence += 1
        if len(ids) > whole:
            self._wait(document, whole // 4, ids[whole:])
        if self.tokens > self.pool:
            yield from self._pack(self.pool // 2)

    def _pack(self, leave: int) -> Iterator[tuple]:
        while self.tokens > max(leave, self.capacity - 1):
            longest = int(np.flatnonzero(self.counts)[-1])
            yield *self._take(longest), self.sequence, 0
            offset = longest
            for n, times in fullest(self.counts, self.capacity - longest).items():
                for _ in range(times):
                    yield *self._take(n), self.sequence, offset
                    offset += n
            if offset < self.capacity:  # every waiting remainder is longer than the gap: cut one
                gap = self.capacity - offset
                document, start, ids = self._take(int(np.flatnonzero(self.counts)[-1]))
                yield document, start, ids[:4 * gap], self.sequence, offset
                self._wait(document, start + gap, ids[4 * gap:])
            self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Pack all that waits.  The last tokens, fewer than a sequence, go
        to sequences whose lengths are powers of two, which need no padding."""
        yield from self._pack(0)
        rest = [item for n in sorted(self.waiting, reverse=True) for item in self.waiting[n]]
        left, offset, size = self.tokens, 0, 0
        for document, start, ids in rest:
            while ids:
                if offset == size:
                    size, offset = 1 << (left.bit_length() - 1), 0
                    left -= size
                piece = ids[:4 * (size - offset)]
                yield document, start, piece, self.sequence, offset
                offset += len(piece) // 4
                start += len(piece) // 4
                ids = ids[len(piece):]
                self.sequence += offset == size
        self.waiting.clear()
        self.counts[:] = self.tokens = 0


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                   end: int = END_OF_DOCUMENT, pool: int = POOL_TOKENS) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``definition`` is a byte-level BPE tokenizer in JSON.  Each document's
    ids are followed by ``end``.  Returns one row per piece: doc_id, start
    (ids of the document before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (position in the sequence).
    Every id lies in exactly one piece, and offsets have no gaps.

    A null or empty text is the end id alone.  Rows with equal or null ids are
    packed each for itself.  An empty table gives no rows.  Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    last = np.array([end], "<u4").tobytes()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        packer = SequencePacker(capacity, pool, TaskContext.get().partitionId() << 33)
        kind, pieces = None, []

        def rows() -> pa.RecordBatch:
            whole, start, ids, sequence, offset = zip(*pieces)
            out = pa.RecordBatch.from_arrays([
                pa.array([d[0] for d in whole], kind), pa.array(start, pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array([d[1] for d in whole], pa.int64()), pa.array(sequence, pa.int64()),
                pa.array(offset, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            pieces.clear()
            return out

        for batch in slices(batches, most=TOKENIZED_BYTES):
            kind = batch.column("doc_id").type
            ids_of = tokenizer.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                pieces += packer.add((doc_id, len(ids) // 4 + 1), ids + last)
            if pieces:
                yield rows()
        pieces += packer.finish()
        if pieces:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(
        packed, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

"""Vectorised word hashing over the byte buffers of Arrow text columns.

Everything here works on whole texts of many rows at once, without making a
Python string per word.  Texts are UTF-8 bytes; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
# A-Z as a-z, every other ASCII character but a-z and 0-9 as a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SLICE_BYTES = 4 << 20      # text handled at a time
HASHED_BYTES = 1 << 18     # bytes hashed at a time; bounds the 64-bit arrays


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        ends = text_buffers(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            upto = int(np.searchsorted(ends, ends[row] + most, side="right")) - 1
            upto = min(max(upto, row + 1), batch.num_rows)
            yield batch.slice(row, upto - row)
            row = upto


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends
    (one bound more than texts).  A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def plain_words(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of letters, digits and characters beyond ASCII of a text."""
    return (text or b"").translate(PLAIN).split()


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits texts into words at the given separator bytes and hashes them.

    A word's hash is a polynomial over its bytes modulo 2**64, read off
    prefix sums, so the cost is per byte and not per word.
    """

    def __init__(self, separators: bytes = WHITESPACE):
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = scrambled(np.arange(1, 257, dtype=np.uint64))
        self.base, self.inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, HASHED_BYTES)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text its first word's
        number (one more than texts).  No word spans two texts."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.inside[data]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        cuts = bounds[1:-1]
        both = cuts[inside[cuts] & inside[cuts + 1]]  # texts that meet inside a run of word bytes
        begins[both] = stops[both] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return starts, ends, np.searchsorted(starts, bounds)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word, lower-cased."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            upto = max(at + 1, int(np.searchsorted(ends, low + HASHED_BYTES, side="right")))
            self._powers(int(ends[upto - 1] - low))
            part = self.codes[self.lower[data[low:ends[upto - 1]]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * self.up[:len(part)], out=sums[1:])
            first, last = starts[at:upto] - low, ends[at:upto] - low
            out[at:upto] = (sums[last] - sums[first]) * self.down[first]
            at = upto
        return scrambled(out)

    def stems(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = 4) -> np.ndarray:
        """A 64-bit hash of the first ``size`` bytes of each word, lower-cased."""
        code = np.zeros(len(starts), np.uint64)
        for k in range(size):
            at = starts + k
            byte = self.lower[data[np.minimum(at, len(data) - 1)]].astype(np.uint64) if len(data) else code
            code = (code << np.uint64(8)) | np.where(at < ends, byte, np.uint64(0))
        return scrambled(code + np.uint64(1 << 40))

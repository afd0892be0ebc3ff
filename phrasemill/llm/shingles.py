"""Word shingles and their MinHash signatures, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from phrasemill.llm.words import WordHasher, scrambled, text_buffers

SHINGLE_WORDS = 5


class Shingler:
    """Distinct shingles of whole texts as 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z as
    a-z.  A text with fewer words than a shingle has one shingle of all its
    words; a text without words has none.
    """

    def __init__(self, size: int = SHINGLE_WORDS):
        self.size = size
        self.hasher = WordHasher()

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' distinct shingles, each text's in ascending order, and their bounds."""
        data, bounds = text_buffers(texts)
        starts, ends, first = self.hasher.words(data, bounds)
        words = self.hasher.hashes(data, starts, ends)
        count = np.diff(first)
        sizes = np.where(count < self.size, np.minimum(count, 1), count - self.size + 1)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
        rolled = np.zeros(len(owner), np.uint64)
        for k in range(self.size):
            inside = begin + k < first[owner + 1]
            word = words[np.minimum(begin + k, max(len(words) - 1, 0))] if len(words) else rolled
            rolled = np.where(inside, scrambled(rolled + word), rolled)
        order = np.lexsort((rolled, owner))
        rolled, owner = rolled[order], owner[order]
        fresh = np.ones(len(rolled), bool)
        fresh[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
        rolled, owner = rolled[fresh], owner[fresh]
        return rolled, np.searchsorted(owner, np.arange(len(sizes) + 1))


class MinHasher:
    """Signatures of shingle sets: the minimum of each of many hash functions."""

    def __init__(self, functions: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 32, functions, np.uint64).astype(np.uint32) | np.uint32(1)
        self.terms = rng.integers(0, 1 << 32, functions, np.uint64).astype(np.uint32)

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row per text; a text without shingles has the largest values."""
        out = np.full((len(bounds) - 1, len(self.factors)), 0xFFFFFFFF, np.uint32)
        full = np.flatnonzero(np.diff(bounds) > 0)
        if len(full):
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            high = shingles.astype(np.uint32)
            for n, (factor, term) in enumerate(zip(self.factors, self.terms)):
                mixed = (low ^ term) * factor
                mixed ^= mixed >> np.uint32(15)
                mixed = (mixed + high) * factor
                mixed ^= mixed >> np.uint32(16)
                out[full, n] = np.minimum.reduceat(mixed, bounds[full])
        return out

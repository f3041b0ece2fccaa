"""Word shingling and circulant MinHash signatures (Li and Li, 2022) with LSH banding."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512


def split_words(text: str | None) -> list[bytes]:
    """Split `text` on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def extract_shingles(text: str | None, size: int) -> set[bytes]:
    """Return the distinct shingles of `size` words. A shorter text gives one shingle, or none if it has no words."""
    words = split_words(text)
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def _hash_columns(columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(columns), np.uint64)
    for column in columns.T:
        hashes = (hashes + column) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle that `extract_shingles` would produce."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
    if not len(word_hashes):
        return np.empty(0, np.int64)
    hashes = np.sort(
        _hash_columns(sliding_window_view(word_hashes, min(size, len(word_hashes))))
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with two permutations: the first permutes the input, and the second is shifted by one per hash function.

    The band count is chosen so that sets with Jaccard `similarity` share no band with probability at most `miss`.
    """

    similarity: float
    miss: float = 1e-6
    band_rows: int = 6
    universe: int = 2**20
    seed: int = 0

    @cached_property
    def bands(self) -> int:
        mismatch_prob = 1 - self.similarity**self.band_rows
        return math.ceil(math.log(self.miss, mismatch_prob)) if mismatch_prob else 1

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant shifts of the second, indexed by (position, shift)."""
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * self.band_rows
        first, second = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        return first, sliding_window_view(
            np.resize(second, self.universe + num_hashes - 1), num_hashes
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set: its minimum value under each shift."""
        initial_permutation, shifted = self._permutations
        indices = initial_permutation[hashes % self.universe]
        starts = range(0, len(indices), _SHINGLES_PER_BATCH)
        return np.min(
            [
                shifted[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0)
                for start in starts
            ],
            axis=0,
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(hashes):
            return hashes
        bands = self.signature(hashes).reshape(self.bands, -1)
        return _hash_columns(
            np.column_stack([np.arange(self.bands, dtype=np.uint32), bands])
        )

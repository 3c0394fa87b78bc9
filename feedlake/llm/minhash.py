"""b-bit MinHash of word shingles (Li and König, "b-Bit Minwise Hashing", 2010).

A signature stores only the lowest bits of each min-hash. They are packed as bit planes, least
significant plane first, so that one XOR and one popcount compare 64 min-hashes.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from math import sqrt
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted per batch for long texts.
_SHINGLE_BATCH_SIZE = 512


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that the low bits depend on all input bits."""
    product = (values ^ (values >> 29)) * _MULTIPLIER
    return product ^ (product >> 32)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    return _mix_bits(reduce(lambda acc, column: _mix_bits(acc) + column, columns))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches texts whose shingle Jaccard similarity is at least `percent`.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6, and its
    estimate falls below the cutoff with probability about 1e-6. The false negative rate is far
    lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 4
    margin_deviations: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % 64 or self.permutations < self.bands * self.band_rows:
            raise ValueError(
                "permutations must be a multiple of 64, and enough for all bands"
            )

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.permutations)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        return multipliers | 1, offsets

    def _shifted[T: (list, np.ndarray)](self, words: T) -> list[T]:
        """Return shifted slices of `words`, where slice i holds word i of every shingle.

        A text shorter than `shingle_words` produces a single shingle.
        """
        width = min(self.shingle_words, len(words))
        return [words[shift : len(words) - width + 1 + shift] for shift in range(width)]

    def shingles(self, words: list[bytes]) -> set[bytes]:
        """Return the full set of shingles for a text."""
        return set(map(b" ".join, zip(*self._shifted(words), strict=True)))

    def sketch(self, words: list[bytes]) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the distinct shingle count, band keys and packed signature of non-empty `words`."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = np.sort(_combine_hashes(self._shifted(word_hashes)))
        n_shingles = 1 + int(np.count_nonzero(hashes[1:] != hashes[:-1]))

        multipliers, offsets = self._coefficients
        min_hashes = np.full(self.permutations, (1 << 32) - 1, np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)

        band_hashes = min_hashes[: self.bands * self.band_rows].reshape(
            self.band_rows, self.bands
        )
        band_keys = _combine_hashes(
            [np.arange(self.bands, dtype=np.uint64), *band_hashes]
        )
        bit_planes = (
            _mix_bits(min_hashes) >> np.arange(self.bits, dtype=np.uint64)[:, None]
        ) & 1
        return (
            n_shingles,
            band_keys.view(np.int64),
            np.packbits(bit_planes.astype(bool)).view(np.int64),
        )

    def _corrected[T: (Column, np.ndarray)](self, mismatches: T) -> T:
        """Estimate similarity from a mismatch count, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signatures."""
        plane_width = self.permutations // 64

        def count_mismatches(offset: int) -> Column:
            bit_planes = [
                left[i].bitwiseXOR(right[i])
                for i in range(offset, self.bits * plane_width, plane_width)
            ]
            return F.bit_count(reduce(Column.bitwiseOR, bit_planes))

        return self._corrected(reduce(add, map(count_mismatches, range(plane_width))))

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute `estimate` in NumPy for `signature` against each row of `candidates`."""
        bit_planes = (
            (signature ^ candidates)
            .view(np.uint64)
            .reshape(-1, self.bits, self.permutations // 64)
        )
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(axis=1)
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair should be verified."""
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = threshold + (1 - threshold) * collision_prob
        std_dev = sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - self.margin_deviations * std_dev

    def is_link(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

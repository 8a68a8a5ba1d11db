"""Shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from fundlens.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, mix64, ranges
from fundlens.llm.words import split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching operations for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A signature stores the low ``bits`` of the minimum under
    each of ``permutations`` hash functions. The LSH bands and the estimate cut-off are each tuned
    for a false negative probability of at most ``miss_chance`` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 4
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "A signature needs 1, 2, 4 or 8 bits a minimum, in whole 64-bit words"
            )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per LSH band allowed by ``miss_chance``, to minimise candidate pairs."""
        valid_row_counts = (
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - self.threshold**rows) ** (self.permutations // rows)
            <= self.miss_chance
        )
        return max(valid_row_counts, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be compared exactly."""
        trials = self.permutations
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        cumulative_prob = 0.0
        for matches in range(trials + 1):
            combinations = math.comb(trials, matches)
            cumulative_prob += (
                combinations
                * match_prob**matches
                * (1 - match_prob) ** (trials - matches)
            )
            if cumulative_prob > self.miss_chance:
                break
        return self._corrected(matches)

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

        ASCII letters are lowercased. A text with too few words yields one shingle, or none if it
        has no words.
        """
        words = split_words([text.lower() for text in texts])
        width = self.shingle_words
        starts = counts_to_offsets(words.counts + width)
        padded_hashes = np.zeros(starts[-1] + width, np.uint64)
        padded_hashes[ranges(starts[:-1], words.counts)] = words.hashes
        rolling_hashes = padded_hashes[:-width]
        for step in range(1, width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + padded_hashes[step : step - width]
            )

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = mix64(rolling_hashes[ranges(starts[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], counts_to_offsets(is_new)[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return MinHash values, one row per set and one column per permutation (zeros if empty)."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        multipliers = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        raw_minima = np.empty((len(multipliers), len(non_empty)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, raw_minima, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        # Rehash the minima because the low bits of a product depend on only a few bits of the shingle.
        minima[non_empty] = mix64(raw_minima.T.astype(np.uint64))
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all minima in that band match."""
        num_bands = self.permutations // self.band_rows
        banded = minima[:, : num_bands * self.band_rows].reshape(
            len(minima), num_bands, self.band_rows
        )
        return (banded.sum(axis=2) + np.arange(num_bands, dtype=np.uint64)).view(
            np.int64
        )

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Build signatures by packing the low bits of the minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & (2**self.bits - 1)).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(fields << shifts, axis=2).view(np.int64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate one set's Jaccard similarity to others by counting differing signature fields."""
        diff_bits = (signature ^ other_signatures).view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(
            axis=-1, dtype=np.int64
        )
        return self._corrected(self.permutations - mismatches)

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check the exact Jaccard similarity against the threshold using integer arithmetic."""
        numerator, denominator = self._exact_threshold
        return denominator * intersection_size >= numerator * union_size

    def _corrected(self, matches):
        """Estimate similarity from a match count, correcting for random collisions in the low bits."""
        collision_prob = 0.5**self.bits
        return (matches / self.permutations - collision_prob) / (1 - collision_prob)

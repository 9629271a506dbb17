"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

import math
from dataclasses import dataclass

import numpy as np

from siltworks.llm.arrays import GOLDEN_GAMMA, mix64

SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
# Reject a pair only if its sketch estimate is more than this many standard deviations below the threshold.
SKETCH_MARGIN = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with enough bands to miss a pair at the Jaccard `threshold` with probability at most `miss_rate`."""

    threshold: float
    miss_rate: float = 1e-6

    @property
    def band_rows(self) -> int:
        """The most rows per band with a collision probability of at least 0.25 at the threshold, clamped to 1-16."""
        return max(
            [1, *(rows for rows in range(1, 17) if self.threshold**rows >= 0.25)]
        )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log(max(1 - self.threshold**self.band_rows, 0.5))
        )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set: its minimum under each permutation, hashed with that permutation's seed."""
        seeds = mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.n_samples), np.uint64)
        for sample_index, (multiplier, xor_mask) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            # Without the XOR mask, a shingle that hashes to 0 would be the minimum under every permutation.
            np.bitwise_xor(values, xor_mask, out=permuted)
            permuted *= multiplier | 1
            min_hashes[non_empty, sample_index] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes + seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature with one LSH key per band. Keys are distinct across bands."""
        return (
            signatures.reshape(len(signatures), self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask over odd sketch pairs that is false where similarity is almost certainly below the threshold."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / self.n_samples)
        return self.estimate(left, right) >= self.threshold - SKETCH_MARGIN * std_dev

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from pairs of odd sketches. Shared MinHash values cancel out in the XOR."""
        set_bit_fraction = np.bitwise_count(left ^ right).sum(axis=1) / SKETCH_BITS
        symmetric_diff_size = (
            -SKETCH_BITS
            / 2
            * np.log(np.maximum(1 - 2 * set_bit_fraction, 1 / SKETCH_BITS))
        )
        return 1 - symmetric_diff_size / (2 * self.n_samples)


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one odd sketch per signature: a row of 64-bit words in which each MinHash value flips one bit."""
    sketches = np.zeros(len(signatures) * SKETCH_WORDS, np.uint64)
    bit_indices = signatures % np.uint64(SKETCH_BITS)
    word_indices = (bit_indices // np.uint64(64)).view(
        np.int64
    ) + SKETCH_WORDS * np.arange(len(signatures))[:, None]
    np.bitwise_xor.at(
        sketches,
        word_indices.ravel(),
        (np.uint64(1) << bit_indices % np.uint64(64)).ravel(),
    )
    return sketches.reshape(-1, SKETCH_WORDS)

"""Word shingles, MinHash signatures, LSH bands and odd sketches.

An odd sketch flips one bit for each MinHash value. Values shared by two sets cancel in the XOR of their sketches, so
the Hamming distance depends only on the values that differ. All of the bits therefore go towards distinguishing high
similarities (Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from pickpace.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    random_odd_integers,
)
from pickpace.llm.texts import WordHashes, tokenize_on_whitespace

# Maximum probability that the sketch comparison rejects a pair whose similarity is exactly at the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and sketch parameters for near-duplicate detection.

    A pair exactly at the ``threshold`` shares no LSH band with probability ``(1 - threshold ** band_rows) ** bands``.
    This is three in a million with the defaults, and falls rapidly for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    sketch_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.sketch_words)
            < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes must be positive"
            )

    def is_reached(self, intersection_size, union_size):
        """Check whether Jaccard similarity meets the threshold, in integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    @cached_property
    def most_odd_bits(self) -> int:
        """The Hamming distance cutoff that a pair at the threshold exceeds with at most the false negative rate.

        Each MinHash value differs with probability ``1 - threshold``, in which case it flips two random bits of the
        XOR. The distribution of the distance is computed exactly over all values.
        """
        num_bits = 64 * self.sketch_words
        set_bit_fraction = np.arange(num_bits + 1) / num_bits
        pmf = np.eye(1, num_bits + 1)[0]
        for _ in range(self.bands * self.band_rows):
            flipped_pmf = pmf
            for _ in range(2):
                flipped_pmf = np.roll(
                    flipped_pmf * (1 - set_bit_fraction), 1
                ) + np.roll(flipped_pmf * set_bit_fraction, -1)
            pmf = self.threshold * pmf + (1 - self.threshold) * flipped_pmf
        return int(np.searchsorted(pmf.cumsum(), 1 - _SKETCH_FALSE_NEGATIVE_RATE))

    def estimate(self, hamming_distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        num_bits = 64 * self.sketch_words
        if 2 * hamming_distance >= num_bits:
            return 0.0
        return max(
            1
            + num_bits
            / (4 * self.bands * self.band_rows)
            * math.log(1 - 2 * hamming_distance / num_bits),
            0.0,
        )

    def shingles(self, strings: pa.Array) -> WordHashes:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words is a single shingle."""
        offsets, word_hashes = tokenize_on_whitespace(strings)
        text_ids = offsets_to_segment_ids(offsets)
        remaining_words = offsets[text_ids + 1] - np.arange(len(word_hashes))
        hashes = mix64(word_hashes)
        for shift in range(1, self.shingle_words):
            hashes = np.where(
                remaining_words > shift,
                mix64(hashes + np.roll(word_hashes, -shift)),
                hashes,
            )
        is_shingle = (remaining_words >= self.shingle_words) | changes(text_ids)
        text_ids = text_ids[is_shingle]
        hashes = hashes[is_shingle].view(np.int64)
        offsets = lengths_to_offsets(is_shingle)[offsets]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_distinct = changes(hashes) | changes(text_ids)
        return WordHashes(lengths_to_offsets(is_distinct)[offsets], hashes[is_distinct])

    def samples(self, shingles: WordHashes) -> np.ndarray:
        """Return each set's MinHash signature over ``bands * band_rows`` permutations. Empty sets use zero minima."""
        multipliers = random_odd_integers(
            np.random.default_rng(0), self.bands * self.band_rows, np.uint32
        )
        values = shingles.hashes.astype(np.uint32)
        non_empty_indices = np.flatnonzero(np.diff(shingles.offsets))
        signatures = np.zeros((len(shingles.offsets) - 1, len(multipliers)), np.uint64)
        starts = shingles.offsets[non_empty_indices]
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures[non_empty_indices] = np.transpose(min_hashes)
        return mix64(
            signatures << np.uint64(32) | np.arange(len(multipliers), dtype=np.uint64)
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(len(signatures), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        num_bits = 64 * self.sketch_words
        bit_indices = (signatures % np.uint64(num_bits)).view(np.int64) + np.arange(
            len(signatures)
        )[:, None] * num_bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * num_bits) & 1
        )
        return (
            np.packbits(parity)
            .view(np.int64)
            .reshape(len(signatures), self.sketch_words)
        )


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each of ``other_sketches``."""
    return np.bitwise_count((sketch ^ other_sketches).view(np.uint64)).sum(axis=-1)

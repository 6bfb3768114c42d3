"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham).

An odd sketch flips one bit for each MinHash sample. Samples shared by two texts cancel in the XOR
of their sketches, so its popcount estimates similarity more accurately the more similar they are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headroom.llm.words import (
    mix64,
    run_starts,
    split_words,
    text_slices,
    window_hashes,
)

_LSH_FALSE_NEGATIVE_RATE = 1e-5
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and sketch parameters for near-duplicate text detection."""

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    samples: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.samples % 32 or self.samples < self.bands:
            raise ValueError(
                "samples must be a multiple of 32, and no fewer than the bands"
            )

    @property
    def bits(self) -> int:
        return 2 * self.samples

    @property
    def band_rows(self) -> int:
        """Maximum samples per band that meet the target false negative rate at the threshold."""
        choices = range(1, self.samples // self.bands + 1)
        valid = (
            r
            for r in choices
            if (1 - self.threshold**r) ** self.bands <= _LSH_FALSE_NEGATIVE_RATE
        )
        return max(valid, default=1)

    @cached_property
    def max_distance(self) -> int:
        """Maximum Hamming distance of near duplicates, allowing five standard deviations."""
        flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * flips / self.bits)
        sample_var = 2 * flips * self.threshold * parity_bias**2
        sketch_var = self.bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        return math.ceil(
            self.bits / 2 * (1 - parity_bias) + 5 * math.sqrt(sample_var + sketch_var)
        )

    def estimate(self, distance):
        """Estimate the Jaccard similarity of texts whose sketches differ in `distance` bits."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as sorted 64-bit hashes."""
        padding = self.shingle_words - 1
        for text_slice in text_slices(texts):
            words = split_words(pc.ascii_lower(texts[text_slice]))
            # Zero padding separates adjacent texts and completes a short text's only shingle.
            padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
            windows = window_hashes(padded, self.shingle_words)
            for row, n_words in enumerate(np.diff(words.bounds)):
                start = words.bounds[row] + row * padding
                shingles = np.sort(
                    windows[start : start + max(n_words - padding, min(n_words, 1))]
                )
                yield shingles[run_starts(shingles)]

    def min_hashes(self, shingles: np.ndarray) -> np.ndarray:
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full(self.samples, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                * self._multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = mix64(mix64(np.arange(1, self.samples + 1, dtype=np.uint64)))
        return seeds.astype(np.uint32) | np.uint32(1)

    def bands_and_sketches(
        self, min_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and odd sketch (as 64-bit words) of each MinHash signature."""
        n_texts = len(min_hashes)
        hashes = mix64(
            mix64(
                min_hashes | np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
            )
        )
        banded = hashes[:, : self.bands * self.band_rows].reshape(
            n_texts, self.bands, -1
        )
        bit_indices = (hashes % np.uint64(self.bits)).view(np.int64)
        bit_indices += np.arange(n_texts)[:, None] * self.bits
        parities = np.bincount(bit_indices.ravel(), minlength=n_texts * self.bits) & 1
        sketches = np.packbits(parities).view(np.int64).reshape(n_texts, -1)
        return banded.sum(axis=2).view(np.int64), sketches


def sketch_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between `sketches`."""
    words = sketches.view(np.uint64)
    return np.bitwise_count(words[:, None] ^ words).sum(axis=2, dtype=np.int32)

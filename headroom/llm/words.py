"""Vectorised word splitting and n-gram hashing for batches of texts, for use on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert consecutive run `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def slice_by_size(sizes, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. A larger item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `bounds`. An empty run sums to zero."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.ones(len(sorted_columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in sorted_columns]
    )
    return np.flatnonzero(is_start)


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in `texts`, and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    sizes = run_sums(is_word, sizes_to_bounds(parts.value_lengths()))
    return words if is_word.all() else words.filter(is_word), sizes_to_bounds(sizes)


class Words(NamedTuple):
    """Dictionary-encoded words. Text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        distinct_hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in word_bytes]
        return np.array(distinct_hashes, np.uint64)[self.codes]


def split_words(texts: pa.Array) -> Words:
    words, bounds = flatten_words(texts)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multiplier."""
    mixed = values ^ (values >> np.uint64(31))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly combining half-width windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        current_width += step
    return hashes

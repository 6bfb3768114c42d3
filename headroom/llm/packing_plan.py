"""Compute a sequence packing plan from a histogram of piece lengths.

Follows Krell et al., Efficient Sequence Packing without Cross-contamination. The problem size
depends on the sequence length, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences, each with `pieces[length]` pieces of each length."""

    pieces: Counter
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * copies for length, copies in self.pieces.items())


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, resolution: int = 512
) -> list[Pattern]:
    """Return patterns of at most `capacity` tokens that together cover `histogram` exactly.

    Lengths are rounded up to one of `resolution` sizes, and every combination of two or three
    sizes that fills a sequence is enumerated. Repeat counts are fitted to the histogram by
    non-negative least squares and rounded. Remaining pieces are packed by best-fit decreasing.
    """
    resolution = min(resolution, capacity)
    residual = +Counter(histogram)
    lengths_by_size = [[] for _ in range(resolution + 1)]
    for length in sorted(residual, reverse=True):
        lengths_by_size[-(-length * resolution // capacity)].append(length)
    demand = np.array(
        [sum(residual[n] for n in lengths) for lengths in lengths_by_size], float
    )

    candidates = full_patterns(resolution)
    repeats = np.rint(fit_repeats(candidates, demand))
    patterns = []
    for pattern_idx in np.flatnonzero(repeats):
        bins = [lengths_by_size[size] for size in candidates[pattern_idx] if size]
        patterns += _allocate_lengths(bins, int(repeats[pattern_idx]), residual)
    return _pack_residuals(patterns, residual, capacity)


def full_patterns(total: int) -> np.ndarray:
    """Enumerate all sorted triples that sum to `total`. A leading 0 denotes a pair."""
    triples = [
        (smallest, middle, total - smallest - middle)
        for smallest in range(total // 3 + 1)
        for middle in range(max(smallest, 1), (total - smallest) // 2 + 1)
    ]
    return np.array(triples, np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts for `patterns` to the per-size `demand` by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are sizes,
    which keeps the rounding loss small.
    """
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    usage = np.zeros((0, len(demand)))
    # The inverse of usage @ usage.T is updated as patterns enter and leave the active set.
    gram_inv = np.zeros((0, 0))
    for _ in range(20 * len(demand)):
        gradient = (demand - repeats @ usage)[patterns.T].sum(axis=0)
        if gradient.max(initial=0) <= 1e-7 * demand.max():
            break
        entering = gradient.argmax()
        new_row = np.bincount(patterns[entering], patterns[entering] > 0, len(demand))
        projection_coeffs = gram_inv @ (usage @ new_row)
        schur_complement = np.square(new_row - projection_coeffs @ usage).sum()
        if schur_complement < 1e-9:
            break
        border = np.append(projection_coeffs, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        usage = np.vstack([usage, new_row])

        while (unconstrained := gram_inv @ (usage @ demand)).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            keep_mask = np.arange(len(active)) != leaving
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            usage = usage[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(patterns))


def _allocate_lengths(
    bins: list[list[int]], repeats: int, residual: Counter
) -> Iterator[Pattern]:
    """Allocate one length from each of `bins` up to `repeats` times, decrementing `residual`."""
    while repeats:
        pieces = Counter()
        for lengths in bins:
            length = next((n for n in lengths if residual[n] > pieces[n]), None)
            if length is None:
                return
            pieces[length] += 1
        allocated = min(
            repeats, *(residual[length] // copies for length, copies in pieces.items())
        )
        residual.subtract(
            {length: copies * allocated for length, copies in pieces.items()}
        )
        repeats -= allocated
        yield Pattern(pieces, allocated)


def _pack_residuals(
    patterns: list[Pattern], residual: Counter, capacity: int
) -> list[Pattern]:
    """Pack the remaining pieces by best-fit decreasing, updating identical sequences in bulk."""
    by_slack = [[] for _ in range(capacity + 1)]
    for pattern in [*patterns, Pattern(Counter(), residual.total())]:
        by_slack[capacity - pattern.tokens].append(pattern)
    for length, count in sorted(residual.items(), reverse=True):
        while count:
            slack = next(
                slack for slack in range(length, capacity + 1) if by_slack[slack]
            )
            pieces, repeats = by_slack[slack].pop()
            copies = min(slack // length, count)
            allocated = min(repeats, count // copies)
            extended = Pattern(pieces + Counter({length: copies}), allocated)
            by_slack[slack - copies * length].append(extended)
            if allocated < repeats:
                by_slack[slack].append(Pattern(pieces, repeats - allocated))
            count -= copies * allocated
    return [pattern for group in by_slack[:capacity] for pattern in group]

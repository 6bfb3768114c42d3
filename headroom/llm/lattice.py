"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions.

Its Voronoi cells are more spherical than cubes, so nearby points collide more often at the same
cell volume.
"""

import math
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import combinations, count, product

import numpy as np

from headroom.llm.words import mix64

_MIN_OCCUPANCY = 48
_FINEST_SCALE = 0.75
_TRIALS = 8000


def _build_root_vectors() -> np.ndarray:
    """Return the 240 root vectors, the offsets from a lattice point to its nearest neighbours."""
    axes = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    half_integer_roots = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


ROOTS = _build_root_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row (Conway and Sloane, Fast Quantizing and Decoding)."""
    integer = _nearest_even_sum_points(points)
    half_integer = _nearest_even_sum_points(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integer).sum(1) <= np.square(
        points - half_integer
    ).sum(1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer vector with an even sum.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    flip_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, flip_cols] += np.where(
        points[odd_rows, flip_cols] > rounded[odd_rows, flip_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: each table projects a unit vector, times `scale`, onto `blocks` lattices."""

    tables: int
    blocks: int
    scale: float
    probes: int = 4
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def plan(cls, n_vectors: int, threshold: float, recall: float) -> "LatticeHash":
        """Choose a cell size that makes random collisions rare, and enough tables for `recall`.

        Smaller cells need more tables, so the target occupancy grows slowly with `n_vectors`.
        """
        occupancy = max(_MIN_OCCUPANCY, math.cbrt(n_vectors))
        random_collision_prob = min(0.02, occupancy / max(n_vectors, 1))
        for blocks in count(1):
            scale = random_collision_prob ** (-1 / (8 * blocks)) / math.sqrt(
                4 * math.pi
            )
            if scale <= _FINEST_SCALE:
                break
        single_table = cls(1, blocks, scale)
        # Projections are Gaussian for any input, so pairs at the threshold can be sampled directly.
        left, noise = np.random.default_rng(0).normal(
            0, scale, (2, _TRIALS, 8 * blocks)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        left_keys = single_table._probe(left, 0)
        right_keys = single_table._probe(right, 0)
        collided = (
            (left_keys[:, :1] == right_keys) | (right_keys[:, :1] == left_keys)
        ).any(axis=1)
        miss_rate = np.clip(1 - collided.mean(), 1 / _TRIALS, 1 - 1 / _TRIALS)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by (vector, table, probe). Probe 0 is the vector's own cell."""
        return np.stack(
            [self.table_cells(unit_vectors, table) for table in range(self.tables)], 1
        )

    def table_cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cell keys for one table, indexed by (vector, probe)."""
        dimensions = unit_vectors.shape[1]
        projected = unit_vectors @ self._projections(dimensions)[table]
        return self._probe(projected, salt=dimensions * self.tables + table)

    def _projections(self, dimensions: int) -> np.ndarray:
        """Return each table's projection matrix, caching only the most recent dimensionality."""
        if dimensions not in self._drawn:
            shape = (self.tables, dimensions, 8 * self.blocks)
            self._drawn.clear()
            self._drawn[dimensions] = np.random.RandomState(dimensions).normal(
                0, self.scale, shape
            )
        return self._drawn[dimensions]

    @cached_property
    def _weights(self) -> np.ndarray:
        return mix64(mix64(np.arange(1, 8 * self.blocks + 1, dtype=np.uint64))).view(
            np.int64
        )

    @cached_property
    def _steps(self) -> np.ndarray:
        """Key offsets to neighbouring cells, which are constant as keys are linear in the point."""
        return (self._weights.reshape(-1, 8) @ (2 * ROOTS).astype(np.int64).T).ravel()

    def _probe(self, projected: np.ndarray, salt: int) -> np.ndarray:
        """Return the keys of each point's cell and of the cells across its nearest boundaries."""
        nearest = nearest_points(projected.reshape(-1, 8))
        base_keys = (2 * nearest).astype(np.int64).reshape(
            projected.shape
        ) @ self._weights + salt
        boundary_scores = ((nearest - projected.reshape(-1, 8)) @ ROOTS.T).reshape(
            -1, len(self._steps)
        )
        keys = [base_keys]
        rows = np.arange(len(base_keys))
        # Repeated argmin is faster than argpartition for selecting a few of hundreds of boundaries.
        for _ in range(self.probes - 1):
            nearest_boundary = boundary_scores.argmin(axis=1)
            boundary_scores[rows, nearest_boundary] = np.inf
            keys.append(base_keys + self._steps[nearest_boundary])
        return np.stack(keys, axis=1)

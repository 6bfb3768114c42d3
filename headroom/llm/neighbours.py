"""Shared helpers for near-duplicate search: tiling of skewed buckets and connected components."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.cluster import save_step, get_shuffle_partitions
from headroom.llm.words import run_starts
from headroom.operators.frames import project, aggregate_by
from headroom.operators.graph import connected_components
from headroom.operators.joins import lookup_join

TILE_KEYS = ("bucket", "low_block", "high_block")


def bucket_sizes(members: DataFrame, weight: str = "1") -> DataFrame:
    """Return each bucket's `size` and its largest cluster as `core`, with size `core.known`."""
    size_exprs = {
        "size": f"sum({weight})",
        "known": f"sum(if(cluster IS NULL, 0, {weight}))",
    }
    clusters = aggregate_by(members, ["bucket", "cluster"], **size_exprs)
    return aggregate_by(
        clusters, ["bucket"], size="sum(size)", core="max((known, cluster))"
    )


def assign_tiles(members: DataFrame, block_size: int, weight: str = "1") -> DataFrame:
    """Assign `members` (bucket, id, cluster) to tiles of about two blocks of `block_size`.

    Members of the same `cluster` are already known to match; null means no cluster. Every other
    pair in a bucket is compared in exactly one tile (keyed by `TILE_KEYS`), as determined by
    `Tile.open_pairs`. A cluster large enough for dedicated blocks is never tiled with itself, so
    the cost of a large duplicate group is linear in its size. Each member contributes `weight`
    to the size of its block.
    """
    layouts = project(
        bucket_sizes(members, weight).where("size > greatest(core.known, 1)"),
        "bucket",
        core_cluster="core.cluster",
        core_size=f"if(core.known > {block_size}, core.known, 0)",
        core_blocks=f"ceil(core_size / {block_size})",
        mixed_blocks=f"ceil((size - core_size) / {block_size})",
    )
    block_assignments = project(
        lookup_join(members, layouts, ["bucket"], "inner"),
        *members.columns,
        in_core="core_blocks > 0 AND cluster <=> core_cluster",
        block="if(in_core, mixed_blocks, 0)"
        " + pmod(xxhash64(id), if(in_core, core_blocks, mixed_blocks))",
        partners="sequence(0, mixed_blocks + if(in_core, 0, core_blocks) - 1)",
    )
    return project(
        project(block_assignments, "*", partner="explode(partners)"),
        *members.columns,
        "block",
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )


class Tile(dict[str, np.ndarray]):
    """The members of one tile within a task, as NumPy arrays keyed by column name."""

    def open_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs of row indices to those this tile is responsible for comparing."""

        def differs(name: str) -> np.ndarray:
            return self[name][left] != self[name][right]

        mask = differs("id") & (
            differs("cluster") | self["alone"][left] | self["alone"][right]
        )
        if self["low_block"][0] != self["high_block"][0]:
            mask &= differs("block")
        return left[mask], right[mask]


def map_tiles(
    members: DataFrame, compare: Callable[[Tile], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `compare` to each tile of `members` and return the resulting rows.

    Most tiles are tiny, so they are streamed in sorted batches rather than one group at a time.
    The partition count is fixed because comparison costs more than the data size suggests.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row for tile in _iter_complete_tiles(batches) for row in compare(tile)
        )
        for rows in batched(results, 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *TILE_KEYS
    )
    return repartitioned.sortWithinPartitions(*TILE_KEYS).mapInArrow(
        compare_tiles, schema
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    partial_tile = {}
    for batch in batches:
        arrays = dict(zip(batch.schema.names, batch.columns))
        arrays |= {
            "alone": batch["cluster"].is_null(),
            "cluster": batch["cluster"].fill_null(0),
        }
        columns = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in arrays.items()
        }
        for name, buffered in partial_tile.items():
            columns[name] = np.concatenate([buffered, columns[name]])
        starts = run_starts(*(columns[name] for name in TILE_KEYS)).tolist()
        for start, stop in pairwise(starts):
            yield Tile({name: column[start:stop] for name, column in columns.items()})
        partial_tile = {name: column[starts[-1] :] for name, column in columns.items()}
    if partial_tile:
        yield Tile(partial_tile)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find `roots` and return each row's smallest reachable row."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `id` in a two-column edge list with its `component_id`, the smallest member id."""
    labels = save_step(connected_components(edges))
    min_ids = aggregate_by(labels, ["component"], component_id="min(node)")
    return lookup_join(labels, min_ids, ["component"]).selectExpr(
        "node AS id", "component_id"
    )

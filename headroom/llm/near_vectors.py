"""Near-duplicate grouping for embeddings, using E8 lattice LSH and cosine verification.

Two vectors collide when either probes the other's cell. Each pair is counted only in the first
hash table where it collides, so links are aggregated within tasks and never emitted as rows.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, desc, lit, nullif

from headroom.cluster import save_step
from headroom.llm.inputs import read_corpus
from headroom.llm.lattice import LatticeHash
from headroom.llm.neighbours import (
    Tile,
    map_tiles,
    merge_components,
    label_components,
    assign_tiles,
)
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.operators.joins import lookup_join

_MAX_CLIQUES = 512
_ROWS_PER_BATCH = 256
_IS_VALID_EMBEDDING = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x != 0)"""


def group_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 2048,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept`
    (whether the row has that id) for each input row.

    Pairs with cosine similarity below `threshold` are never linked. A pair exactly at the
    threshold is found with probability `recall`, and closer pairs with higher probability.
    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Rows with a null id are unlinked and `kept`, with a
    null `component_id`. Rows that share an id are represented by their maximum valid embedding.
    Other columns are ignored, and empty input gives empty output.
    """
    input_df = project(vectors, id="CAST(vec_id AS BIGINT)", embedding="embedding")
    valid = input_df.filter(f"id IS NOT NULL AND {_IS_VALID_EMBEDDING}")
    deduped = save_step(aggregate_by(valid, ["id"], embedding="max(embedding)"))
    lattice = LatticeHash.plan(deduped.count(), threshold, recall)

    cells_udf = _make_vector_udf(
        "array<long>", lambda vecs: map(np.ravel, lattice.cells(vecs))
    )
    indexed = save_step(deduped.withColumn("cells", cells_udf("embedding")))
    clique_udf = _make_clique_udf(
        _dense_cell_centroids(indexed, block_size // 8), threshold
    )
    clustered = save_step(
        indexed.select("id", "cells", clique_udf("embedding").alias("cluster"))
    )

    members = project(
        clustered.selectExpr("id", "cluster", "posexplode(cells) AS (probe, bucket)"),
        "bucket",
        "id",
        "cluster",
        table=f"probe DIV {lattice.probes}",
        at_home=f"probe % {lattice.probes} = 0",
    )
    tiles = lookup_join(assign_tiles(members, block_size), deduped, ["id"], "inner")
    tile_links = map_tiles(
        tiles,
        lambda tile: _link_tile(tile, lattice, threshold),
        "id long, root long, links long",
    )
    all_links = save_step(union_by_name([tile_links, _clique_links(clustered)]))

    link_counts = aggregate_by(all_links, ["id"], links="sum(links)")
    linked = link_counts.join(label_components(all_links.select("id", "root")), "id")
    return project(
        lookup_join(
            input_df.select("id"), linked.toDF("id", "links", "smallest"), ["id"]
        ),
        vec_id="id",
        n_links="coalesce(links, 0)",
        component_id="coalesce(smallest, id)",
        kept="vec_id <=> component_id",
    )


def _to_matrix_and_norms(embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stack equal-length vectors into a float64 matrix and return it with its row norms."""
    matrix = np.concatenate(embeddings).reshape(len(embeddings), -1)
    # Only float64 inputs can overflow or underflow when squared. Exact rescaling prevents that.
    if matrix.dtype == np.float64:
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    matrix = matrix.astype(np.float64, copy=False)
    return matrix, np.linalg.norm(matrix, axis=1)


def _make_vector_udf(return_type: str, func):
    """Build an Arrow UDF that calls `func` on one matrix of unit vectors per vector length."""

    def apply(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        vectors = embeddings.to_numpy(zero_copy_only=False)
        results = []
        for length in np.unique(lengths):
            matrix, norms = _to_matrix_and_norms(vectors[lengths == length])
            results += list(func(matrix / norms[:, None]))
        return pa.array(results).take(np.argsort(lengths, kind="stable").argsort())

    return arrow_udf(apply, return_type)


def _dense_cell_centroids(indexed: DataFrame, min_size: int) -> list[np.ndarray]:
    """Return the centroids of the densest cells in the first hash table, densest first."""
    home_cells = project(indexed, "embedding", cell="cells[0]")
    sizes = aggregate_by(home_cells, ["cell"], size="count(*)").filter(
        f"size > {min_size}"
    )
    dense = broadcast(sizes.orderBy(desc("size"), "cell").limit(_MAX_CLIQUES))
    exploded = home_cells.join(dense, "cell").selectExpr(
        "size", "cell", "posexplode(embedding)"
    )
    means = aggregate_by(exploded, ["size", "cell", "pos"], mean="avg(col)")
    centroid_expr = "sort_array(collect_list((pos, mean))).mean"
    centroids = aggregate_by(means, ["size", "cell"], centre=centroid_expr)
    return [np.array(row.centre) for row in sorted(centroids.collect(), reverse=True)]


def _make_clique_udf(centroids: list[np.ndarray], threshold: float):
    """Build a UDF for the index of the first centroid within half the threshold angle, or null.

    By the triangle inequality, any two vectors that close to the same centroid are linked, so the
    largest duplicate groups need no internal pairwise comparisons. All other candidate pairs are
    still compared.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def match_centroid(unit_vecs: np.ndarray) -> np.ndarray:
        labels = np.full(len(unit_vecs), -1)
        for index, center in enumerate(centroids):
            if (
                len(center) == unit_vecs.shape[1]
                and 0 < (norm := math.hypot(*center)) < math.inf
            ):
                labels[(labels < 0) & (unit_vecs @ (center / norm) >= min_cosine)] = (
                    index
                )
        return labels

    return lambda column: nullif(
        _make_vector_udf("long", match_centroid)(column), lit(-1)
    )


def _clique_links(clustered: DataFrame) -> DataFrame:
    members = clustered.filter("cluster IS NOT NULL").select("id", "cluster")
    cliques = aggregate_by(members, ["cluster"], root="min(id)", links="count(*) - 1")
    return lookup_join(members, cliques, ["cluster"]).drop("cluster")


def _link_tile(tile: Tile, lattice: LatticeHash, threshold: float) -> Iterable[tuple]:
    """Return each linked member's id, local `root` and count of links first found in this tile."""
    home_rows = np.flatnonzero(tile["at_home"])
    if not len(home_rows):
        return ()
    matrix, norms = _to_matrix_and_norms(tile["embedding"])
    ids, table = tile["id"], tile["table"][0]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(home_rows), _ROWS_PER_BATCH):
        batch = home_rows[start : start + _ROWS_PER_BATCH]
        is_similar = (
            matrix[batch] @ matrix.T / (norms[batch, None] * norms) >= threshold
        )
        is_similar[np.arange(len(batch)), batch] = False
        if not is_similar.any():
            continue
        home_idx, probe_idx = np.nonzero(is_similar)
        pairs = np.array(tile.open_pairs(batch[home_idx], probe_idx))
        if pairs.size:
            rows, local_pairs = np.unique(pairs, return_inverse=True)
            unit_vecs = matrix[rows] / norms[rows, None]
            pairs = rows[
                _filter_first_collisions(
                    local_pairs, ids[rows], unit_vecs, lattice, table
                )
            ]
            link_counts += np.bincount(pairs.ravel(), minlength=len(ids))
            roots = merge_components(roots, *pairs)
    linked = np.flatnonzero(link_counts)
    return zip(
        ids[linked].tolist(), ids[roots[linked]].tolist(), link_counts[linked].tolist()
    )


def _filter_first_collisions(
    pairs: np.ndarray,
    ids: np.ndarray,
    unit_vecs: np.ndarray,
    lattice: LatticeHash,
    table: int,
) -> np.ndarray:
    """Keep the (home, probe) pairs that do not collide in any hash table before `table`.

    Most similar pairs collide in the first table, so hashing stops as soon as no pairs remain.
    If two vectors probe each other's cells, the pair is counted in the smaller id's home cell.
    """

    def collides(
        home_idx: np.ndarray, probe_idx: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        return (cells[home_idx, :1] == cells[probe_idx]).any(axis=1)

    for earlier_table in range(table):
        cells = lattice.table_cells(unit_vecs, earlier_table)
        pairs = pairs[:, ~(collides(*pairs, cells) | collides(*pairs[::-1], cells))]
        if not pairs.size:
            return pairs
    cells = lattice.table_cells(unit_vecs, table)
    return pairs[:, (ids[pairs[0]] < ids[pairs[1]]) | ~collides(*pairs[::-1], cells)]


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, near-duplicate group and `kept` flag."""
    return group_near_vectors(read_corpus(spark, data_dir, "embeddings"))

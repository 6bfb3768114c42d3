from unittest.mock import patch

import numpy as np
import pytest

from headroom.llm.lattice import ROOTS, LatticeHash, nearest_points
from headroom.llm.near_vectors import _link_tile, group_near_vectors, near_vector_groups
from headroom.llm.neighbours import Tile
from tests.llm.corpus import with_conflicting_columns, reference_connected_components
from tests.support import assert_same_rows, rows_of, values


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random vectors whose cosine similarity to the unit `vectors` is exactly `cosine`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert (
        len(np.unique(ROOTS, axis=0)) == 240
        and (np.square(ROOTS).sum(axis=1) == 2).all()
    )
    assert not (nearest.sum(axis=1) % 2).any() and not np.ptp(nearest % 1, axis=1).any()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**9])
def test_lsh_plan_meets_recall_target_with_few_false_positives_at_any_scale(n_vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.plan(n_vectors, 0.9, recall=0.99)
    left = normalize_vectors(rng.normal(size=(1000, 64)))

    def compute_collision_rate(right):
        left_cells = lattice.cells(left)
        right_cells = lattice.cells(right)
        return (
            (
                (left_cells[..., :1] == right_cells)
                | (right_cells[..., :1] == left_cells)
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert compute_collision_rate(make_vectors_at_cosine(rng, left, 0.9)) > 0.97
    assert (
        compute_collision_rate(normalize_vectors(rng.normal(size=left.shape)))
        <= 5000 / n_vectors + 0.002
    )


def test_probes_select_nearest_neighbouring_cells():
    lattice = LatticeHash(1, 1, 1)
    points = np.random.default_rng(4).normal(0, 3, (200, 8))
    neighbours = nearest_points(points)[:, None] + ROOTS
    by_distance = np.square(neighbours - points[:, None]).sum(axis=2).argsort(axis=1)
    closest = np.take_along_axis(neighbours, by_distance[:, :3, None], axis=1)
    expected = lattice._probe(closest.reshape(-1, 8), 0)[:, 0].reshape(-1, 3)
    assert (np.sort(lattice._probe(points, 0)[:, 1:]) == np.sort(expected)).all()


def test_projections_are_cached_until_dimension_changes():
    lattice = LatticeHash(3, 2, 0.5)
    low_dim = normalize_vectors(np.ones((1, 4)))
    high_dim = normalize_vectors(np.ones((1, 9)))
    with patch("numpy.random.RandomState", wraps=np.random.RandomState) as rng_spy:
        cells = [
            lattice.cells(vectors)
            for vectors in (low_dim, low_dim, high_dim, high_dim, low_dim)
        ]
    assert rng_spy.call_count == 3 and (cells[0] == cells[-1]).all()


@pytest.mark.parametrize("table, links", [(0, [(1, 1, 1), (2, 1, 1)]), (8, [])])
def test_duplicates_colliding_in_any_table_are_hashed_for_only_one_table(table, links):
    zeros = np.zeros(3, np.int64)
    tile = Tile(
        id=np.array([1, 2, 3]),
        embedding=np.array([[3.0, 4.0], [6.0, 8.0], [4.0, -3.0]]),
        table=zeros + table,
        **dict.fromkeys(["at_home", "alone"], zeros == 0),
        **dict.fromkeys(["cluster", "low_block", "high_block"], zeros),
    )
    with patch.object(
        LatticeHash, "_probe", autospec=True, side_effect=LatticeHash._probe
    ) as spy:
        assert list(_link_tile(tile, LatticeHash(9, 1, 0.5), 0.9)) == links
    assert spy.call_count == 1


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    left = normalize_vectors(rng.normal(size=(1000, 64)))
    right = [
        *make_vectors_at_cosine(rng, left[:500], 0.900001),
        *make_vectors_at_cosine(rng, left[500:], 0.899999),
    ]
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.vstack([left, right]).tolist())
    )
    linked = values(
        group_near_vectors(embeddings_df).filter("n_links > 0"),
        "component_id",
        "n_links",
    )
    assert len(linked) >= 970 and all(
        component < 500 and n == 1 for component, n in linked
    )


def test_dense_clusters_match_all_pairs_reference(spark):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(3, 32)))
    cluster_specs = [(0, 300, 0.995), (0, 100, 0.95), (1, 150, 1), (2, 120, 0.95)]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centres[n], (size, 1)), cosine)
        for n, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, normalize_vectors(rng.normal(size=(300, 32)))])
    )
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        dict(
            vec_id=n,
            n_links=int(row.sum()) - 1,
            component_id=component_ids[n],
            kept=component_ids[n] == n,
        )
        for n, row in enumerate(adjacency)
    ]
    embeddings_df = make_embeddings_df(
        spark, enumerate((vectors * rng.uniform(1, 3, (len(adjacency), 1))).tolist())
    )
    assert_same_rows(
        rows_of(group_near_vectors(embeddings_df, recall=1 - 1e-7, block_size=128)),
        expected,
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    matched_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
    ]
    unmatched_rows = [(23, [3.0, 4.0, 0.0]), (24, [-3.0, -4.0]), (None, [3.0, 4.0])]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors * 2), *matched_rows, *unmatched_rows]
        )
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 23, 24, None]]
    expected = [*singletons, *[(n, 2, 20, n == 20) for n, _ in matched_rows]]
    assert sorted(values(group_near_vectors(embeddings_df)), key=str) == sorted(
        expected, key=str
    )
    assert group_near_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_handles_edge_cases_in_single_precision(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")]]
    matched_rows = [
        (20, [3.0, 4.0]),
        (20, [1.0, -9.0]),
        (21, [2.4e38, 3.2e38]),
        (22, [3e-44, 4e-44]),
    ]
    unmatched_rows = [(23, [3.0, 4.0, 0.0]), (None, [3.0, 4.0])]
    rows = [*enumerate(invalid_vectors), *matched_rows, *unmatched_rows]
    groups_df = group_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    singletons = [(n, 0, n, True) for n in [*range(5), 23, None]]
    expected = [*singletons, *[(n, 2, 20, n == 20) for n, _ in matched_rows]]
    assert sorted(values(groups_df), key=str) == sorted(expected, key=str)


def test_returns_one_row_per_sample_vector(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    assert values(near_vector_groups(spark, sample_dir), "vec_id") == values(
        embeddings_df, "vec_id"
    )

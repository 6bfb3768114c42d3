import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from headroom.llm import near_texts
from headroom.llm.neighbours import map_tiles, assign_tiles
from headroom.llm.odd_sketches import SimilarityConfig, sketch_distances
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    mutate_text,
    reference_near_duplicates,
    make_edge_case_docs,
    generate_random_text,
    load_sample_docs,
    shingles,
)
from tests.support import assert_same_rows, rows_of, values


def test_sample_groups_match_all_pairs_reference(spark, sample_dir):
    actual = rows_of(near_texts.near_copy_groups(spark, sample_dir))
    assert_same_rows(actual, reference_near_duplicates(load_sample_docs(sample_dir)))


@pytest.mark.parametrize("percent, crowd", [(50, 1024), (75, 1024), (75, 0)])
def test_handles_chains_dense_clusters_ties_and_edge_cases(
    spark, monkeypatch, percent, crowd
):
    monkeypatch.setattr(near_texts, "CROWD_PLACES", crowd)
    words = generate_random_text(20, 600).split()
    chain = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    broken_chain = [
        " ".join(words[start : start + 73]) for start in range(400, 520, 10)
    ]
    crowd = [mutate_text(generate_random_text(21, 120), n, n % 6) for n in range(700)]
    shared_passage_texts = [
        f"{generate_random_text(22, 60)} {generate_random_text(1000 + n, 6 + n % 20)}"
        for n in range(400)
    ]
    edge_case_variants = [
        "ONE",
        "two WORDS",
        "É",
        "é",
        mutate_text(generate_random_text(0, 30_000), 1, 50),
        generate_random_text(3, 60),
    ]
    texts = chain + broken_chain + crowd + shared_passage_texts + edge_case_variants
    ids = random.Random(0).sample(range(1000, 2**62), len(texts))
    docs = [
        *make_edge_case_docs(),
        *zip(ids, texts),
        (-5, generate_random_text(2, 60)),
        (500, generate_random_text(1, 70)),
    ]

    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    groups_df = near_texts.group_near_duplicates(
        docs_df, SimilarityConfig(percent / 100)
    )
    assert_same_rows(rows_of(groups_df), reference_near_duplicates(docs, percent))


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_random_text(1, 80)
    other_text = generate_random_text(2, 80)
    docs = [
        (3, text),
        (2, mutate_text(text, 1, 1)),
        (4, other_text),
        (4, other_text),
        (5, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    deduplicated_df = near_texts.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [(2,), (4,), (5,), (None,)]
    assert near_texts.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("changes, tolerance", [(1, 0.012), (4, 0.02), (11, 0.035)])
def test_odd_sketch_accuracy_improves_with_similarity(changes, tolerance):
    config, errors = SimilarityConfig(), []
    for seed in range(60):
        texts = [
            generate_random_text(seed, 400),
            mutate_text(generate_random_text(seed, 400), seed, changes),
        ]
        signatures = np.array(
            [
                config.min_hashes(shingle_set)
                for shingle_set in config.shingle_sets(pa.array(texts))
            ]
        )
        distance = sketch_distances(config.bands_and_sketches(signatures)[1])[0, 1]
        left, right = map(shingles, texts)
        errors.append(config.estimate(distance) - len(left & right) / len(left | right))
        assert distance <= config.max_distance
    assert (
        np.sqrt(np.mean(np.square(errors))) < tolerance and abs(np.mean(errors)) < 0.01
    )


def test_bounded_tiles_cover_each_candidate_pair_once_and_skip_intra_cluster_pairs(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    clusters = [7] * 300 + [0] * 5 + [None] * 25
    members = [(1, n, cluster) for n, cluster in enumerate(clusters)] + [
        (2, 0, 7),
        (2, 1, 7),
    ]
    members_df = spark.createDataFrame(members, "bucket long, id long, cluster long")

    def summarize_tile(tile):
        pairs = tile.open_pairs(*np.triu_indices(len(tile["id"])))
        yield len(tile["id"]), np.sort(tile["id"][np.transpose(pairs)]).tolist()

    tiled_df = assign_tiles(members_df, block_size=10)
    tiles = map_tiles(
        tiled_df, summarize_tile, "size long, pairs array<array<long>>"
    ).collect()
    pairs = combinations(range(len(clusters)), 2)
    expected = [
        [a, b] for a, b in pairs if clusters[a] is None or clusters[a] != clusters[b]
    ]
    assert sorted(pair for tile in tiles for pair in tile.pairs) == expected
    assert len(tiles) <= 3 * 30 + 6 and max(tile.size for tile in tiles) < 40

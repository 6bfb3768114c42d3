"""Test data skew, where a third of all rows share one hot key: the same row, ID or passage."""

import pytest

from headroom.cluster import save_step
from headroom.llm import near_texts
from headroom.llm.columns import with_salt
from headroom.llm.passages import remove_repeated_passages
from tests.llm.corpus import make_documents_df, mutate_text, generate_random_text
from tests.support import values


@pytest.mark.parametrize("source", [save_step, lambda df: df])
def test_salting_distributes_duplicate_rows_evenly(spark, source):
    skewed_df = source(
        spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    )
    group_sizes = dict(
        values(with_salt(skewed_df, "group", 30).groupBy("group").count())
    )
    assert sorted(group_sizes) == list(range(30)) and max(group_sizes.values()) < 450


def test_hot_keys_do_not_affect_results(spark):
    duplicate_rows = [(5, generate_random_text(0, 80))] * 1000
    same_id_rows = [
        (7, mutate_text(generate_random_text(n % 500 + 1, 80), n, 1))
        for n in range(1000)
    ]
    same_text_rows = [(100 + n, generate_random_text(0, 80)) for n in range(1000)]
    docs_df = make_documents_df(spark, duplicate_rows + same_id_rows + same_text_rows)
    deduplicated_df = near_texts.drop_near_duplicates(docs_df)
    assert values(deduplicated_df.groupBy("doc_id").count()) == [(5, 1), (7, 500)]
    removal_counts_df = remove_repeated_passages(docs_df).selectExpr(
        "doc_id < 100 AS is_first", "n_removed"
    )
    assert values(removal_counts_df.groupBy(*removal_counts_df.columns).count()) == [
        (False, 80, 1000),
        (True, 0, 2000),
    ]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_map_tiles = near_texts.map_tiles
    tiled_row_counts = []

    def map_tiles_spy(members_df, *args):
        tiled_row_counts.append(members_df.count())
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(near_texts, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(near_texts, "CROWD_PLACES", 50)
    docs = [
        (n, f"{generate_random_text(0, 60)} {generate_random_text(n, 12 + n % 20)}")
        for n in range(1, 3001)
    ]
    groups_df = near_texts.group_near_duplicates(
        make_documents_df(spark, [*docs, (0, f"{docs[18][1]} more")])
    )
    assert values(groups_df.filter("NOT kept"), "doc_id", "component_id") == [(19, 0)]
    assert sum(tiled_row_counts) < 20 * len(docs)

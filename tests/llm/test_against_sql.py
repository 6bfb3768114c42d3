"""Check that hash- and sketch-based queries match exact word comparisons in DuckDB."""

import pytest

from headroom.crosscheck import duckdb_sql
from headroom.llm.near_texts import near_copy_groups
from headroom.llm.passages import repeated_passage_removal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_docs,
    generate_random_text,
    load_sample_docs,
)
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write the sample, the edge cases, and duplicates of edge cases with a shared or null ID."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = [
        *load_sample_docs(sample_dir),
        *make_edge_case_docs(),
        (-1, generate_random_text(2, 60)),
        (-2, generate_random_text(3, 60)),
    ]
    make_documents_df(spark, docs).write.parquet(f"{output_dir}/documents.parquet")
    return output_dir


@pytest.mark.parametrize("query", [near_copy_groups, repeated_passage_removal])
def test_query_matches_duckdb_sql(spark, corpus_dir, query):
    expected = run_sql(corpus_dir, duckdb_sql(query.__name__))
    assert_same_rows(rows_of(query(spark, corpus_dir)), expected)

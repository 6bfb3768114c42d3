"""Helpers for adding an operator's output columns to a DataFrame with arbitrary extra columns.

An output column replaces an input column of the same name; all other input columns pass through.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, pmod

from headroom.cluster import save_step
from headroom.llm.words import WORD_PATTERN, text_slices
from headroom.operators.frames import project
from headroom.operators.joins import lookup_join


def sanitize_text(column: str) -> str:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(CAST({column} AS STRING)), '')"


def extract_words(text: str) -> str:
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


TEXT = sanitize_text("text")
DOC_ID = "CAST(doc_id AS BIGINT)"
# Non-null composite key that distinguishes rows even when IDs are null or shared by different texts.
DOC_KEY = f"named_struct('id', {DOC_ID}, 'version', xxhash64(text))"


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the quoted column names of `df` that are not in `exclude` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as columns, evaluating it exactly once per row.

    Spark inlines a regular column's expression into every filter on it, and even into lambda
    bodies. A generator acts as an optimization barrier that prevents this.
    """
    fields = inline(array(struct_column))
    return df.select(*other_columns(df, df.select(fields).columns), fields)


def with_salt(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Add a salt `column` that distributes rows, including duplicates, evenly across buckets.

    The Parquet row index distinguishes duplicates and is deterministic across retries, so input
    that is not read from Parquet files is materialized first.
    """
    try:
        row_index = df.metadataColumn("_metadata").row_index
        return df.withColumn(column, pmod(F.hash("doc_id", row_index), n_buckets))
    except AnalysisException:
        saved_df = save_step(df)
        return saved_df.withColumn(
            column, pmod(F.hash("doc_id", "_metadata.row_index"), n_buckets)
        )


def join_doc_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, /, **exprs: str
) -> DataFrame:
    """Join `annotations_df` on `doc_key` and add `exprs`, computed from `text` and the annotations."""
    keyed_df = project(docs_df, input="struct(*)", doc_key=DOC_KEY)
    joined_df = project(
        lookup_join(keyed_df, annotations_df, ["doc_key"]), "*", text="input.text"
    )
    return project(
        joined_df, *(f"input.{name}" for name in other_columns(docs_df, exprs)), **exprs
    )


def transform_texts(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a `transform` that filters rows or rewrites `text`, leaving other columns unchanged."""
    passthrough_columns = ", ".join(other_columns(docs_df, ["text"]))
    transformed_df = transform(
        project(docs_df, "doc_id", "text", rest=f"struct({passthrough_columns})")
    )
    return transformed_df.selectExpr("rest.*", "text").selectExpr(
        *other_columns(docs_df, ())
    )


def make_text_udf(
    schema: str, make_batch_fn: Callable[[], Callable[[pa.Array], dict]]
) -> Callable:
    """Create an Arrow UDF that maps a text column to a struct with the fields in `schema`.

    `make_batch_fn` is called once per task. The function it returns receives a few megabytes of
    complete texts at a time and returns one array per field.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in text_slices(batch):
                yield pa.record_batch(batch_fn(batch[chunk])).to_struct_array()

    return arrow_udf(apply, schema)

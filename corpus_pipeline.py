"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), and all but the last preserve the input schema. A document
is dropped if a stage removes all of its words; documents that had no words to begin with are
handled by the quality rules. See the operators' docstrings for edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headroom.cluster import build_session, save_step
from headroom.llm.columns import transform_texts
from headroom.llm.inputs import read_corpus, tokenizer_file
from headroom.llm.line_templates import drop_template_lines
from headroom.llm.near_texts import drop_near_duplicates
from headroom.llm.packing import (
    WORD_TOKENIZER,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
    with_checksums,
)
from headroom.llm.passages import remove_repeated_passages
from headroom.llm.quality import apply_quality_rules, learn_quality_rules
from headroom.llm.words import WORD_PATTERN


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rule and the rules learned from `labels`."""
    rules = learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    return transform_texts(
        docs, lambda df: apply_quality_rules(df, rules).filter("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each recurring line template from all but the first document that contains it."""
    keep_condition = (col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN)
    return transform_texts(
        docs, lambda df: drop_template_lines(df, keep_first=True).filter(keep_condition)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each passage of 50 or more words from all but the first document that contains it."""
    keep_condition = "n_removed = 0 OR n_removed < n_words"
    return transform_texts(
        docs, lambda df: remove_repeated_passages(df).filter(keep_condition)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a packed sequence."""
    return with_checksums(
        assign_pieces_to_sequences(
            tokenize_into_pieces(docs, tokenizer_file(WORD_TOKENIZER))
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's `documents`, saving each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder to write the placed pieces to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

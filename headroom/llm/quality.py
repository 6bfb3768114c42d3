"""Quality filtering with interpretable rules learned from labelled documents.

Statistics and rules are Spark expressions, so filtering is one scan with no Python UDF or shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from headroom.llm.columns import TEXT, with_struct_fields, other_columns, extract_words
from headroom.llm.decision_lists import Rule, first_match, learn_rules
from headroom.llm.inputs import read_corpus
from headroom.llm.words import WORD_PATTERN
from headroom.operators.frames import to_aliased_columns, project, aggregate_by

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Rule features as (numerator, denominator). Ratios are comparable across text lengths.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}

_WINDOWS = """transform(
    slice(words, 1, greatest(size(words) - 2, 0)),
    (word, at) -> concat_ws(' ', word, words[at + 1], words[at + 2]))"""
# Sorting makes duplicate trigrams adjacent. Skip the sort for texts without duplicates.
_SORTED_WINDOWS = """if(
    size(array_distinct(windows)) = size(windows),
    array(),
    sort_array(transform(windows, (words, at) -> struct(words, at))))"""
_REPEATED_WORDS = """array_distinct(flatten(transform(
    filter(sorted, (it, n) -> it.words IN (get(sorted, n - 1).words, get(sorted, n + 1).words)),
    it -> array(it.at, it.at + 1, it.at + 2))))"""

_STEPS = (
    {
        "words": extract_words("text"),
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        "n_symbols": "bigint(regexp_count(text, '[#*$%&|<>]'))",
        "n_sentence_ends": "regexp_count(text, '[.!?]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
    },
    {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(length(concat_ws('', words)))",
        "n_lines": "size(lines)",
        "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
        "windows": _WINDOWS,
    },
    {"sorted": _SORTED_WINDOWS},
    {"n_repeat_words": f"bigint(size({_REPEATED_WORDS}))"},
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add `BASE_COUNTS`, `FEATURES` and `base_failed`, computed over each row's full `text`.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines`
    non-blank lines that duplicate an earlier line, and `n_repeat_words` words covered by a
    repeated word trigram. All statistics are zero for null and empty texts.
    """
    df = project(docs, input="struct(*)", text=TEXT)
    for step in _STEPS:
        df = with_struct_fields(df, struct(*to_aliased_columns(**step)))
    ratios = {
        name: f"{num} / greatest({denom}, 1)" for name, (num, denom) in FEATURES.items()
    }
    passthrough_columns = other_columns(docs, [*BASE_COUNTS, *FEATURES, "base_failed"])
    input_fields = (f"input.{name}" for name in passthrough_columns)
    return project(df, *input_fields, *BASE_COUNTS, **ratios, base_failed=BASE_RULE)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject low-quality documents missed by the base rule.

    In `labels` (doc_id, quality), 0 means low quality. Rules are fitted on at most `max_examples`
    labelled documents, sampled by id hash. Null labels and ids are ignored, and duplicate labels
    resolve to the lowest. Returns no rules if there are too few low-quality examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = aggregate_by(valid_labels, ["doc_id"], is_poor="min(int(quality)) = 0")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_text_statistics(labelled_docs)
        .filter("NOT base_failed")
        .select("doc_id", "is_poor", *FEATURES)
        .distinct()
        .orderBy(xxhash64("doc_id", *FEATURES))
        .limit(max_examples)
        .collect()
    )
    features = {name: np.array([row[name] for row in examples]) for name in FEATURES}
    return learn_rules(features, np.array([row.is_poor for row in examples], bool))


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the `with_text_statistics` columns, `rejected_by` (first matching rule) and `kept`.

    `kept` is true if neither the base rule nor a learned rule matches, so it is false for null and
    empty texts. Each row is evaluated independently on its full text, even with a null or
    duplicate id. Other columns pass through unless an output column has the same name. Empty
    input produces empty output.
    """
    evaluated = with_text_statistics(docs).withColumn(
        "rejected_by", expr(first_match(rules))
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result, using rules learned from `labels`."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    evaluated = apply_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )

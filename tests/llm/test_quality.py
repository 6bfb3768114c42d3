import random
import re
from collections import Counter

import numpy as np
import pytest

from headroom.llm import quality
from headroom.llm.decision_lists import Condition, Rule, learn_rules
from headroom.llm.inputs import read_corpus
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_docs,
    generate_random_text,
    load_sample_docs,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, rows_of, values

OUTPUT_COLUMNS = ("doc_id", *quality.BASE_COUNTS, "base_failed")


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "#", " ", " ", "\n", "\r\n"]
    repetitive_docs = [
        (200 + n, "".join(rng.choices(fragments, k=10 * n))) for n in range(40)
    ]
    half_repeated = (
        300,
        f"{generate_random_text(5, 15)} {generate_random_text(6, 30)} {generate_random_text(5, 15)}",
    )
    docs = [
        *make_edge_case_docs(),
        *repetitive_docs,
        half_repeated,
        (301, "a a a a"),
        (302, "a a a"),
    ]
    result_df = quality.with_text_statistics(
        with_conflicting_columns(make_documents_df(spark, docs))
    )
    assert_same_rows(
        rows_of(result_df.select(*OUTPUT_COLUMNS)),
        [reference_quality_counts(*doc) for doc in docs],
    )
    assert values(result_df.select("words", "`a.b`").distinct()) == [
        ("theirs", "theirs")
    ]


def test_sample_counts_match_reference_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = quality.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        rows_of(result_df.select(*OUTPUT_COLUMNS)),
        [reference_quality_counts(*d) for d in load_sample_docs(sample_dir)],
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_recovers_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: column[:4000] for name, column in features.items()}, noisy_labels[:4000]
    )

    assert {frozenset(c.feature for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("ab"),
        frozenset("c"),
    }
    predicted = np.any(
        [rule.covers(features, np.ones(6000, bool)) for rule in rules], axis=0
    )
    assert (predicted == true_labels)[4000:].mean() > 0.98


@pytest.mark.parametrize("share", [0, 0.1, 1])
def test_uninformative_labels_produce_no_rules(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules({"a": rng.random(900), "b": np.ones(900)}, rng.random(900) < share)
        == []
    )


def test_rules_generalize_to_held_out_documents(spark, large_sample_dir):
    docs_df, labels_df = (
        read_corpus(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=800
    )
    held_out_df = quality.apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    accuracy_df = held_out_df.filter("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.99


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("capital_share", "symbols_per_word")
    ]
    symbol_text = generate_random_text(1, 60).replace(" ", "# ")
    docs_df = make_documents_df(
        spark,
        enumerate(
            [generate_random_text(1, 60), symbol_text, symbol_text.upper(), None]
        ),
    )
    assert values(
        quality.apply_quality_rules(docs_df, rules), "doc_id", "rejected_by", "kept"
    ) == [
        (0, None, True),
        (1, "symbols_per_word > 0.5", False),
        (2, "capital_share > 0.5", False),
        (3, None, False),
    ]


def test_applies_only_base_rule_without_valid_labels(spark):
    labels_df = spark.createDataFrame(
        [(None, 0), (1, None), (9, 0)], "doc_id long, quality int"
    )
    docs_df = make_documents_df(spark, [(1, generate_random_text(1, 60))])
    assert quality.learn_quality_rules(docs_df, labels_df) == []
    assert values(quality.apply_quality_rules(docs_df, []), "kept") == [(True,)]
    assert quality.apply_quality_rules(make_documents_df(spark, []), []).isEmpty()

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from headroom.llm import language_model, markov
from headroom.llm.words import sizes_to_bounds
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    split_lowercase_words,
    make_edge_case_docs,
    generate_random_text,
    load_sample_docs,
)
from tests.support import assert_same_rows, rows_of, values

SEQUENCES = [[0, 1, 1, 3], [2], [3, 0, 2, 2, 1], [1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = sizes_to_bounds(list(map(len, SEQUENCES)))


def reference_base_rows(docs, train_docs):
    counts = Counter(
        token
        for _, text in train_docs
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens := [*split_lowercase_words(text), None]),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / total) for token in tokens
            ),
        }
        for doc_id, text in docs
    ]


def enumerate_state_paths(model, sequence):
    """Yield the transitions, emissions and joint probability of each path from start state -1."""
    for states in product(range(model.emissions.shape[1]), repeat=len(sequence)):
        transitions, emissions = list(pairwise((-1, *states))), list(
            zip(sequence, states)
        )
        factors = [model.transitions[t] for t in transitions] + [
            model.emissions[e] for e in emissions
        ]
        yield transitions, emissions, math.prod(factors)


def test_forward_backward_matches_path_enumeration():
    model = markov.initialize_model(np.full(4, 0.25), n_states=3)
    expected = markov.MarkovModel(np.zeros((4, 3)), np.zeros((4, 3)))
    likelihoods = []
    for sequence in SEQUENCES:
        likelihoods.append(
            sum(prob for *_, prob in enumerate_state_paths(model, sequence))
        )
        for transitions, emissions, prob in enumerate_state_paths(model, sequence):
            np.add.at(
                expected.transitions, tuple(zip(*transitions)), prob / likelihoods[-1]
            )
            np.add.at(
                expected.emissions, tuple(zip(*emissions)), prob / likelihoods[-1]
            )
    assert np.allclose(
        markov.log10_likelihoods(model, SYMBOLS, BOUNDS), np.log10(likelihoods)
    )
    assert np.allclose(markov.expected_counts(model, SYMBOLS, BOUNDS), expected)


def test_sample_baseline_matches_reference_and_model_outperforms_it(spark, sample_dir):
    docs = load_sample_docs(sample_dir)
    result_df = language_model.markov_scores(spark, sample_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 10]
    assert_same_rows(
        rows_of(result_df.drop("held_out", "score")),
        reference_base_rows(docs, train_docs),
    )
    held_out_stats = (
        result_df.filter("held_out")
        .selectExpr("count(*)", "sum(score) / sum(base_score)")
        .first()
    )
    assert held_out_stats[0] == len(docs) - len(train_docs) and held_out_stats[1] < 0.95


def test_edge_case_scores_are_independent_of_lexicon_size(spark):
    train_docs = [*make_edge_case_docs(), (7, "one one one two two")]
    docs = [
        *make_edge_case_docs(),
        (8, "unseen one UNSEEN"),
        (8, "unseen one UNSEEN"),
        (None, "other"),
    ]
    results = []
    for size in (2, 100_000):
        settings = dict(n_states=3, iterations=2, own_symbols=2, lexicon_size=size)
        model = language_model.fit_language_model(
            with_conflicting_columns(make_documents_df(spark, train_docs)), **settings
        )
        results.append(
            language_model.score_texts(
                with_conflicting_columns(make_documents_df(spark, docs)), model
            )
        )
        assert_same_rows(
            rows_of(results[-1].drop("score")), reference_base_rows(docs, train_docs)
        )
    assert_same_rows(*map(rows_of, results))
    assert all(-math.inf < score < 0 for (score,) in values(results[0], "score"))


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(0)
    word_classes = [["the", "a"], ["cat", "dog", "bird"], ["runs", "sleeps"]]
    texts = [
        " ".join(rng.choice(word_class) for word_class in word_classes * 10)
        for _ in range(400)
    ]
    test_df = make_documents_df(
        spark, [(0, "the cat runs a dog sleeps"), (1, "runs cat the dog a sleeps")]
    )
    scores = []
    for n_partitions in (1, 5):
        train_df = make_documents_df(spark, enumerate(texts)).repartition(n_partitions)
        model = language_model.fit_language_model(train_df, n_states=8, iterations=12)
        scored_df = language_model.score_texts(test_df, model)
        scores.append([score for _, score in values(scored_df, "doc_id", "score")])
    assert scores[0][0] > scores[0][1] + 3
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_symbol_mass_equals_sum_of_smoothed_token_counts(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_random_text(n, 300, "abé")) for n in range(5)]
    )
    model = language_model.fit_language_model(docs_df, iterations=0, own_symbols=20)
    tokens, counts = zip(*model.vocabulary.collect())
    symbols, _ = model.lexicon.look_up(pa.array(tokens))
    masses = np.bincount(symbols, np.add(counts, 0.1), len(model.lexicon.masses))
    masses[: language_model.SHARED_SYMBOLS] += 0.1
    assert np.allclose(masses, model.lexicon.masses)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = language_model.fit_language_model(
        make_documents_df(spark, []), iterations=1
    )
    (row,) = language_model.score_texts(
        make_documents_df(spark, [(1, "a b")]), model
    ).collect()
    assert (
        row[:4] == (1, 3, 0, 0) and row.base_score == pytest.approx(0) and row.score < 0
    )
    assert language_model.score_texts(make_documents_df(spark, []), model).isEmpty()

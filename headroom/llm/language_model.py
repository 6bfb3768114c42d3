"""Score texts with a hidden Markov language model trained on the corpus.

Tokens are ASCII-lowercased words followed by one end token. Hidden states emit symbols: the most
frequent tokens each have a dedicated symbol, and the rest are hashed by suffix into shared
symbols, within which their probability is proportional to their smoothed counts. This keeps the
HMM at a fixed size without truncating the vocabulary, which remains a DataFrame.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from headroom.cluster import save_step
from headroom.llm import markov
from headroom.llm.columns import DOC_KEY, TEXT, with_struct_fields, make_text_udf
from headroom.llm.inputs import read_corpus
from headroom.llm.words import (
    Words,
    sizes_to_bounds,
    run_sums,
    slice_by_size,
    split_words,
    text_slices,
)
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join

END = ""
SMOOTHING = 0.1
SHARED_SYMBOLS = 1024

_SUFFIX_LENGTH = 2
_MAX_TOKEN_BYTES = 100
_TOKENS_PER_BATCH = 1 << 18


class Lexicon(NamedTuple):
    """The subset of the vocabulary that is sent to tasks.

    `tokens` holds the most frequent tokens, sorted by `counts` descending. The first `n_own` have
    dedicated symbols. `masses` holds each symbol's total smoothed count, including one unseen token.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the lexicon."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
        )
        shared_symbols = hashes[suffixes.indices.to_numpy()] % SHARED_SYMBOLS
        symbols = np.where(ranks < self.n_own, SHARED_SYMBOLS + ranks, shared_symbols)
        return symbols.astype(np.uint16), np.append(self.counts, 0)[ranks]


class LanguageModel(NamedTuple):
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    chain: markov.MarkovModel


def fit_language_model(
    docs: DataFrame,
    n_states: int = 16,
    iterations: int = 6,
    own_symbols: int = 15_000,
    lexicon_size: int = 100_000,
) -> LanguageModel:
    """Count tokens and train the HMM with Baum-Welch on the full text of every row.

    Null text is treated as empty, and duplicate rows are counted each time. `lexicon_size` limits
    how many token counts are sent to tasks; the rest are joined, so it does not affect the result.
    Tokens tied across the `own_symbols` cutoff all use shared symbols. Empty input produces a
    model with an empty vocabulary.
    """
    if not own_symbols <= min(lexicon_size, (1 << 16) - SHARED_SYMBOLS):
        raise ValueError("own_symbols must fit both the lexicon and 16 bits")
    texts = project(docs, text=TEXT)
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    vocabulary = save_step(aggregate_by(partial_counts, ["token"], count="sum(count)"))
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    lexicon = _build_lexicon(vocabulary, own_symbols, lexicon_size)

    def encode_batch(texts: pa.Array) -> dict:
        tokens = _tokenize(texts)
        symbols = lexicon.look_up(tokens.distinct)[0][tokens.codes]
        return {
            "symbols": [seq.tobytes() for seq in np.split(symbols, tokens.bounds[1:-1])]
        }

    encoded = with_struct_fields(
        texts, make_text_udf("symbols binary", lambda: encode_batch)("text")
    ).select("symbols")
    # Sort by length, as forward-backward vectorizes best over sequences of similar length.
    sequences = save_step(encoded.sortWithinPartitions(length("symbols")))
    symbol_probs = lexicon.masses / lexicon.masses.sum()
    hmm = markov.initialize_model(symbol_probs, n_states)
    for _ in range(iterations):
        hmm = markov.reestimate_model(
            _aggregate_expected_counts(sequences, hmm), symbol_probs
        )
    return LanguageModel(vocabulary, n_tokens, n_distinct, lexicon, hmm)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the
    same under a smoothed unigram baseline. Scaling prevents underflow on long texts. Null and empty
    texts consist of just the end token. Every row is scored, including those with a null or
    duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    lexicon, hmm = model.lexicon, model.chain

    def score_batch(texts: pa.Array) -> dict:
        tokens = _tokenize(texts)
        symbols, counts = (
            column[tokens.codes] for column in lexicon.look_up(tokens.distinct)
        )
        log_likelihoods = [
            markov.log10_likelihoods(hmm, *b)
            for b in _batch_sequences(symbols, tokens.bounds)
        ]
        log_masses = run_sums(np.log10(lexicon.masses)[symbols], tokens.bounds)
        is_unlisted = counts == 0
        return {
            "n_tokens": np.diff(tokens.bounds),
            "symbol_score": np.concatenate(log_likelihoods) - log_masses,
            "listed_logs": run_sums(
                np.log10(counts + SMOOTHING) * ~is_unlisted, tokens.bounds
            ),
            "n_unlisted": (n_unlisted := run_sums(is_unlisted, tokens.bounds)),
            "unlisted": pa.ListArray.from_arrays(
                sizes_to_bounds(n_unlisted),
                tokens.distinct.take(tokens.codes[is_unlisted]),
            ),
        }

    schema = """n_tokens long, symbol_score double, listed_logs double, n_unlisted long,
        unlisted array<string>"""
    keyed_docs = project(docs, "doc_id", doc_key=DOC_KEY, text=TEXT)
    partial_scores = save_step(
        with_struct_fields(
            keyed_docs, make_text_udf(schema, lambda: score_batch)("text")
        ).drop("text")
    )

    unlisted_tokens = partial_scores.selectExpr(
        "doc_key.*", "explode(unlisted) AS token"
    )
    # Use means rather than sums so that duplicate rows do not affect the result.
    unlisted_stats = aggregate_by(
        lookup_join(unlisted_tokens, model.vocabulary, ["token"]),
        ["id", "version"],
        mean_log=f"avg(log10(coalesce(count, 0) + {SMOOTHING}D))",
        unknown_share="count_if(count IS NULL) / count(*)",
    ).withColumn("doc_key", struct("id", "version"))
    log_count_sum = "listed_logs + n_unlisted * coalesce(mean_log, 0)"
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return project(
        lookup_join(partial_scores, unlisted_stats, ["doc_key"]),
        "doc_id",
        "n_tokens",
        n_known="n_tokens - bigint(round(n_unlisted * coalesce(unknown_share, 0)))",
        train_tokens=f"{model.n_tokens}L",
        base_score=f"{log_count_sum} - n_tokens * double('{log_total!r}')",
        score=f"{log_count_sum} + symbol_score",
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], 18 << 20):
            tokens = _tokenize(batch["text"][row_slice])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
            )


def _build_lexicon(
    vocabulary: DataFrame, own_symbols: int, lexicon_size: int
) -> Lexicon:
    """Build a lexicon of up to `lexicon_size` of the most frequent tokens within the byte limit.

    At most `own_symbols` get dedicated symbols. Tokens tied across a cutoff all fall below it.
    """
    is_short = f"octet_length(token) <= {_MAX_TOKEN_BYTES}"
    # Safe to collect: distinct counts sum to at most N tokens, so there are fewer than sqrt(2 N).
    by_count = aggregate_by(vocabulary.filter(is_short), ["count"], tokens="count(*)")
    histogram = sorted(by_count.collect(), reverse=True)
    cutoffs = np.array([count for count, _ in histogram] + [0])
    cumulative_tokens = np.cumsum([n_tokens for _, n_tokens in histogram])
    lexicon_cutoff, symbol_cutoff = cutoffs[
        np.searchsorted(cumulative_tokens, [lexicon_size, own_symbols], "right")
    ]
    top_tokens = vocabulary.filter(f"{is_short} AND count > {lexicon_cutoff}").toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()

    symbol_expr = f"crc32(right(token, {_SUFFIX_LENGTH})) % {SHARED_SYMBOLS}"
    remaining_tokens = vocabulary.filter(
        f"NOT ({is_short} AND count > {symbol_cutoff})"
    )
    shared_counts = project(remaining_tokens, "count", symbol=symbol_expr)
    masses = (
        np.concatenate([np.zeros(SHARED_SYMBOLS), counts[counts > symbol_cutoff]])
        + SMOOTHING
    )
    for row in aggregate_by(
        shared_counts, ["symbol"], total="sum(count)", tokens="count(*)"
    ).collect():
        masses[row.symbol] += row.total + SMOOTHING * row.tokens
    return Lexicon(
        top_tokens["token"].combine_chunks(),
        counts,
        len(masses) - SHARED_SYMBOLS,
        masses,
    )


def _batch_sequences(
    symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of complete sequences to limit forward-backward memory usage."""
    for batch_slice in slice_by_size(np.diff(bounds), _TOKENS_PER_BATCH):
        batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
        yield symbols[batch_bounds[0] : batch_bounds[-1]], batch_bounds - batch_bounds[
            0
        ]


def _aggregate_expected_counts(
    sequences: DataFrame, hmm: markov.MarkovModel
) -> markov.MarkovModel:
    """Run the E-step: compute expected counts per partition, then sum them by model row."""
    hmm_float32 = markov.MarkovModel(*(matrix.astype(np.float32) for matrix in hmm))
    shape = np.vstack(hmm).shape

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16)
            bounds = (
                sizes_to_bounds(pc.binary_length(batch["symbols"])) // symbols.itemsize
            )
            for sequence_batch in _batch_sequences(symbols, bounds):
                totals += np.vstack(
                    markov.expected_counts(hmm_float32, *sequence_batch)
                )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        counts = pa.ListArray.from_arrays(
            np.arange(len(nonzero_rows) + 1) * shape[1], totals[nonzero_rows].ravel()
        )
        yield pa.record_batch({"row": nonzero_rows, "counts": counts})

    sum_exprs = ", ".join(f"sum(counts[{state}])" for state in range(shape[1]))
    partition_counts = sequences.mapInArrow(
        compute_partition_counts, "row long, counts array<double>"
    )
    aggregated = aggregate_by(
        partition_counts, ["row"], counts=f"array({sum_exprs})"
    ).toArrow()
    totals = np.zeros(shape)
    counts = pc.list_flatten(aggregated["counts"]).to_numpy()
    totals[aggregated["row"].to_numpy()] = counts.reshape(-1, shape[1])
    return markov.MarkovModel(*np.split(totals, [len(hmm.transitions)]))


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on a 90% split of the corpus and score every document."""
    docs = read_corpus(spark, data_dir)
    is_held_out = "crc32(CAST(doc_id AS STRING)) % 10 <=> 0"
    scores = score_texts(docs, fit_language_model(docs.filter(f"NOT ({is_held_out})")))
    return scores.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", *scores.columns[1:]
    )

"""Scaled forward-backward algorithm for hidden Markov models (Rabiner's tutorial).

Sequences are processed in batches, one time step at a time, so each step is a matrix product.
"""

from typing import NamedTuple

import numpy as np

from headroom.llm.words import sizes_to_bounds, run_sums

_TRANSPOSE_BLOCK_ROWS = 512


class MarkovModel(NamedTuple):
    """HMM probabilities or expected counts, with one column per hidden state.

    `transitions` has one row per source state and a final row for the initial state distribution.
    `emissions` has one row per symbol.
    """

    transitions: np.ndarray
    emissions: np.ndarray


def initialize_model(symbol_probs: np.ndarray, n_states: int) -> MarkovModel:
    """Initialize a model randomly to break the symmetry between states.

    Training tends to preserve the initial transition structure, so half of the states favour
    self-transitions and learn to represent languages and topics. The rest form cycles of up to
    four states and learn to represent positions within a phrase.
    """
    rng = np.random.default_rng(0)
    states = np.arange(n_states)
    n_sticky = n_states // 2
    groups = np.where(states < n_sticky, states, n_sticky + (states - n_sticky) // 4)
    transitions = 0.2 * rng.dirichlet(np.ones(n_states), n_states + 1)
    for group in np.unique(groups):
        cycle = states[groups == group]
        transitions[cycle, np.roll(cycle, 1)] += 1
    state_noise, group_noise = rng.exponential(size=(2, len(symbol_probs), n_states))
    return _normalize_model(
        transitions, symbol_probs[:, None] * state_noise * group_noise[:, groups]
    )


def reestimate_model(counts: MarkovModel, symbol_probs: np.ndarray) -> MarkovModel:
    """Run the M-step on expected `counts`, with smoothing to avoid zero probabilities."""
    prior = symbol_probs * len(symbol_probs) / counts.emissions.shape[1]
    return _normalize_model(counts.transitions + 0.1, counts.emissions + prior[:, None])


def _normalize_model(transitions: np.ndarray, emissions: np.ndarray) -> MarkovModel:
    return MarkovModel(
        transitions / transitions.sum(1)[:, None], emissions / emissions.sum(0)
    )


class _PackedSequences:
    """Non-empty sequences in time-major order: all first symbols, all second symbols, and so on.

    Sequences are sorted longest first, so the active ones are the first rows of each time step.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        starts = sizes_to_bounds(np.bincount(lengths)[:0:-1].cumsum()[::-1])
        positions = np.arange(len(symbols)) - np.repeat(bounds[:-1], lengths)
        self.places = starts[positions] + np.repeat(rank, lengths)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols
        self.starts = starts.tolist()


def _forward(
    model: MarkovModel, packed: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled forward probabilities and the scaling factor at each packed position.

    A scaling factor is the probability of the current symbol given the preceding symbols.
    """
    alpha = model.emissions.take(packed.symbols, axis=0)
    scales = np.empty((len(alpha), 1), alpha.dtype)
    ones = np.ones((alpha.shape[1], 1), alpha.dtype)
    transitions = model.transitions[:-1]
    predicted = model.transitions[-1:]
    for start, stop in zip(packed.starts, packed.starts[1:]):
        alpha_t = alpha[start:stop]
        alpha_t *= predicted[: stop - start]
        alpha_t /= np.dot(alpha_t, ones, scales[start:stop])
        predicted = alpha_t.dot(transitions)
    return alpha, scales


def log10_likelihoods(
    model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each sequence, summed exactly over all state paths."""
    packed = _PackedSequences(symbols, bounds)
    return run_sums(np.log10(_forward(model, packed)[1][packed.places, 0]), bounds)


def expected_counts(
    model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray
) -> MarkovModel:
    """Compute the expected transition and emission counts for the sequences."""
    packed = _PackedSequences(symbols, bounds)
    state_probs, scales = _forward(model, packed)
    transitions = model.transitions[:-1]
    transposed_transitions = np.ascontiguousarray(transitions.T)
    evidence = model.emissions.take(packed.symbols, axis=0)
    evidence /= scales
    pair_weights = np.zeros(transitions.shape)
    reversed_starts = packed.starts[::-1]
    for stop, start, prev_start in zip(
        reversed_starts, reversed_starts[1:], reversed_starts[2:]
    ):
        prev_rows = slice(prev_start, prev_start + stop - start)
        current_evidence = evidence[start:stop]
        prev_probs = state_probs[prev_rows]
        prev_evidence = evidence[prev_rows]
        pair_weights += prev_probs.T.dot(current_evidence).astype(pair_weights.dtype)
        beta = current_evidence.dot(transposed_transitions)
        prev_probs *= beta
        prev_evidence *= beta
    posteriors = _blocked_transpose(state_probs, spare=evidence)
    emission_counts = [
        np.bincount(packed.symbols, weights, len(model.emissions))
        for weights in posteriors
    ]
    initial_counts = state_probs[: packed.starts[1]].sum(axis=0)
    return MarkovModel(
        np.vstack([pair_weights * transitions, initial_counts]),
        np.column_stack(emission_counts),
    )


def _blocked_transpose(matrix: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Return the contiguous transpose of a tall `matrix`, overwriting the `spare` buffer.

    Copying in blocks of rows reads the memory once instead of once per column.
    """
    transposed = spare.reshape(matrix.T.shape)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_ROWS):
        rows = slice(start, start + _TRANSPOSE_BLOCK_ROWS)
        transposed[:, rows] = matrix[rows].T
    return transposed

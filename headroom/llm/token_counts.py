"""Token counting with a unigram vocabulary, without materialising the tokens.

The best segmentation of a prefix does not depend on the rest of the word. Distinct words are
therefore inserted into a trie whose nodes cache that segmentation's score and token count, so
each shared prefix is scored only once.
"""

import math
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headroom.llm.columns import TEXT, with_struct_fields, make_text_udf
from headroom.llm.inputs import read_corpus, tokenizer_file
from headroom.llm.words import run_sums, split_words

WORD_START = "▁"
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


def load_unigram_scores(path: str | Path) -> dict[str, float]:
    """Load the natural log probability of each non-special piece in a SentencePiece model.

    A unigram model stores these directly. A BPE model stores integer merge ranks, so its pieces
    are assigned probabilities by Zipf's law in vocabulary order; the resulting token counts only
    approximate those of the BPE model.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    raw_scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    if not all(score.is_integer() for score in raw_scores.values()):
        return raw_scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(raw_scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(raw_scores, 1)
    }


class PrefixTrie:
    """Cache of the best segmentation of each prefix, cleared when it exceeds `max_nodes`."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int = 600_000):
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every suffix of every piece so the backward search can stop at the first miss.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **scores}
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def insert(self, pre_token: str) -> tuple[int, float]:
        """Insert `pre_token` and return the token count and score of its best segmentation."""
        if len(self) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Score the prefix that extends `path` by one character. Ties go to the longer piece."""
        end = len(path)
        scores = self._scores
        counts = self._counts
        suffix_scores = self._endings
        best_score = scores[path[-1]] + self._unknown
        count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score, count = score, counts[path[start]] + 1
        scores.append(best_score)
        counts.append(count)
        return len(scores) - 1


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add `n_words`, plus `n_tokens` and `log_probability` for the best segmentation of `text`.

    A pre-token is a word prefixed with `WORD_START`. An out-of-vocabulary character counts as one
    token per UTF-8 byte. Ties go to the segmentation with the longer last piece. Null and empty
    texts yield zeros. Each row is counted independently and in full, including duplicates. Other
    columns pass through unless an output column has the same name. Empty input produces empty
    output.
    """

    def make_counter():
        trie = PrefixTrie(scores)

        def count_batch(texts: pa.Array) -> dict:
            words = split_words(texts)
            results = (
                trie.insert(WORD_START + word) for word in words.distinct.to_pylist()
            )
            word_stats = np.fromiter(
                results, [("count", np.int64), ("score", np.float64)]
            )
            return {
                "n_words": np.diff(words.bounds),
                "n_tokens": run_sums(word_stats["count"][words.codes], words.bounds),
                "log_probability": run_sums(
                    word_stats["score"][words.codes], words.bounds
                ),
            }

        return count_batch

    count_udf = make_text_udf(
        "n_words long, n_tokens long, log_probability double", make_counter
    )
    return with_struct_fields(docs, count_udf(expr(TEXT)))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and token counts per document, with language and source for token budgeting."""
    scores = load_unigram_scores(tokenizer_file("piece_bpe_32k.model"))
    counts = count_tokens(read_corpus(spark, data_dir), scores)
    return counts.select(
        "doc_id", "lang", "source", "n_words", "n_tokens", "log_probability"
    )

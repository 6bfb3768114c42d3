import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from headroom.llm import packing
from headroom.llm.inputs import tokenizer_file
from headroom.llm.packing_plan import fit_repeats, full_patterns, plan_sequences
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_docs,
    load_sample_docs,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(packing.WORD_TOKENIZER)


def reference_chunks(vocabulary, docs, capacity):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield dict(
                doc_id=doc_id,
                piece=piece,
                start=start,
                length=len(chunk),
                ids=chunk.tobytes(),
            )


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        sequence_id = row.pop("sequence_id")
        assert row.pop("offset") == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_chunks_match_reference_and_pack_efficiently(
    spark, sample_dir, vocabulary
):
    packed_rows = rows_of(packing.packed_pieces(spark, sample_dir))
    n_sequences = count_gapless_sequences(packed_rows, 2048)
    expected = list(reference_chunks(vocabulary, load_sample_docs(sample_dir), 2048))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert_same_rows(packed_rows, expected)
    assert n_sequences <= 1.005 * sum(row["length"] for row in packed_rows) / 2048


def test_edge_cases_are_chunked_packed_and_assembled(spark, vocabulary):
    docs = [*make_edge_case_docs(), (200, "a " * 63), (201, "a " * 64)]
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, docs)),
        vocabulary,
        capacity=64,
    )
    packed_df = packing.assign_pieces_to_sequences(pieces_df, capacity=64)
    rows = rows_of(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in rows_of(packing.assemble_sequences(packed_df))
    }
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
    count_gapless_sequences(rows, 64)
    assert_same_rows(rows, list(reference_chunks(vocabulary, docs, 64)))


def test_handles_skewed_piece_lengths(spark):
    columns = (
        "id doc_id",
        "0 piece",
        "if(id < 10, 3, 7) length",
        "'x' salt",
        "1 offset",
    )
    packed_rows = rows_of(
        packing.assign_pieces_to_sequences(
            spark.range(3010).selectExpr(*columns), capacity=24
        )
    )
    assert (
        count_gapless_sequences(packed_rows, 24) == 1000
        and packed_rows[0]["salt"] == "x"
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark, vocabulary):
    empty_df = make_documents_df(spark, [])
    assert packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(empty_df, vocabulary)
    ).isEmpty()
    with pytest.raises(PythonException, match="white space"):
        unsupported_tokenizer = tokenizer_file("byte_bpe_50k.json")
        packing.tokenize_into_pieces(
            make_documents_df(spark, [(1, "text")]), unsupported_tokenizer
        ).collect()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_pieces_to_sequences(
            spark.sql("SELECT 1 doc_id, 0 piece, 9 length"), capacity=8
        )


@pytest.mark.parametrize("seed", range(5))
def test_fit_repeats_satisfies_kkt_conditions(seed):
    patterns = full_patterns(40)
    demand = np.append(0, np.random.default_rng(seed).integers(0, 1000, 40)).astype(
        float
    )
    usage = np.array(
        [np.bincount(sizes[sizes > 0], minlength=41) for sizes in patterns]
    )
    repeats = fit_repeats(patterns, demand)
    gradient = usage @ (demand - repeats @ usage)
    assert repeats.min() >= 0 and gradient.max() < 1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


def test_pattern_packing_outperforms_best_fit():
    histogram = Counter({40: 100, 30: 200})
    assert sum(repeats for _, repeats in plan_sequences(histogram, 100)) == 100
    assert count_best_fit_bins(histogram.elements(), 100) == 117


@pytest.mark.parametrize(
    "capacity, typical", [(1, 1), (2, 1), (100, 30), (2048, 40), (2048, 700)]
)
@pytest.mark.parametrize("times", [1, 10**7])
def test_plan_matches_histogram_and_has_bounded_size(capacity, typical, times):
    lengths = np.random.default_rng(0).lognormal(np.log(typical), 0.8, 5000)
    lengths = np.clip(lengths, 1, capacity).astype(int).tolist()
    histogram = {length: count * times for length, count in Counter(lengths).items()}
    plan = plan_sequences(histogram, capacity)
    planned_counts = Counter()
    for pattern in plan:
        assert 0 < pattern.tokens <= capacity
        planned_counts.update(
            {length: n * pattern.repeats for length, n in pattern.pieces.items()}
        )
    assert planned_counts == histogram and len(plan) <= 4 * capacity
    assert sum(repeats for _, repeats in plan) <= 1.003 * times * count_best_fit_bins(
        lengths, capacity
    )

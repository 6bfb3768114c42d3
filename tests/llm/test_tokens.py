"""Test byte-level BPE and unigram token counts against tiktoken and SentencePiece."""

import base64
import hashlib
import random
import sys
import unicodedata
from itertools import batched

import pytest
import regex
import sentencepiece
import tiktoken

from headroom.llm import byte_bpe, token_counts
from headroom.llm.inputs import tokenizer_file
from headroom.llm.piece_models import UNIGRAM, serialize_model
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_docs,
    load_sample_docs,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, rows_of, values


def load_tiktoken_encoder(name: str):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **settings).encode_ordinary


def generate_random_docs():
    """Generate synthetic documents of random characters that exercise merge tie-breaking."""
    rng = random.Random(0)
    characters = "aaaab  ..!'sl\n\t09éß漢😀  \x1f"
    return [(500 + n, "".join(rng.choices(characters, k=n))) for n in range(300)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    model = byte_bpe.model_from_ranks(tokenizer_file(name))
    encode = load_tiktoken_encoder(name)
    docs = make_edge_case_docs() + generate_random_docs()
    encoded_df = byte_bpe.encode_texts(
        with_conflicting_columns(make_documents_df(spark, docs)), model
    )
    assert_same_rows(
        rows_of(
            byte_bpe.decode_ids(encoded_df, model).select("doc_id", "ids", "decoded")
        ),
        [
            {"doc_id": n, "ids": encode(t or ""), "decoded": (t or "").encode()}
            for n, t in docs
        ],
    )


def test_new_unicode_letters_and_numbers_match_tiktoken(spark):
    unassigned = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    )
    new_chars = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    # Synthetic texts where a character's Unicode category determines whether a contraction follows.
    texts = [
        " ".join(f"a{c}'s 1{c}2" for c in batch) for batch in batched(new_chars, 500)
    ]
    name = "byte_bpe_50k.tiktoken"
    model = byte_bpe.model_from_ranks(tokenizer_file(name))
    encode = load_tiktoken_encoder(name)
    encoded_df = byte_bpe.encode_texts(
        make_documents_df(spark, enumerate(texts)), model, round_trip=True
    )
    for row in encoded_df.collect():
        assert (row.ids, row.decoded) == (encode(row.text), row.text.encode())


def test_sample_digests_match_reference(spark, sample_dir):
    encode = load_tiktoken_encoder("byte_bpe_50k.tiktoken")
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := encode(text)),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in load_sample_docs(sample_dir)
    ]
    assert_same_rows(rows_of(byte_bpe.byte_bpe_round_trip(spark, sample_dir)), expected)


def test_decodes_unknown_ids_to_null_and_partial_characters_to_bytes(spark):
    model = byte_bpe.model_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    id_lists = [None, [], [64, None], [-1], [50256], [64, 127]]
    ids_df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    decoded = [
        row.decoded for row in byte_bpe.decode_ids(ids_df, model).orderBy("n").collect()
    ]
    assert decoded == [None, b"", None, None, None, b"a\xc3"]


def test_replaces_invalid_utf8_bytes(spark):
    model = byte_bpe.model_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    encoded_df = byte_bpe.encode_texts(invalid_utf8_df, model, round_trip=True)
    assert values(encoded_df, "decoded") == [("a�b".encode(),)]


def test_token_unreachable_by_merges_matches_only_whole_pre_token(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    model = byte_bpe.model_from_ranks(tmp_path / "ranks")
    encoded_df = byte_bpe.encode_texts(
        make_documents_df(spark, [(1, "abc abc")]), model
    )
    assert encoded_df.first().ids == [256, *b" abc"]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.model_from_ranks(tmp_path / "ranks")


def test_token_counts_match_sentencepiece_unigram_model(spark, sample_dir):
    scores = token_counts.load_unigram_scores(tokenizer_file("piece_bpe_32k.model"))
    serialized = serialize_model(scores.items(), UNIGRAM)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized)

    def reference_token_count(text):
        pieces = (
            p
            for word in split_words(text)
            for p in model.encode(f"▁{word}", out_type=str)
        )
        return sum(1 if piece in scores else len(piece.encode()) for piece in pieces)

    docs = (
        make_edge_case_docs()
        + generate_random_docs()
        + load_sample_docs(sample_dir)[:200]
    )
    result_df = token_counts.count_tokens(
        with_conflicting_columns(make_documents_df(spark, docs)), scores
    )
    assert_same_rows(
        rows_of(result_df.select("doc_id", "n_words", "n_tokens")),
        [
            {
                "doc_id": n,
                "n_words": len(split_words(text)),
                "n_tokens": reference_token_count(text),
            }
            for n, text in docs
        ],
    )


def test_trie_reuses_prefixes_and_prefers_optimal_over_greedy_segmentation():
    trie = token_counts.PrefixTrie({"a": -1, "ab": -1.5, "bc": -1, "c": -4, "d": -2})
    assert [trie.insert(word) for word in ("abc", "abd", "ab", "aé")] == [
        (2, -2.0),
        (2, -3.5),
        (1, -1.5),
        (3, -15.0),
    ]
    assert len(trie) == len({"a", "ab", "abc", "abd", "aé"})


def test_trie_resets_at_capacity_without_changing_results():
    scores = {"a": -1, "b": -1.2, "ab": -1.5, "bab": -2}
    default_trie = token_counts.PrefixTrie(scores)
    small_trie = token_counts.PrefixTrie(scores, max_nodes=5)
    texts = [f"{n:b}".replace("0", "a").replace("1", "b") for n in range(200)]
    assert (
        list(map(default_trie.insert, texts)) == list(map(small_trie.insert, texts))
        and len(small_trie) < 15
    )


def test_loads_unigram_model_scores_unchanged(tmp_path):
    (tmp_path / "model").write_bytes(
        serialize_model([("a", -0.5), ("b", -1.25)], UNIGRAM)
    )
    assert token_counts.load_unigram_scores(tmp_path / "model") == {
        "a": -0.5,
        "b": -1.25,
    }


def test_counting_avoids_shuffle_and_empty_input_returns_no_rows(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        token_counts.unigram_token_counts(spark, sample_dir)
    )
    model = byte_bpe.model_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    assert token_counts.count_tokens(
        make_documents_df(spark, []), {"a": -1.0}
    ).isEmpty()
    assert byte_bpe.decode_ids(
        byte_bpe.encode_texts(make_documents_df(spark, []), model), model
    ).isEmpty()

"""Byte-level BPE encoding and decoding, backed by SentencePiece.

SentencePiece merges the highest-scoring adjacent pair, breaking ties left to right. Mapping each
byte to one character and using the negative rank as the score makes this byte-level BPE.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from headroom.llm.columns import TEXT, with_struct_fields, make_text_udf
from headroom.llm.inputs import read_corpus, tokenizer_file
from headroom.llm.piece_models import BPE, serialize_model
from headroom.llm.pre_tokens import make_splitter, stand_ins
from headroom.llm.words import sizes_to_bounds
from headroom.operators.frames import project

# GPT-2 pre-tokenization: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN_CACHE_SIZE = 1 << 18
# Map byte b to U+0100 + b, so no piece contains whitespace or a control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(letters: str) -> bytes:
    return letters.translate(_CHAR_TO_BYTE).encode("latin-1")


def model_from_ranks(path: str | Path) -> bytes:
    """Build a SentencePiece model from a file of base64 tokens and ranks, using ranks as IDs."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must count from 0 without gaps")
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} must hold a token for every single byte")
    return serialize_model(
        ((_bytes_to_chars(tokens[rank]), -rank) for rank in sorted(tokens)), BPE
    )


class _Codec:
    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._cached_ids = lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._packed_ids)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._token_bytes = pa.array(map(_chars_to_bytes, pieces), pa.binary())

    def _packed_ids(self, pre_token: str) -> bytes:
        """Encode as packed IDs. An in-vocabulary pre-token is one ID, even if no merges produce it."""
        chars = _bytes_to_chars(pre_token.encode())
        token_id = self._ranks.get(chars)
        return array(
            "i", self._processor.encode(chars) if token_id is None else [token_id]
        ).tobytes()

    def encode(self, split_texts: Iterable[list[str]]) -> pa.ListArray:
        packed = [
            b"".join(map(self._cached_ids, pre_tokens)) for pre_tokens in split_texts
        ]
        offsets = sizes_to_bounds([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = sizes_to_bounds(ids.value_lengths().fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def encode_texts(
    docs_df: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add token `ids` for each row's full `text`, plus the `decoded` bytes if `round_trip` is set.

    Each match of `pattern`, which must have no capturing groups, is encoded separately. Letter
    and number classes match tiktoken's. There are no special tokens, and merge ties are broken
    left to right. Null and empty texts yield no IDs. Rows are encoded independently, including
    duplicates. Other columns pass through unless an output column has the same name. Empty input
    produces empty output.
    """
    replacements = stand_ins()

    def make_encoder():
        codec = _Codec(model)
        split = make_splitter(pattern, replacements)

        def encode(texts: pa.Array) -> dict:
            ids = codec.encode(map(split, texts.to_pylist()))
            return (
                {"ids": ids, "decoded": codec.decode(ids)}
                if round_trip
                else {"ids": ids}
            )

        return encode

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_struct_fields(docs_df, make_text_udf(schema, make_encoder)(expr(TEXT)))


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Add the bytes `decoded` from `ids`, or null if `ids` is null or has a null or unknown ID."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).decode, batches)

    return df.withColumn("decoded", decode("ids"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    model = model_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return project(
        encode_texts(read_corpus(spark, data_dir), model, round_trip=True),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )

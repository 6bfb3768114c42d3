"""Build a SentencePiece model from existing pieces and scores, without training."""

import struct
from collections.abc import Iterable

# Enum values from sentencepiece_model.proto: model types, then piece types.
UNIGRAM, BPE = 1, 2
_NORMAL, _UNKNOWN = 1, 2


def serialize_model(pieces: Iterable[tuple[str, float]], model_type: int) -> bytes:
    """Serialize a model with `pieces` numbered from 0, `<unk>` last and no input normalization."""
    entries = [
        *((piece, score, _NORMAL) for piece, score in pieces),
        ("<unk>", 0, _UNKNOWN),
    ]
    vocabulary = (
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + _encode_field(2, float(score))
            + _encode_field(3, piece_type),
        )
        for piece, score, piece_type in entries
    )
    trainer_spec = _encode_field(3, model_type) + _encode_field(4, len(entries))
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(vocabulary)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

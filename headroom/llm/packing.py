"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, crc32, expr
from tokenizers import Tokenizer

from headroom.cluster import save_step, get_shuffle_partitions
from headroom.llm.columns import DOC_ID, TEXT, with_salt, other_columns
from headroom.llm.inputs import read_corpus, tokenizer_file
from headroom.llm.packing_plan import Pattern, plan_sequences
from headroom.llm.word_encoding import WordEncoder
from headroom.llm.words import sizes_to_bounds, text_slices
from headroom.operators.frames import (
    PRECEDING_ROWS_FRAME,
    over_clause,
    project,
    aggregate_by,
)

SEQUENCE_LENGTH = 2048
WORD_TOKENIZER = "word_bpe_49k.json"

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "places",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split into pieces of at most `capacity` tokens.

    Returns doc_id, piece, start, length and ids, where `ids` holds little-endian uint32 token ids.
    Null and empty texts produce only `eos_id`, and duplicate rows produce duplicate pieces.
    Document ids may be null, and other columns are ignored. The tokenizer must discard
    whitespace, which lets a task encode each distinct word once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                token_ids, bounds = encoder.encode(batch["text"][text_slice], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][text_slice], token_ids, bounds, capacity
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return project(docs, doc_id=DOC_ID, text=TEXT).mapInArrow(tokenize_batches, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
):
    doc_lengths = np.diff(bounds)
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_bounds(n_pieces)[doc_idx]
    length = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(4 * length).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to `pieces` (doc_id, piece, length).

    Only the length histogram is collected to the driver. The resulting plan has numbered slots
    for each length, and a piece takes the slot matching its rank among pieces of that length.
    Ranks are computed in salted groups to avoid skew on common lengths. Every row gets its own
    slot, regardless of its id. Other columns pass through unless an output column has the same
    name, and empty input gives empty output.
    """
    spark = pieces.sparkSession
    keyed = project(pieces, "doc_id", "length", input="struct(*)")
    salted = with_salt(save_step(keyed), "salt", get_shuffle_partitions(spark))
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    counts = aggregate_by(salted, ["length", "salt"], size="count(*)")
    base_rank = f"coalesce(sum(size) {over_clause(['length'], 'salt', PRECEDING_ROWS_FRAME)}, 0)"
    local_rank = f"row_number() {over_clause(['length', 'salt'], 'input.doc_id, input.piece')} - 1"
    joined = salted.join(
        project(counts, "length", "salt", earlier=base_rank), ["length", "salt"]
    )
    ranked = project(joined, "input", "length", rank=f"earlier + {local_rank}")

    # Each length adds or splits only a few patterns, so `capacity` bounds the size of the plan.
    slots = broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram, capacity)))
    )
    assigned = ranked.join(slots, "length").filter(
        "rank - first_rank BETWEEN 0 AND places - 1"
    )
    return project(
        assigned,
        *(f"input.{name}" for name in other_columns(pieces, ["sequence_id", "offset"])),
        sequence_id="first_sequence + (rank - first_rank) DIV copies",
        offset="first_offset + (rank - first_rank) % copies * length",
    )


def _build_slot_table(plan: list[Pattern]) -> pa.Table:
    """Build a lookup table of the rank range assigned to each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in plan:
        offset = 0
        for length, copies in pieces.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate_by(assigned_pieces, ["sequence_id"], parts=parts_expr),
        "sequence_id",
        ids="aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    return assign_pieces_to_sequences(with_checksums(pieces).drop("ids"))

"""Remove passages that already appear in an earlier document.

Most word windows are unique, and a count-min sketch rules them out at four bytes per window. The
sketch of a large corpus does not fit on one machine, so it is sharded by window hash. Documents
are partitioned into chunks, which exchange packed binary messages with the shards:

1. Each chunk sends its local sketch in sparse form, as counter keys and increments.
2. Each shard merges the sketches and returns candidate duplicate keys, with no false negatives.
3. Each chunk sends fingerprints of the candidate windows only, from its first document with each.
4. Each shard groups by exact fingerprint and returns the windows that also occur in a document
   with a smaller id.

Both sends are pre-aggregated per chunk, so a passage found in every document skews no shard.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from headroom.cluster import get_shuffle_partitions
from headroom.llm.columns import DOC_ID, TEXT, with_salt, other_columns, extract_words
from headroom.llm.inputs import read_corpus
from headroom.llm.words import (
    WORD_PATTERN,
    Words,
    sizes_to_bounds,
    flatten_words,
    mix64,
    run_starts,
    run_sums,
    split_words,
    window_hashes,
)
from headroom.operators.frames import project

# Message payload fields. `places` holds the offset of each window's first word within its chunk.
_PAYLOAD_DTYPES = {
    "keys": np.uint32,
    "counts": np.uint8,
    "checks": np.uint64,
    "doc_ids": np.int64,
    "places": np.uint32,
}
_KEY_BITS = np.uint64(32)
_RESULT_TYPES = {
    "n_words": "BIGINT",
    "n_removed": "BIGINT",
    "removed_spans": "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>",
}


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 50, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from `text` every run of `window_size` words also found under a smaller `doc_id`.

    Windows are matched against the original input using fingerprints of at least 96 bits. Adds
    `n_words`, `n_removed` and `removed_spans` (half-open ranges of word indices). The remaining
    text keeps its whitespace. Null, empty and short texts are unchanged. Rows with a null id are
    also unchanged and cause no removals elsewhere. Rows that share an id are never deduplicated
    against each other, and duplicate rows get identical results. Long texts are searched in
    full. Other columns pass through unless an output column has the same name, and empty input
    gives empty output.
    """
    extra_cols = other_columns(docs, ["text", *_RESULT_TYPES])
    input_df = project(
        docs,
        input=f"struct({', '.join(extra_cols)})",
        doc_id=DOC_ID,
        text=f"if(text IS NULL, NULL, {TEXT})",
    )
    total_bytes = input_df.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_chunks = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // chunk_bytes
    )
    # All three passes read these same columns, so Spark shuffles the texts only once.
    chunks = with_salt(input_df, "chunk", n_chunks).groupBy("chunk")
    search = _WindowSearch(window_size, n_shards=n_chunks)

    sketches = chunks.applyInArrow(
        lambda key, chunk: search.sketch(key[0].as_py(), chunk),
        _message_schema("keys", "counts"),
    )
    candidates = sketches.groupBy("to").applyInArrow(
        _merge_sketches, _message_schema("keys")
    )
    fingerprints = chunks.cogroup(candidates.groupBy("to")).applyInArrow(
        lambda key, chunk, responses: search.claim(key[0].as_py(), chunk, responses),
        _message_schema("keys", "checks", "doc_ids", "places"),
    )
    duplicates = fingerprints.groupBy("to").applyInArrow(
        _resolve_duplicate_windows, _message_schema("places")
    )

    null_exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in _RESULT_TYPES.items()
    }
    schema = project(input_df, "input", "text", **null_exprs).schema
    arrow_schema = to_arrow_schema(schema)
    deduped = chunks.cogroup(duplicates.groupBy("to")).applyInArrow(
        lambda chunk, responses: search.cut(chunk, responses).cast(arrow_schema), schema
    )
    doc_cols = other_columns(docs, _RESULT_TYPES)
    return deduped.selectExpr(
        *(f"input.{c}" if c in extra_cols else c for c in doc_cols), *_RESULT_TYPES
    )


def count_min_estimates(
    keys: np.ndarray, counts: np.ndarray, depth: int = 3, counters_per_key: float = 4
) -> np.ndarray:
    """Return a count-min estimate for each key: an upper bound on the sum of its `counts`."""
    width = np.uint64(len(keys) * counters_per_key + 1)
    estimates = np.full(len(keys), np.inf)
    hashes = keys.astype(np.uint64)
    for _ in range(depth):
        hashes = mix64(hashes)
        buckets = ((hashes >> _KEY_BITS) * width >> _KEY_BITS).view(np.int64)
        np.minimum(estimates, np.bincount(buckets, counts)[buckets], out=estimates)
    return estimates


@dataclass(frozen=True)
class _WindowSearch:
    """The three passes over a chunk: sketch windows, fingerprint candidates, remove duplicates."""

    width: int
    n_shards: int

    def _windows(
        self, chunk: pa.Table
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk's words and each window's offset, doc id and shard-prefixed key."""
        chunk = _sort_chunk(chunk)
        words = split_words(chunk["text"].combine_chunks().fill_null(""))
        has_id = chunk["doc_id"].is_valid().to_numpy()
        counts = np.maximum(np.diff(words.bounds) - self.width + 1, 0) * has_id
        offsets = np.arange(counts.sum()) + np.repeat(
            (words.bounds - sizes_to_bounds(counts))[:-1], counts
        )
        doc_ids = np.repeat(chunk["doc_id"].fill_null(0).to_numpy(), counts)
        hashes = window_hashes(words.hashes(), self.width)[offsets]
        return words, offsets, doc_ids, hashes % (np.uint64(self.n_shards) << _KEY_BITS)

    def sketch(self, chunk_id: int, chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(self._windows(chunk)[-1], return_counts=True)
        return _pack_messages(
            keys >> _KEY_BITS, chunk_id, keys=keys, counts=np.minimum(counts, 2)
        )

    def claim(self, chunk_id: int, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        words, offsets, doc_ids, keys = self._windows(chunk)
        shard_ids, candidates = _open(responses, "keys")
        candidates = pa.array(shard_ids.astype(np.uint64) << _KEY_BITS | candidates)
        matches = np.flatnonzero(
            pc.is_in(keys, candidates).to_numpy(zero_copy_only=False)
        )
        offsets = offsets[matches]
        doc_ids = doc_ids[matches]
        keys = keys[matches]
        checksums = window_hashes(words.hashes(seed=1), self.width)[offsets]

        is_duplicate = _is_duplicate_window(keys, checksums, doc_ids)
        # Duplicates found within the chunk need no shard, so route them to a negative address.
        dest = np.where(is_duplicate, -1 - chunk_id, (keys >> _KEY_BITS).view(np.int64))
        return _pack_messages(
            dest, chunk_id, keys=keys, checks=checksums, doc_ids=doc_ids, places=offsets
        )

    def cut(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _sort_chunk(chunk)
        _, bounds = flatten_words(chunk["text"].combine_chunks().fill_null(""))
        starts = _open(responses, "places")[1]
        coverage_deltas = np.zeros(bounds[-1] + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.width] -= 1
        is_removed = coverage_deltas.cumsum()[:-1] > 0
        n_removed = run_sums(is_removed, bounds)

        texts = chunk["text"].to_pylist()
        spans = [[]] * len(chunk)
        for row in np.flatnonzero(n_removed):
            edges = np.diff(
                is_removed[bounds[row] : bounds[row + 1]], prepend=False, append=False
            )
            spans[row] = list(map(tuple, np.flatnonzero(edges).reshape(-1, 2).tolist()))
            texts[row] = "".join(_text_outside_spans(texts[row], spans[row]))
        columns = [
            chunk["input"],
            pa.array(texts, pa.string()),
            np.diff(bounds),
            n_removed,
        ]
        span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        return pa.table(
            [*columns, pa.array(spans, span_type)], ["input", "text", *_RESULT_TYPES]
        )


def _merge_sketches(shard: tuple, parcels: pa.Table) -> pa.Table:
    chunk_ids, keys, counts = _open(parcels, "keys", "counts")
    is_candidate = count_min_estimates(keys, counts) > 1
    return _pack_messages(
        chunk_ids[is_candidate], shard[0].as_py(), keys=keys[is_candidate]
    )


def _resolve_duplicate_windows(address: tuple, parcels: pa.Table) -> pa.Table:
    shard_id = address[0].as_py()
    chunk_ids, offsets, *window_fields = _open(
        parcels, "places", "keys", "checks", "doc_ids"
    )
    duplicates = _is_duplicate_window(*window_fields) if shard_id >= 0 else slice(None)
    return _pack_messages(chunk_ids[duplicates], shard_id, places=offsets[duplicates])


def _is_duplicate_window(
    keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag windows whose key and checksum also occur in a document with a smaller id."""
    order = np.lexsort((checksums, keys))
    starts = run_starts(keys[order], checksums[order])
    min_doc_ids = np.empty_like(doc_ids)
    group_sizes = np.diff(starts, append=len(order))
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], starts), group_sizes
    )
    return doc_ids > min_doc_ids


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort rows, which arrive in any order, to keep offsets stable across passes and retries."""
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    return chunk.take(pc.sort_indices(chunk.select(["doc_id", "text"]), sort_keys))


def _text_outside_spans(text: str, spans: list[tuple[int, int]]) -> Iterator[str]:
    """Yield the substrings of `text` outside the word ranges in `spans`."""
    word_starts = [word.start() for word in re.finditer(WORD_PATTERN, text)]
    cursor = 0
    for start, stop in spans:
        if stop == len(word_starts):
            yield text[cursor : word_starts[start]].rstrip(" \t\n\v\f\r")
            return
        yield text[cursor : word_starts[start]]
        cursor = word_starts[stop]
    yield text[cursor:]


def _message_schema(*fields: str) -> str:
    return ", ".join(["to int", "sender int", *(f"{name} binary" for name in fields)])


def _pack_messages(dest: np.ndarray, sender: int, **payload: np.ndarray) -> pa.Table:
    """Build one message row per destination, with its `payload` values serialized as bytes."""
    order = np.argsort(dest, kind="stable")
    starts = run_starts(dest[order])
    columns = {"to": dest[order[starts]].astype(np.int32)}
    columns["sender"] = np.full(len(starts), sender, np.int32)
    for name, values in payload.items():
        packed = values[order].astype(_PAYLOAD_DTYPES[name])
        offsets = (np.append(starts, len(dest)) * packed.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table(columns)


def _open(parcels: pa.Table, *fields: str) -> list[np.ndarray]:
    """Deserialize messages into an array of per-item senders, followed by one array per field."""
    arrays = [
        np.frombuffer(b"".join(parcels[f].to_numpy()), _PAYLOAD_DTYPES[f])
        for f in fields
    ]
    counts = pc.binary_length(parcels[fields[0]]).to_numpy() // arrays[0].itemsize
    return [np.repeat(parcels["sender"].to_numpy(), counts), *arrays]


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of its remaining words."""
    return project(
        remove_repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text")),
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2(array_join({extract_words(TEXT)}, ' '), 256)",
    )

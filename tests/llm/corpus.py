"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords\r\n",
    "ÉCOLE École école İstanbul ΣΊΣΥΦΟΣ é ́",
    "no break em\u0085next\x1cfile \x00 \x01 ﻿",
    "漢字かな 😀👩‍👩‍👧 ▁ �",
    "it's we'll I'M 12345 3.14 <|endoftext|> <unk> <s> </s>   \n\n\n end  ",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, so texts with different seeds are unlikely to share an n-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return the edge-case texts, a very long text, a duplicate row, a reused ID and a null ID."""
    duplicate_doc = (101, generate_random_text(1, 70))
    long_doc = (100, generate_random_text(0, 30_000))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        long_doc,
        duplicate_doc,
        duplicate_doc,
        (101, generate_random_text(2, 60)),
        (None, generate_random_text(3, 60)),
    ]


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    docs = list(docs)
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = pa.array([text for _, text in docs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    column_names = """id input rest doc_key words lines line chunk to bucket cluster token count length ids
        kept N_WORDS n_tokens n_removed n_dropped dropped score component_id offset salt host votes
        a.b odd`name"""
    return df.withColumns({name: lit("theirs") for name in column_names.split()})


def load_sample_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    components = {}
    for src, dst in edges:
        if src not in components.get(dst, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_near_duplicates(
    docs: list[Doc], min_jaccard_percent: int = 75
) -> list[dict]:
    shingles_by_doc = {
        (doc_id, row_index): shingles(text)
        for row_index, (doc_id, text) in enumerate(docs)
    }
    candidates = [
        (key, shingle_set)
        for key, shingle_set in shingles_by_doc.items()
        if key[0] is not None and shingle_set
    ]
    component_roots = reference_connected_components(
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(candidates, 2)
        if 100 * (intersection_size := len(a & b))
        >= min_jaccard_percent * (len(a) + len(b) - intersection_size)
    )
    return [
        {
            "doc_id": key[0],
            "n_shingles": len(shingle_set),
            "component_id": component_roots.get(key, key)[0],
            "kept": component_roots.get(key, key)[0] == key[0],
        }
        for key, shingle_set in shingles_by_doc.items()
    ]

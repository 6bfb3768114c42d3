import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from headroom.llm.inputs import tokenizer_file
from headroom.llm.packing import WORD_TOKENIZER
from headroom.llm.word_encoding import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS

TOKENIZER_VARIANTS = {
    "none": {},
    "cased": {"normalizer": normalizers.NFC()},
    "no accents": {"normalizer": normalizers.BertNormalizer(clean_text=False)},
    "marks stay": {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()},
}


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))


def generate_random_texts(seed: int) -> list[str]:
    """Generate synthetic texts whose words qualify for the fast path or narrowly miss it."""
    rng = random.Random(seed)
    fragments = [
        *"aaeestTSßẞéÉÿŸ×İΣ\u0301..,!'7\u00a0      \n",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    latin_texts = [f"{chr(n)} A{chr(n)}b, {chr(n)}." for n in range(0x180)]
    return [
        *EDGE_CASE_TEXTS[1:],
        *latin_texts,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]


@pytest.mark.parametrize("max_words", [10, 1_000_000])
@pytest.mark.parametrize(
    "steps, added", [*((name, []) for name in TOKENIZER_VARIANTS), ("none", ["sß"])]
)
def test_token_ids_match_tokenizer(tokenizer, steps, added, max_words):
    for name, step in TOKENIZER_VARIANTS[steps].items():
        setattr(tokenizer, name, step)
    tokenizer.add_tokens(added)
    encoder = WordEncoder(tokenizer, max_words)
    for texts in (generate_random_texts(0), [""], generate_random_texts(1)):
        ids, bounds = encoder.encode(pa.array(texts), end_id=0)
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == [
            [*encoding.ids, 0] for encoding in expected
        ]


def test_fast_path_words_bypass_tokenizer_pipeline(tokenizer, monkeypatch):
    encoder = WordEncoder(tokenizer)
    encoder.encode(pa.array([". ,"]), end_id=0)
    monkeypatch.setattr(
        encoder, "_by_tokenizer", lambda words: pytest.fail(f"split {words}")
    )
    text = "Über Straßen, déjà VU."
    ids, _ = encoder.encode(pa.array([text]), end_id=0)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_rejects_tokenizer_that_joins_words_across_form_feed(tokenizer):
    tokenizer.normalizer = normalizers.BertNormalizer(clean_text=True)
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer)

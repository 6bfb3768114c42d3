"""Text encoding with a per-word cache, for tokenizers that discard whitespace.

Tokenizers spend most of their time on normalisation and pre-tokenization, which for simple words
amounts to lowercasing and splitting off trailing punctuation. If a probe confirms this behaviour,
simple words are normalised in bulk and passed directly to the tokenizer's model.
"""

from itertools import batched
from string import ascii_lowercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from headroom.llm.words import Words, sizes_to_bounds, split_words

# A simple word has only these Latin-1 letters, in either case, then at most one punctuation mark.
_LOWERCASE = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_UPPERCASE = _LOWERCASE.replace("ß", "").upper()
_PUNCTUATION = ".,"

_IDS_TYPE = pa.list_(pa.uint32())
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 1024


class WordEncoder:
    """Caching encoder that yields the same ids as `tokenizer`. Resets above `max_words` words."""

    def __init__(self, tokenizer: Tokenizer, max_words: int = 1_000_000):
        self._tokenizer = tokenizer
        self._max_words = max_words
        first_ids, second_ids, *pairs = self._encode(
            ["one", "two", *(f"one{sep}two" for sep in whitespace)]
        )
        if any(pair != first_ids + second_ids for pair in pairs):
            raise ValueError(
                "the tokenizer does not encode words independently of white space"
            )
        (self._separator,) = self._encode([_SEPARATOR])
        self._spelling = _get_normalization_map(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        words = split_words(texts.cast(pa.string()))
        parts = split_words(
            _normalize_words(words.distinct) if self._spelling else words.distinct
        )
        ids_by_text = _gather_text_ids(
            _gather_text_ids(self._ids_of(parts.distinct), parts), words
        )
        bounds = ids_by_text.offsets.to_numpy()
        ids = np.insert(ids_by_text.flatten().to_numpy(), bounds[1:], end_id)
        return ids.astype("<u4", copy=False), bounds + np.arange(len(bounds))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _IDS_TYPE)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > self._max_words:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        use_model = pc.match_substring_regex(words.take(misses), f"^[{_LOWERCASE}]+$")
        use_model = use_model.to_numpy(zero_copy_only=False) & bool(self._spelling)
        for indices, encode in (
            (misses[use_model], self._by_model),
            (misses[~use_model], self._by_tokenizer),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.take(indices)
            batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
            self._ids = pa.concat_arrays([self._ids, *map(encode, batches)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _by_model(self, words: tuple[str, ...]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            word if word.isascii() else word.translate(self._spelling) for word in words
        )
        return pa.array(
            [[token.id for token in tokenize(word)] for word in normalized], _IDS_TYPE
        )

    def _by_tokenizer(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode `words` as one joined string, since call overhead costs as much as a word.

        Falls back to per-word encoding if the separator is ambiguous, e.g. a word contains it.
        """
        ids = np.array(self._encode([f" {_SEPARATOR} ".join(words)])[0], np.uint32)
        sep_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(sep_indices) != len(words) - 1:
            return pa.array(self._encode(words), _IDS_TYPE)
        sizes = np.diff(sep_indices, prepend=-1, append=len(ids)) - 1
        return pa.ListArray.from_arrays(
            sizes_to_bounds(sizes), np.delete(ids, sep_indices)
        )

    def _encode(self, texts) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _get_normalization_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table from lowercase letters to their normalised forms.

    Returns None if `_normalize_words` is incompatible with `tokenizer`.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    simple_chars = set(_LOWERCASE + _UPPERCASE + _PUNCTUATION)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(set(t.content) <= simple_chars for t in added_tokens)
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    char_map = {
        ord(c): c if c.isascii() else "".join(pre_tokenize(c)) for c in _LOWERCASE
    }
    stems = (*_UPPERCASE, _LOWERCASE + _UPPERCASE + _LOWERCASE)
    probes = [stem + mark for stem in stems for mark in ("", *_PUNCTUATION)]
    expected = (
        " ".join(_normalize_words(pa.array(probes)).to_pylist())
        .translate(char_map)
        .split(" ")
    )
    return char_map if pre_tokenize(" ".join(probes)) == expected else None


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase simple words and add a space before their punctuation. Leave others unchanged."""
    is_simple = pc.match_substring_regex(
        words, f"^[{_LOWERCASE}{_UPPERCASE}]+[{_PUNCTUATION}]?$"
    )
    normalized = pc.utf8_lower(words)
    for mark in _PUNCTUATION:
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.if_else(is_simple, normalized, words)


def _gather_text_ids(ids: pa.ListArray, words: Words) -> pa.ListArray:
    """Assemble each text's token ids from the `ids` of the distinct `words`."""
    ids_by_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.bounds), ids_by_word.flatten()
    )

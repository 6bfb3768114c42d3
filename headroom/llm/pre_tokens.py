"""Regex pre-tokenization that matches tiktoken's splits exactly.

Regex engines support different Unicode versions. tiktoken treats a letter added after its version
as a symbol, and the models that use it were trained on text split that way.
"""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import regex
import tiktoken

# Character classes that grow between Unicode versions, with a character in each and one in neither.
_CLASS_REPRESENTATIVES = {r"\p{L}": "\u4e00", r"\p{N}": "\u00b2"}
_PRIVATE_USE = "\ue000"


@cache
def stand_ins() -> dict[int, str]:
    """Map each character `regex` and tiktoken classify differently to one in tiktoken's class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    settings = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    regex_only, tiktoken_only = {}, {}
    for pattern, substitute in _CLASS_REPRESENTATIVES.items():
        # With a byte-level vocabulary, the token ids are the UTF-8 bytes of the matched text.
        ids = tiktoken.Encoding(pattern, pat_str=pattern, **settings).encode_ordinary(
            all_chars
        )
        expected = _code_points(bytes(ids).decode())
        actual = _code_points("".join(regex.findall(f"{pattern}+", all_chars)))
        regex_only |= dict.fromkeys(
            actual[~np.isin(actual, expected)].tolist(), _PRIVATE_USE
        )
        tiktoken_only |= dict.fromkeys(
            expected[~np.isin(expected, actual)].tolist(), substitute
        )
    return regex_only | tiktoken_only


def make_splitter(
    pattern: str, replacements: dict[int, str]
) -> Callable[[str], list[str]]:
    """Build a splitter that matches `pattern`, classifying characters as their `replacements`."""
    compiled = regex.compile(pattern)
    is_replaced = np.zeros(sys.maxunicode + 1, bool)
    is_replaced[list(replacements)] = True

    def split(text: str) -> list[str]:
        if text.isascii() or not is_replaced.take(_code_points(text)).any():
            return compiled.findall(text)
        matches = compiled.finditer(text.translate(replacements))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

"""Vectorised word boundary detection for byte-level BPE over a block of texts.

The boundaries match ``vocabulary.WORD_PATTERN``. Operating on arrays of character classes avoids
creating a Python object per word, so even a multi-megabyte text needs only a small multiple of its
size in memory.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SURROGATES = range(0xD800, 0xE000)
_UNICODE_PLANE_SIZE = 1 << 16


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the same Unicode version as ``tokenizers``."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
    for start in range(0, len(code_points), _UNICODE_PLANE_SIZE):
        plane = (
            code_points[start : start + _UNICODE_PLANE_SIZE]
            .tobytes()
            .decode("utf-32-le")
        )
        for char_class, negated_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_BLANK, r"\S+"),
        ):
            classes[
                _to_code_points(
                    Replace(Regex(negated_pattern), "").normalize_str(plane)
                )
            ] = char_class
    return classes


def find_word_offsets(
    joined_text: str,
    text_offsets: np.ndarray,
    special_tokens: Collection[str],
    class_lookup: np.ndarray,
) -> np.ndarray:
    """Return the start offset of every word, followed by the end offset of the last word.

    ``joined_text`` is a concatenation of texts delimited by ``text_offsets``. Offsets are in code
    points. A special token is a single word and terminates the text before it.
    """
    special_spans = _find_special_token_spans(joined_text, text_offsets, special_tokens)
    is_text_boundary = np.zeros(len(joined_text) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_text_boundary[np.array(special_spans, np.int64)] = True

    code_points = _to_code_points(joined_text)
    char_classes = class_lookup[code_points]
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. A space prefixes the word.
    is_whitespace = char_classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    for match in _CONTRACTION_PATTERN.finditer(joined_text):
        start, end = match.span()
        if is_word_start[start] and not (
            is_text_boundary[start + 1] or is_text_boundary[end - 1]
        ):
            is_word_start[start + 1], is_word_start[end] = False, True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return np.flatnonzero(is_word_start)


def _find_special_token_spans(
    joined_text: str, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in special_tokens if token in joined_text),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    text_spans = zip(text_offsets[:-1], text_offsets[1:])
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(joined_text, start, end)
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

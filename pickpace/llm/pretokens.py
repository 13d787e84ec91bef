"""Pre-tokenization: split texts into the words within which BPE merges are applied.

Both supported patterns depend only on the classes of adjacent characters, so they are evaluated as vectorized
comparisons over whole batches. Character classes come from the ``tokenizers`` library, whose Unicode version may differ
from Python's.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from pickpace.llm.arrays import concat_ranges
from pickpace.llm.texts import (
    NUM_CODE_POINTS,
    TextBatch,
    from_code_points,
    to_code_points,
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# The pattern implemented by ``find_bare_word_boundaries``, as it appears in tokenizer files.
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# English contraction suffixes (after the apostrophe) that both patterns treat as separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def encodable_characters(end: int = NUM_CODE_POINTS) -> str:
    """Return all characters below code point ``end``, excluding surrogates."""
    return from_code_points(np.r_[:0xD800, 0xE000:end])


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    classes = np.full(NUM_CODE_POINTS, OTHER, np.uint8)
    characters = encodable_characters()
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return classes


def build_alternation_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def spaced_word_offsets(
    texts: TextBatch, class_table: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    """Return the byte offsets of the words matched by the byte-level pattern, which covers every byte.

    A word is a special token, a contraction, a run of one character class with an optional leading space, or
    whitespace.
    """
    special_starts, special_ends = np.searchsorted(
        texts.character_starts, _find_special_token_spans(texts, special_tokens)
    )
    is_segment_boundary, char_classes, is_split = _find_class_runs(
        texts.code_points,
        class_table,
        texts.character_offsets,
        special_starts,
        special_ends,
    )
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_split[1:-1] & ~is_segment_boundary[1:-1]
    )
    is_split[last_spaces] = True
    is_split[last_spaces[texts.code_points[last_spaces] == ord(" ")] + 1] = False
    _split_contractions(texts.code_points, is_segment_boundary, is_split)
    is_split[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    return texts.character_starts[np.flatnonzero(is_split)]


def find_bare_word_boundaries(
    code_points: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``BARE_WORD_PATTERN`` and return masks of the characters in a word and of those followed by a split."""
    is_segment_boundary, char_classes, is_split = _find_class_runs(
        code_points, class_table, offsets
    )
    is_split[:-1] |= char_classes == NUMBER
    _split_contractions(code_points, is_segment_boundary, is_split)
    return char_classes != SPACE, is_split[1:]


def _find_class_runs(
    code_points: np.ndarray, class_table: np.ndarray, *segment_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment boundary mask, each character's class, and a mask of splits at boundaries or class changes."""
    is_segment_boundary = np.zeros(len(code_points) + 1, bool)
    is_segment_boundary[np.concatenate(segment_offsets)] = True
    char_classes = class_table.take(code_points)
    is_split = is_segment_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
    return is_segment_boundary, char_classes, is_split


def _split_contractions(
    code_points: np.ndarray, is_segment_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True


def _find_special_token_spans(
    texts: TextBatch, special_tokens: Iterable[str]
) -> np.ndarray:
    pattern = re.compile(build_alternation_pattern(special_tokens).encode())
    spans = []
    if pattern.pattern and pattern.search(texts.data):
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            spans += [
                match.span() for match in pattern.finditer(texts.data, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2).T

"""Count tokens without materializing them, using a tokenizer compiled into a finite-state transducer.

No shuffle is needed. The tokenizer, whose size is bounded by its file, is broadcast, and each Python worker caches its
compiled transitions across tasks.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import normalizers

from pickpace.llm.arrays import to_binary_array, lengths_to_offsets
from pickpace.llm.pretokens import (
    BARE_WORD_PATTERN,
    build_alternation_pattern,
    find_bare_word_boundaries,
    character_classes,
    encodable_characters,
)
from pickpace.llm.tasks import sanitize_utf8, with_computed_columns
from pickpace.llm.texts import (
    NUM_CODE_POINTS,
    TextBatch,
    cut_long_texts,
    from_code_points,
    iter_batch_slices,
)
from pickpace.llm.transducer import CountingTransducer
from pickpace.llm.vocabulary import WORD_END, Vocabulary, read_tokenizer

# Normalizer and pre-tokenizer steps required in the tokenizer file, with the options that affect token counts.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_PRETOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Unicode has cased letters only in its first two planes.
_CASED_CODE_POINTS = 0x20000


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    into: str = "n_tokens",
) -> DataFrame:
    """Add each text's untruncated token count, matching the ``tokenizers`` library without added special tokens.

    The tokenizer file is only needed on the driver. It must define a BPE tokenizer that marks word ends, lowercases
    and drops whitespace; otherwise ``ValueError`` is raised. A special token that appears in a text counts as one
    token. Null, empty and blank texts count as 0, and very long texts are processed in chunks. All input rows,
    including duplicates, are preserved with their other columns; an existing ``into`` column is replaced.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        TokenCounter(read_tokenizer(tokenizer_path))
    )
    return with_computed_columns(
        docs_df,
        sanitize_utf8(text),
        f"`{into}` bigint",
        lambda strings: [broadcast_counter.value.count(strings)],
    )


class TokenCounter:
    """Counts tokens in Arrow text batches by converting them to input symbols for a :class:`CountingTransducer`."""

    def __init__(self, tokenizer: dict, **transducer_options: int):
        _validate_tokenizer_steps(
            (tokenizer["normalizer"] or {}).get("normalizers", []), _NORMALIZERS
        )
        _validate_tokenizer_steps(
            (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", []), _PRETOKENIZERS
        )
        vocabulary = Vocabulary(tokenizer)
        if not vocabulary.word_end_mark:
            raise ValueError("counting needs a vocabulary that marks the ends of words")
        self._transducer = CountingTransducer(vocabulary, **transducer_options)
        self._special = build_alternation_pattern(vocabulary.special)
        self._classes = character_classes()

        self._lower_case = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
        self._expansions = {}
        characters = encodable_characters(_CASED_CODE_POINTS)[1:]
        for upper, lower in zip(
            characters,
            normalizers.Lowercase().normalize_str("\0".join(characters)).split("\0"),
        ):
            if len(lower) > 1:
                self._expansions[upper] = lower
            elif lower != upper:
                self._lower_case[ord(upper)] = ord(lower)

    def count(self, strings: pa.Array) -> np.ndarray:
        chunks, chunk_offsets = cut_long_texts(strings)
        counts = np.zeros(len(chunks), np.int64)
        for batch_slice in iter_batch_slices(chunks):
            counts[batch_slice] = self._count_together(chunks[batch_slice])
        return np.diff(lengths_to_offsets(counts)[chunk_offsets])

    def _count_together(self, strings: pa.Array) -> np.ndarray:
        special_counts = 0
        if self._special:
            special_counts = pc.count_substring_regex(strings, self._special).to_numpy()
            strings = (
                pc.replace_substring_regex(strings, self._special, " ")
                if special_counts.any()
                else strings
            )
        return self._transducer.count(*self._symbols(strings)) + special_counts

    def _composed(self, text: str) -> str:
        """Normalise the text to NFC and expand the few letters whose lowercase form has multiple characters."""
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        for upper, lower in self._expansions.items():
            text = text.replace(upper, lower)
        return text

    def _symbols(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all normalised words, with each word's last byte flagged, and the per-text offsets."""
        batch = TextBatch(
            pa.array(map(self._composed, strings.to_pylist()), pa.large_string())
        )
        code_points = self._lower_case.take(batch.code_points)
        in_word, is_word_end = find_bare_word_boundaries(
            code_points, batch.character_offsets, self._classes
        )
        word_char_indices = np.flatnonzero(in_word)
        data = np.frombuffer(
            from_code_points(code_points.take(word_char_indices)).encode(), np.uint8
        )
        char_starts = TextBatch(
            to_binary_array(np.array([0, len(data)]), data)
        ).character_starts
        symbols = data.astype(np.uint16)
        symbols[
            char_starts[np.flatnonzero(is_word_end.take(word_char_indices)) + 1] - 1
        ] += WORD_END
        return (
            symbols,
            char_starts[np.searchsorted(word_char_indices, batch.character_offsets)],
        )


def _validate_tokenizer_steps(
    steps: list[dict], expected_steps: tuple[dict, ...]
) -> None:
    step_matches = (
        expected.items() <= step.items()
        for step, expected in zip(steps, expected_steps)
    )
    if len(steps) != len(expected_steps) or not all(step_matches):
        raise ValueError(
            f"counting needs a tokenizer with the steps {[step['type'] for step in expected_steps]}"
        )

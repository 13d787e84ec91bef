"""Text batches stored as flat arrays, for vectorized word tokenization and hashing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pickpace.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
)

NUM_CODE_POINTS = 0x110000

# Words up to this many bytes use vectorized hashing in eight-byte blocks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_WHITESPACE_PATTERN = re.compile(rb"[ \r\n]+")


class WordHashes(NamedTuple):
    """The 64-bit hashes of all words in a batch. Those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    hashes: np.ndarray


class TextBatch:
    """A string column stored as a contiguous UTF-8 ``data`` buffer with ``offsets``. Nulls are treated as empty."""

    def __init__(self, strings: pa.Array):
        self.offsets, self.data = flatten_bytes(strings)

    @cached_property
    def code_points(self) -> np.ndarray:
        return to_code_points(str(self.data, "utf-8"))

    @cached_property
    def character_starts(self) -> np.ndarray:
        """The byte offset of each character in ``data``, followed by the length of ``data``."""
        return np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))

    @cached_property
    def character_offsets(self) -> np.ndarray:
        """``offsets`` converted from bytes to characters."""
        return np.searchsorted(self.character_starts, self.offsets)

    def words(self, starts: np.ndarray, ends: np.ndarray) -> WordHashes:
        """Hash the words at the given byte ranges, which must be ascending and non-empty."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending_indices = np.flatnonzero(lengths > 8)
        for block_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - block_offset
            block = (
                uint64_view[starts[pending_indices] + block_offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[starts[word_index] : ends[word_index]]
            )
        return WordHashes(np.searchsorted(starts, self.offsets), hashes)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def all_unicode_characters() -> np.ndarray:
    """Return every Unicode code point as a one-character string, for building lookup tables with ``np.char``."""
    return np.arange(NUM_CODE_POINTS, dtype="<u4").view("<U1")


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values in ``mask``, split at ``boundaries``."""
    prev_mask = np.append(False, mask)
    next_mask = np.append(mask, False)
    is_boundary = prev_mask != next_mask
    is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary & next_mask), np.flatnonzero(
        is_boundary & prev_mask
    )


def tokenize_on_whitespace(strings: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the resulting words."""
    batch = TextBatch(pc.ascii_lower(strings))
    is_whitespace = (batch.data == 0x20) | ((batch.data >= 0x09) & (batch.data <= 0x0D))
    return batch.words(*find_runs(~is_whitespace, batch.offsets))


def cut_long_texts(
    strings: pa.Array, most_bytes: int = 1 << 19
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy chunks of about ``most_bytes``. Return the chunks and each text's chunk offsets.

    Texts are split only where a space or line break follows a word, so words and whitespace runs stay intact.
    """
    offsets, data = flatten_bytes(strings)
    split_points = []
    for text_index in np.flatnonzero(np.diff(offsets) > most_bytes):
        position = offsets[text_index] + most_bytes
        end = offsets[text_index + 1]
        while match := _WHITESPACE_PATTERN.search(data, position, end):
            preceding_chars = (
                data[max(match.start() - 4, 0) : match.start()]
                .tobytes()
                .decode(errors="ignore")
            )
            position = match.end()
            if not preceding_chars[-1].isspace():
                split_points.append(match.start())
                position = match.start() + most_bytes
    chunks = to_binary_array(
        np.sort(np.append(offsets, np.array(split_points, np.int64))), data
    ).view(pa.large_string())
    return chunks, np.arange(len(offsets)) + np.searchsorted(split_points, offsets)


def iter_batch_slices(
    strings: pa.Array, most_bytes: int = 1 << 20, most_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices of a column bounded by byte size and row count. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    start = 0
    while start < len(strings):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + most_rows)
        yield slice(start, end)
        start = end

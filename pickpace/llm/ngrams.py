"""Utilities for n-grams stored as the columns of a matrix of word ranks, with the earliest word in the first row."""

from __future__ import annotations

import numpy as np

from pickpace.llm.arrays import changes, lengths_to_offsets, offsets_to_segment_ids
from pickpace.llm.parcels import decompress_matrix


def extract_chunk_ngrams(chunk: dict, order: int) -> np.ndarray:
    """Return the n-gram ending at each token of a chunk, followed by the padding n-gram that precedes every text."""
    (tokens,), offsets = decompress_matrix(chunk["tokens"]), lengths_to_offsets(
        [*chunk["lengths"], 1]
    )
    tokens, end_token = np.append(tokens, tokens[-1]), tokens[-1]
    positions = np.arange(len(tokens)) - offsets[offsets_to_segment_ids(offsets)]
    return np.stack(
        [
            np.where(positions >= lag, np.roll(tokens, lag), end_token)
            for lag in reversed(range(order))
        ]
    )


def to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as a single integer that preserves lexicographic order and equality."""
    keys = ngrams[0]
    for words in ngrams[1:]:
        radix = int(words.max(initial=0)) + 1
        if int(keys.max(initial=0)) * radix >= 1 << 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words
    return keys


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map each input n-gram to them."""
    keys = to_sort_keys(ngrams)
    order = np.argsort(keys)
    is_first = changes(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return ngrams.take(order[is_first], axis=1), inverse


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the sorted distinct n-grams with their total counts appended as the last row."""
    unique_ngrams, inverse = distinct(ngrams)
    return np.vstack([unique_ngrams, np.bincount(inverse, counts).astype(np.int64)])


def lookup_ngrams(table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the column index of each query n-gram in the sorted ``table``, or -1 if it is not found."""
    keys, query_keys = np.split(
        to_sort_keys(np.hstack([table, queries])), [table.shape[1]]
    )
    indices = np.searchsorted(keys, query_keys)
    return np.where(np.append(keys, -1)[indices] == query_keys, indices, -1)

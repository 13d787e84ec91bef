"""Locality-sensitive hashing for edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits the current word at each step
and advances if a random bit for that step and word is set. Two walks misaligned by an edit tend to realign, so
sequences that are close in edit distance have embeddings that are close in Hamming distance. Sampling a few positions
of an embedding gives a hash key that similar embeddings are likely to share.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from pickpace.llm.arrays import random_odd_integers

# Words are non-zero 64-bit hashes. A walk never advances past this value, since its random bit is always 0.
PAD_TOKEN = 0

_SAMPLINGS_PER_WALK = 8
_POSITIONS_PER_SAMPLING = 4
_TRIALS, _MOST_WALKS = 2000, 512

# Maximum number of embedded words held in memory at once.
_EMBEDDING_BATCH_WORDS = 1 << 20


class WindowHasher:
    """Hashes windows of ``width`` words using ``num_walks`` CGK embeddings, each sampled several times."""

    def __init__(self, width: int, num_walks: int):
        rng = np.random.default_rng([width, num_walks])
        # A walk averages two steps per word, so further steps would mostly emit ``PAD_TOKEN``.
        num_steps = max(2 * width - 2, _POSITIONS_PER_SAMPLING)
        shape = (_POSITIONS_PER_SAMPLING, num_walks * _SAMPLINGS_PER_WALK)
        # Sample one position from each quarter of the walk, so that a key rarely depends on a single word.
        relative_positions = (
            np.arange(_POSITIONS_PER_SAMPLING)[:, None] + rng.random(shape)
        ) / _POSITIONS_PER_SAMPLING
        self.width = width
        self.block_rows = max(_EMBEDDING_BATCH_WORDS // (num_steps * num_walks), 1)
        self._coins = random_odd_integers(rng, (num_steps, num_walks, 1))
        self._sampled = (relative_positions * num_steps).astype(
            np.int64
        ) * num_walks + np.arange(shape[1]) % num_walks
        self._weights = random_odd_integers(rng, (*shape, 1))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys per window. Different samplings share no keys, so one index can hold them all."""
        blocks = np.split(
            windows, range(self.block_rows, len(windows), self.block_rows)
        )
        return np.concatenate([self._sample(self.embed(block)) for block in blocks])

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the words emitted by the walks, as an array of shape (steps, walks, windows)."""
        words = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD_TOKEN)
        positions = np.tile(
            np.arange(0, words.size, self.width + 1), (self._coins.shape[1], 1)
        )
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint64)
        for emitted, multipliers in zip(embeddings, self._coins):
            words.take(positions, out=emitted, mode="clip")
            positions += (emitted * multipliers).view(np.int64) < 0
        return embeddings

    def _sample(self, embeddings: np.ndarray) -> np.ndarray:
        emitted = embeddings.reshape(self._coins.size, -1)
        return sum(
            (emitted[rows] + np.uint64(1)) * weights
            for rows, weights in zip(self._sampled, self._weights)
        ).T


@cache
def hasher_for(width: int, edits: int, recall: float) -> WindowHasher:
    """Return a hasher with enough walks to achieve ``recall`` on copies of a window with ``edits`` edits.

    The embedding's theoretical bounds are far too loose to give the number of walks, so it is calibrated on random
    edits.
    """
    rng = np.random.default_rng([width, edits])
    originals = random_odd_integers(rng, (_TRIALS, width + edits))
    edited_copies = np.array(
        [
            _apply_random_edits(words.tolist(), width, edits, rng)[:width]
            for words in originals
        ],
        np.uint64,
    )
    num_walks = 1
    while num_walks <= _MOST_WALKS:
        hasher = WindowHasher(width, num_walks)
        if _meets_recall_target(hasher, originals[:, :width], edited_copies, recall):
            return hasher
        num_walks += (num_walks + 1) // 2
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {width} words"
    )


def _meets_recall_target(
    hasher: WindowHasher,
    originals: np.ndarray,
    edited_copies: np.ndarray,
    recall: float,
) -> bool:
    false_negatives = 0
    for trials in np.array_split(np.arange(len(originals)), 20):
        false_negatives += (
            (hasher.keys(originals[trials]) != hasher.keys(edited_copies[trials]))
            .all(axis=1)
            .sum()
        )
        if false_negatives > (1 - recall) * len(originals):
            return False
    return True


def _apply_random_edits(
    words: list[int], width: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply an insertion, deletion or substitution at each of ``edits`` random positions in the window."""
    positions = sorted(rng.choice(width, edits, replace=False), reverse=True)
    for position, edit_type, new_word in zip(
        positions, rng.integers(3, size=edits), random_odd_integers(rng, edits).tolist()
    ):
        words[position : position + 1] = ([new_word, words[position]], [], [new_word])[
            edit_type
        ]
    return words

"""A deterministic transducer that counts BPE tokens, vectorized over chunks of the input.

A state is the pending suffix of the input: everything after the last token boundary that further input cannot change.
A transition emits the number of tokens that its symbol finalizes. The full transducer is finite but very large, so
transitions are compiled lazily on first use and cached in a table.

The input is split into chunks that advance in lockstep, one symbol per step. A chunk's state map takes each possible
entry state to its exit state and token count. These maps compose associatively, so a parallel prefix scan finds every
chunk's actual entry state (Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pickpace.llm.arrays import lengths_to_offsets
from pickpace.llm.texts import from_code_points
from pickpace.llm.vocabulary import WORD_END, Vocabulary

START_STATE = 0

# A table entry packs the next state into its low bits and the emitted token count into its high bits.
_STATE_BITS = 21
_STATE_MASK = (1 << _STATE_BITS) - 1
_UNCOMPILED = -1


class CountingTransducer:
    """A lazily compiled transducer. Its transition cache is cleared before the next input once over ``table_bytes``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_symbols: int = 64,
        table_bytes: int = 128 << 20,
    ):
        self.vocabulary = vocabulary
        self.chunk_symbols = chunk_symbols
        self.table_bytes = table_bytes
        self._forget()

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens between consecutive ``offsets``, each of which must be at the end of a word."""
        if (
            self._table.nbytes > self.table_bytes
            or len(self._pending) > _STATE_MASK // 4
        ):
            self._forget()
        boundaries = self._chunk_borders(symbols, offsets)
        entry_keys, exit_keys, counts = self._state_maps(symbols, boundaries)
        return np.diff(
            lengths_to_offsets(counts[_resolve_entry_states(entry_keys, exit_keys)])[
                np.searchsorted(boundaries, offsets)
            ]
        )

    def _chunk_borders(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return evenly spaced chunk boundaries, snapped back to nearby word starts, where the state is known."""
        word_starts = np.append(0, np.flatnonzero(symbols >= WORD_END) + 1)
        split_points = np.arange(0, len(symbols), self.chunk_symbols)
        prev_word_starts = word_starts[
            np.searchsorted(word_starts, split_points, "right") - 1
        ]
        return np.union1d(
            np.where(
                split_points - prev_word_starts < self.chunk_symbols // 2,
                prev_word_starts,
                split_points,
            ),
            offsets,
        )

    def _state_maps(self, symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Build every chunk's state map as sorted entry keys (packed chunk id and state), exit keys and token counts.

        A map covers the start state and every exit state of the previous map. For most words, the exit state stops
        depending on the entry state within one chunk, so two passes are enough. Long repetitive input would need one
        pass per chunk, so after several passes the maps are speculatively extended to all matching known states.
        """
        columns = self._columns_of(symbols)
        state_maps = [np.empty((3, 0), np.int64)]
        visited_keys = set()
        entry_keys = np.arange(len(boundaries) - 1) << _STATE_BITS | START_STATE
        while entry_keys.size:
            chunk_ids = entry_keys >> _STATE_BITS
            states, counts = self._run(
                columns,
                boundaries[chunk_ids],
                boundaries[chunk_ids + 1],
                entry_keys & _STATE_MASK,
            )
            exit_keys = (chunk_ids + 1) << _STATE_BITS | states
            state_maps.append([entry_keys, exit_keys, counts])
            frontier = set(exit_keys[states != START_STATE].tolist()) - visited_keys
            if frontier and len(state_maps) > 4 and len(state_maps).bit_count() == 1:
                frontier |= (
                    set(self._fitting_entries(symbols, boundaries)) - visited_keys
                )
            visited_keys |= frontier
            entry_keys = np.fromiter(frontier, np.int64)
        state_maps = np.hstack(state_maps)
        return state_maps[:, np.argsort(state_maps[0])]

    def _fitting_entries(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[int]:
        """For each chunk that starts mid-word, yield entry keys for known states that match the preceding symbols."""
        symbol_str = from_code_points(symbols)
        max_pending_len = max(map(len, self._pending))
        for chunk_id in np.flatnonzero(symbols[boundaries - 1] < WORD_END).tolist():
            lookbehind = symbol_str[
                max(boundaries[chunk_id] - max_pending_len, 0) : boundaries[chunk_id]
            ]
            states = (
                self._states.get(lookbehind[start:], START_STATE)
                for start in range(len(lookbehind))
            )
            yield from (
                chunk_id << _STATE_BITS | state
                for state in states
                if state != START_STATE
            )

    def _run(
        self,
        columns: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        """Run all input ranges in lockstep, each from its own entry state. Return the exit states and token counts."""
        order = np.argsort(starts - ends)
        starts, lengths = starts[order], (ends - starts)[order]
        lanes = np.stack([states[order], np.zeros_like(states)])
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state, column = lanes[0, :num_active], columns[step:].take(
                starts[:num_active]
            )
            transitions = self._table.take(state * self._table.shape[1] + column)
            cache_misses = np.flatnonzero(transitions == _UNCOMPILED)
            transitions[cache_misses] = [
                self._transition(*pair)
                for pair in zip(
                    state[cache_misses].tolist(), column[cache_misses].tolist()
                )
            ]
            lanes[0, :num_active] = transitions & _STATE_MASK
            lanes[1, :num_active] += transitions >> _STATE_BITS
        return lanes[:, np.argsort(order)]

    def _forget(self) -> None:
        self._pending, self._states, self._symbols = [""], {"": START_STATE}, []
        self._table = np.full((1024, 0), _UNCOMPILED, np.int32)

    def _columns_of(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols to transition table columns. A column is only allocated when its symbol is first seen."""
        if new_symbols := sorted(
            set(np.flatnonzero(np.bincount(symbols)).tolist()) - set(self._symbols)
        ):
            self._symbols += new_symbols
            self._table = np.pad(
                self._table,
                ((0, 0), (0, len(new_symbols))),
                constant_values=_UNCOMPILED,
            )
        symbol_to_column = np.zeros(2 * WORD_END, np.uint16)
        symbol_to_column[self._symbols] = np.arange(len(self._symbols))
        return symbol_to_column.take(symbols)

    def _transition(self, state: int, column: int) -> int:
        if self._table[state, column] == _UNCOMPILED:
            pending, num_emitted = self._settle(
                self._pending[state] + chr(self._symbols[column])
            )
            if pending not in self._states:
                self._states[pending] = len(self._pending)
                self._pending.append(pending)
                if len(self._pending) > len(self._table):
                    self._table = np.pad(
                        self._table,
                        ((0, len(self._table) // 4), (0, 0)),
                        constant_values=_UNCOMPILED,
                    )
            self._table[state, column] = (
                num_emitted << _STATE_BITS | self._states[pending]
            )
        return self._table[state, column]

    def _settle(self, symbols: str) -> tuple[str, int]:
        """Return the pending suffix of ``symbols`` and the number of preceding tokens that no further input changes."""
        vocabulary, end = self.vocabulary, len(symbols)
        suffix = ""
        last_tokens = [vocabulary.nothing]
        token_starts = [0]
        for position, symbol in enumerate(symbols, 1):
            suffix, candidates = vocabulary.endings[suffix + symbol]
            for token, length in candidates:
                if vocabulary.follows[
                    last_tokens[position - length] * vocabulary.size + token
                ]:
                    break
            last_tokens.append(token)
            token_starts.append(position - length)

        # The token containing the next symbol has several possible starts. Their encodings agree up to ``stable_end``.
        stable_end = end
        if ord(symbols[-1]) < WORD_END:
            for start in range(end - len(suffix), end):
                if vocabulary.can_grow[last_tokens[start], symbols[start:]]:
                    while start != stable_end:
                        start, stable_end = (
                            min(start, stable_end),
                            token_starts[max(start, stable_end)],
                        )
        num_emitted, position = 0, stable_end
        while position:
            num_emitted = num_emitted + 1
            position = token_starts[position]
        return symbols[stable_end:], num_emitted


def _resolve_entry_states(entry_keys: np.ndarray, exit_keys: np.ndarray) -> np.ndarray:
    """Return the index in ``entry_keys`` of each chunk's actual entry state, using pointer jumping.

    After round ``r`` of the scan, ``successors`` is the composition of ``2 ** r`` consecutive state maps, and the
    entry states of the first ``2 ** r`` chunks are known.
    """
    num_chunks = int(exit_keys.max(initial=0)) >> _STATE_BITS
    successors = np.append(np.searchsorted(entry_keys, exit_keys), len(entry_keys))
    resolved_indices = np.zeros(1, np.int64)
    while len(resolved_indices) < num_chunks:
        resolved_indices = np.append(resolved_indices, successors[resolved_indices])
        successors = successors[successors]
    return resolved_indices[:num_chunks]

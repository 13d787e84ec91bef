"""Byte-pair vocabularies loaded from ``tokenizers`` JSON files, with lookup tables for left-to-right encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded on
its own. So among the tokens that are suffixes of a given prefix, exactly one is compatible with the last token of the
text before it, and that one is the last token of the prefix's encoding (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Hashable

# A symbol is a byte value. If the vocabulary has an end-of-word suffix, this offset is added to a word's last byte.
WORD_END = 256

# Bytes that a vocabulary file stores as themselves. The remaining bytes are mapped, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTER_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

# If more tokens than this share a prefix, assume one is compatible. This only delays finalising a token boundary.
_MAX_CANDIDATE_TOKENS = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class BoundedCache(dict):
    """Memoize a function by argument, clearing the whole cache when it reaches ``max_size`` entries."""

    def __init__(self, function: Callable, max_size: int = 1 << 19):
        self._function, self._limit = function, max_size

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        self[key] = value = self._function(key)
        return value


class Vocabulary:
    """The tokens of a byte-level BPE model, each represented as a string with one character per symbol.

    ``nothing`` is the sentinel ID for the start of a sequence. Three lookup tables are populated lazily:

    - ``endings[symbols]``: the longest suffix that is a prefix of some token, and ``(token, length)`` for each suffix
      that is a token, longest first.
    - ``follows[prev_token * size + token]``: whether the two tokens can be adjacent in a valid encoding.
    - ``can_grow[prev_token, symbols]``: false only if no longer token starting with ``symbols`` can follow
      ``prev_token``.
    """

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        added_tokens = tokenizer["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("only added tokens that match literally are supported")
        if any(re.search(r"\S[ \r\n]", token["content"]) for token in added_tokens):
            raise ValueError("an added token must not go on after the end of a word")
        token_ids = model["vocab"]
        self.word_end_mark = model.get("end_of_word_suffix")
        self.special = {token["content"]: token["id"] for token in added_tokens}
        self.spellings = {
            token: self._spell(token_text) for token_text, token in token_ids.items()
        }
        self.nothing = self.size = (
            max([*token_ids.values(), *self.special.values()]) + 1
        )

        reachable = {
            token for token, symbols in self.spellings.items() if len(symbols) == 1
        }
        if len(reachable) != (2 * WORD_END if self.word_end_mark else WORD_END):
            raise ValueError("the vocabulary must have a token for every byte")
        self._ranks: dict[int, int] = {}
        self._born, self._left, self._right = ([-1] * self.size for _ in range(3))
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left, right, token = (
                token_ids[left_text],
                token_ids[right_text],
                token_ids[left_text + right_text],
            )
            if self._born[token] >= 0 or any(
                self._born[part] < 0 and part not in reachable for part in (left, right)
            ):
                raise ValueError(
                    "each token must be made by one merge, after those that make its parts"
                )
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
            self._ranks[left * self.size + right] = self._born[token] = rank
            self._left[token], self._right[token] = left, right

        # A token that is not the encoding of its own bytes is unreachable: it never appears in any encoding.
        self._usable = {self.spellings[token]: token for token in reachable}
        self._sorted = sorted(self._usable)
        self.endings, self.follows, self.can_grow = (
            BoundedCache(self._endings),
            BoundedCache(self._follows),
            BoundedCache(self._can_grow),
        )

    def _spell(self, token_text: str) -> str:
        if self.word_end_mark and token_text.endswith(self.word_end_mark):
            symbols = token_text.removesuffix(self.word_end_mark).translate(
                _CHARACTER_TO_BYTE
            )
            return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)
        return token_text.translate(_CHARACTER_TO_BYTE)

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary while the two tokens are built.

        Merges at the boundary are undone in reverse order. Among merges of equal rank, the leftmost applies first.
        """
        left_limit = right_limit = rank_limit
        while True:
            rank = self._ranks.get(left * self.size + right, rank_limit)
            if rank < left_limit and rank <= right_limit:
                return False
            if self._born[left] > self._born[right]:
                left_limit = self._born[left]
                left = self._right[left]
            elif self._born[right] >= 0:
                right_limit = self._born[right]
                right = self._left[right]
            else:
                return True

    def _follows(self, pair_key: int) -> bool:
        prev_token, token = divmod(pair_key, self.size)
        return prev_token == self.nothing or self._stay_apart(
            prev_token, token, len(self._ranks)
        )

    def _can_grow(self, key: tuple[int, str]) -> bool:
        prev_token, symbols = key
        start = bisect_right(self._sorted, symbols)
        end = bisect_right(self._sorted, symbols + chr(2 * WORD_END), start)
        if end - start > _MAX_CANDIDATE_TOKENS:
            return True
        return any(
            self._follows(prev_token * self.size + self._usable[candidate])
            for candidate in self._sorted[start:end]
        )

    def _endings(self, symbols: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        if not symbols:
            return "", ()
        tail_matches = self.endings[symbols[1:]]
        if symbols in self._usable:
            return symbols, ((self._usable[symbols], len(symbols)), *tail_matches[1])
        return (
            (symbols, tail_matches[1])
            if self._can_grow((self.nothing, symbols))
            else tail_matches
        )

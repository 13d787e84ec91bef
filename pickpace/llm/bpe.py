"""Byte-level BPE encoding and decoding. The encoder processes each shared prefix only once.

The distinct words of a batch are inserted into a trie. A depth-first traversal computes the last token of each node's
prefix encoding from those of its ancestors. A word's tokens are then recovered by backtracking from its node. No
shuffle is needed: the tokenizer is broadcast, and its size is bounded by that of its file.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickpace.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from pickpace.llm.pretokens import character_classes, spaced_word_offsets
from pickpace.llm.tasks import sanitize_utf8, with_computed_columns
from pickpace.llm.texts import TextBatch, cut_long_texts, iter_batch_slices
from pickpace.llm.vocabulary import Vocabulary, read_tokenizer

_ROOT = -1

# Bytes of input text to encode with a single trie.
_TRIE_TEXT_BYTES = 1_500_000


def load_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast[ByteCodec]:
    """Load a byte-level BPE tokenizer from JSON and broadcast it. The file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(ByteCodec(read_tokenizer(tokenizer_path)))


def encode(
    docs: DataFrame,
    codec: Broadcast[ByteCodec],
    *,
    text: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add each full text's token ids, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token string in the text is encoded as that token. Null or empty text yields no tokens. All rows,
    including duplicates, and all other columns are preserved; an existing ``into`` column is replaced. Very long texts
    are encoded in chunks, with the same result. Runtime is linear in text length, even for a single long word.
    """

    def encode_batch(strings: pa.Array) -> list[pa.Array]:
        return [codec.value.encode(strings)]

    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        f"`{into}` array<int>",
        encode_batch,
        most_bytes=_TRIE_TEXT_BYTES,
    )


def decode(
    df: DataFrame,
    codec: Broadcast[ByteCodec],
    *,
    ids: str = "token_ids",
    into: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each list of token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Rows and other columns are handled as in :func:`encode`.
    """
    return with_computed_columns(
        df,
        col(ids),
        f"`{into}` string",
        lambda id_lists: [codec.value.decode(id_lists)],
    )


def round_trip(
    docs: DataFrame,
    codec: Broadcast[ByteCodec],
    *,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str = "decoded",
    packed: bool = False,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two.

    With ``packed``, the ids are serialised as little-endian uint32 bytes, the format that training data loaders read.
    """

    def encode_and_decode(strings: pa.Array) -> list[pa.Array]:
        id_lists = codec.value.encode(strings)
        return [
            _pack_token_ids(id_lists) if packed else id_lists,
            codec.value.decode(id_lists),
        ]

    schema = f"`{ids}` {'binary' if packed else 'array<int>'}, `{decoded}` string"
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        schema,
        encode_and_decode,
        most_bytes=_TRIE_TEXT_BYTES,
    )


class Trie(NamedTuple):
    """A trie stored in depth-first order: each node's edge label and depth, and each word's terminal node."""

    labels: np.ndarray
    depths: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty words.

        Words are inserted in sorted order, so each adds nodes only after its common prefix with the previous word.
        """
        order = pc.sort_indices(words).to_numpy()
        offsets, data = flatten_bytes(words.take(order))
        word_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(len(data))
        depths = positions - offsets[word_ids]
        prev_lengths = np.append(0, np.diff(offsets))[word_ids]
        cumulative_mismatches = lengths_to_offsets(
            (depths >= prev_lengths) | (data != data[positions - prev_lengths])
        )
        is_node = cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_ids]]
        word_nodes = np.empty(len(words), np.int64)
        word_nodes[order] = lengths_to_offsets(is_node)[offsets[1:]] - 1
        return cls(data[is_node], depths[is_node] + 1, word_nodes)


class ByteCodec:
    """A byte-level BPE tokenizer that operates on Arrow batches."""

    def __init__(self, tokenizer: dict):
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        options = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if tokenizer["normalizer"] or options != ("ByteLevel", False, True):
            raise ValueError(
                "encoding needs a byte-level tokenizer that neither normalises nor adds a prefix space"
            )
        self.vocabulary = Vocabulary(tokenizer)
        self.classes = character_classes()

    def encode(self, strings: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = cut_long_texts(strings)
        encoded = [
            self._encode_together(chunks[batch_slice])
            for batch_slice in iter_batch_slices(chunks, _TRIE_TEXT_BYTES)
        ]
        offsets, tokens = flatten_lists(
            pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        )
        return to_list_array(offsets[chunk_offsets], tokens)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets, tokens = flatten_lists(id_lists)
        tokens = tokens.fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (tokens >= 0) & (tokens < self.vocabulary.size),
            tokens,
            self.vocabulary.nothing,
        )
        token_offsets, data = flatten_bytes(self._token_bytes.take(lookup_ids))
        joined = to_binary_array(token_offsets[offsets], data)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        bytes_by_token = {
            token: symbols.encode("latin-1")
            for token, symbols in self.vocabulary.spellings.items()
        }
        bytes_by_token.update(
            {
                token: token_text.encode()
                for token_text, token in self.vocabulary.special.items()
            }
        )
        return pa.array(
            [
                bytes_by_token.get(token, b"")
                for token in range(self.vocabulary.size + 1)
            ],
            pa.large_binary(),
        )

    def _encode_together(self, strings: pa.Array) -> pa.ListArray:
        words = [pa.array([], pa.large_binary())]
        word_counts = np.zeros(len(strings), np.int64)
        for batch_slice in iter_batch_slices(strings):
            texts = TextBatch(strings[batch_slice])
            offsets = spaced_word_offsets(texts, self.classes, self.vocabulary.special)
            words.append(to_binary_array(offsets, texts.data))
            word_counts[batch_slice] = np.diff(np.searchsorted(offsets, texts.offsets))
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        offsets, tokens = flatten_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(offsets[lengths_to_offsets(word_counts)], tokens)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        trie = Trie.of(words)
        last_tokens, backpointers = self._propagate(trie)
        backtrack_steps = []
        token_counts = np.zeros(len(words), np.int64)
        nodes = trie.word_nodes.copy()
        for token_text, token in self.vocabulary.special.items():
            if (word_index := words.index(token_text.encode()).as_py()) >= 0:
                nodes[word_index] = len(last_tokens)
                last_tokens = np.append(last_tokens, token)
                backpointers = np.append(backpointers, _ROOT)
        active_words = np.arange(len(words))
        while active_words.size:
            backtrack_steps.append((active_words, last_tokens[nodes]))
            token_counts[active_words] += 1
            nodes = backpointers[nodes]
            active_words = active_words[nodes != _ROOT]
            nodes = nodes[nodes != _ROOT]
        offsets = lengths_to_offsets(token_counts)
        ids = np.empty(offsets[-1], np.int32)
        for offset_from_end, (word_index, tokens) in enumerate(backtrack_steps, 1):
            ids[offsets[word_index + 1] - offset_from_end] = tokens
        return to_list_array(offsets, ids)

    def _propagate(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie depth first, returning each node's last token and the ancestor where that token starts."""
        suffix_lookup = self.vocabulary.endings
        can_follow = self.vocabulary.follows
        vocab_size = self.vocabulary.size
        height = int(trie.depths.max(initial=0)) + 1
        path = [_ROOT] * height
        suffixes = [""] * height
        path_tokens = [self.vocabulary.nothing] * height
        last_tokens, backpointers = [], []
        for node, (label, depth) in enumerate(
            zip(str(trie.labels, "latin-1"), trie.depths.tolist())
        ):
            suffixes[depth], candidates = suffix_lookup[suffixes[depth - 1] + label]
            for token, length in candidates:
                if can_follow[path_tokens[depth - length] * vocab_size + token]:
                    break
            path[depth], path_tokens[depth] = node, token
            last_tokens.append(token)
            backpointers.append(path[depth - length])
        return np.array(last_tokens, np.int32), np.array(backpointers, np.int64)


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    offsets, ids = flatten_lists(id_lists)
    return to_binary_array(
        4 * offsets, ids.to_numpy().astype("<u4").view(np.uint8)
    ).cast(pa.binary())

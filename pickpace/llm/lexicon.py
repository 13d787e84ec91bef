"""Encode the words of a corpus as frequency ranks in an arbitrarily large vocabulary.

The corpus is split into chunks of whole texts, and only each chunk's distinct words are aggregated and joined, so even
the most frequent word contributes just one row per chunk. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from pickpace.llm.arrays import to_list_array, lengths_to_offsets
from pickpace.llm.frames import with_global_row_number
from pickpace.llm.parcels import Batches, compress_matrix, decompress_matrix
from pickpace.llm.tasks import prepare_session, sanitize_utf8
from pickpace.llm.texts import tokenize_on_whitespace, iter_batch_slices

# Hash of the end-of-text token appended to every text.
_END_HASH = np.uint64(0)


@dataclass(frozen=True)
class WordFrequencies:
    """Word counts by rank, run-length encoded as descending distinct ``counts`` and the number of ``words`` with each.

    A corpus of ``N`` tokens has fewer than ``sqrt(2 N)`` distinct counts, so this is safe to collect and broadcast.
    All out-of-vocabulary words share the rank after the last known word.
    """

    counts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> WordFrequencies:
        table = vocabulary_df.groupBy("count").agg(count("*").alias("words")).toArrow()
        return cls(
            *(
                column.to_numpy()
                for column in table.sort_by([("count", "descending")]).columns
            )
        )

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def unknown(self) -> int:
        return int(self.words.sum())

    def count_of(self, ranks: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[
            np.searchsorted(self.words.cumsum(), ranks, "right")
        ]

    def tokens_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the cumulative count of all words preceding each rank."""
        run_indices = np.searchsorted(self.words.cumsum(), ranks, "right")
        tokens_within_run = (
            ranks - lengths_to_offsets(self.words)[run_indices]
        ) * np.append(self.counts, 0)[run_indices]
        return (
            lengths_to_offsets(self.counts * self.words)[run_indices]
            + tokens_within_run
        )


def tokenize(
    docs: DataFrame, key: str, text: str, training: Column, chunk_bytes: int
) -> DataFrame:
    """Tokenize texts into chunks with distinct ``words``, their training ``counts``, and ``tokens`` indexing the words.

    Each chunk also lists its texts' ``keys``, ``training`` flags and ``lengths``. Materialize the result before reusing
    it, because ``chunk`` IDs are nondeterministic.
    """
    prepare_session(docs.sparkSession)

    def build_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], chunk_bytes):
                yield _build_chunk(batch[batch_slice])

    texts_df = docs.select(
        col(key), coalesce(training, lit(False)), sanitize_utf8(text)
    ).toDF("key", "training", "text")
    metadata_schema = f"keys array<{texts_df.schema['key'].dataType.simpleString()}>, training array<boolean>, lengths array<bigint>"
    chunks_df = texts_df.mapInArrow(
        build_chunks,
        f"{metadata_schema}, words array<bigint>, counts array<bigint>, tokens binary",
    )
    return chunks_df.withColumn("chunk", monotonically_increasing_id())


def build_vocabulary(chunks_df: DataFrame) -> DataFrame:
    """Materialize a table of each training ``word`` with its ``count`` and its ``rank`` by descending frequency."""
    chunk_words_df = chunks_df.select(inline(arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts_df = chunk_words_df.groupBy(col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    return with_global_row_number(word_counts_df, "rank", desc("count"), "word")


def encode_tokens_as_ranks(
    chunks_df: DataFrame, vocabulary_df: DataFrame, unknown_rank: int
) -> DataFrame:
    """Replace each chunk's ``tokens`` with vocabulary ranks, using ``unknown_rank`` for out-of-vocabulary words."""
    chunk_words_df = chunks_df.select(
        "chunk", posexplode("words").alias("entry", "word")
    )
    ranks_df = chunk_words_df.join(vocabulary_df, "word").select(
        "chunk", "entry", "rank"
    )
    texts_df = chunks_df.drop("words", "counts")

    def encode_chunk(chunk: pa.Table, word_ranks: pa.Table) -> pa.Table:
        tokens = decompress_matrix(chunk["tokens"][0].as_py())
        ranks = np.full(tokens.max() + 1, unknown_rank)
        ranks[word_ranks["entry"].to_numpy()] = word_ranks["rank"].to_numpy()
        return chunk.set_column(
            chunk.column_names.index("tokens"),
            "tokens",
            pa.array([compress_matrix(ranks[tokens])]),
        )

    ranks_df = ranks_df.withColumnRenamed("chunk", "owner")
    return (
        texts_df.groupBy("chunk")
        .cogroup(ranks_df.groupBy("owner"))
        .applyInArrow(encode_chunk, texts_df.schema)
    )


def _build_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenized_slices = [
        tokenize_on_whitespace(batch["text"][batch_slice])
        for batch_slice in iter_batch_slices(batch["text"])
    ]
    lengths = np.concatenate([np.diff(offsets) + 1 for offsets, _ in tokenized_slices])
    hashes = np.concatenate(
        [
            np.insert(hashes, offsets[1:], _END_HASH)
            for offsets, hashes in tokenized_slices
        ]
    )
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    list_columns = {
        "keys": batch["key"],
        "training": batch["training"],
        "lengths": lengths,
        "words": encoded.dictionary,
        "counts": np.bincount(
            tokens[np.repeat(is_training, lengths)], minlength=len(encoded.dictionary)
        ),
    }
    row = {
        name: to_list_array([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch({**row, "tokens": [compress_matrix(tokens[None])]})

"""An n-gram language model with Good-Turing discounting and Katz backoff, trained and stored in partitioned tables.

The model is not pruned. N-grams are sharded into *cells* by their last two words, which co-locates each n-gram with the
shorter n-grams it backs off to. A context word spans a number of cells proportional to its count, which spreads out hot
keys; each context's normalization sums are aggregated across those cells. The backoff weight of a single-word context
is replicated to all of its cells, while that of a longer context is stored in the cell it maps to as an n-gram.

Each chunk of texts deduplicates its n-grams before shuffling them to their cells for counting or lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    sequence,
)

from pickpace.llm.arrays import (
    to_list_array,
    changes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
)
from pickpace.llm.frames import releasing_shuffles
from pickpace.llm.lexicon import (
    WordFrequencies,
    build_vocabulary,
    tokenize,
    encode_tokens_as_ranks,
)
from pickpace.llm.ngrams import (
    extract_chunk_ngrams,
    distinct,
    lookup_ngrams,
    to_sort_keys,
    sum_ngram_counts,
)
from pickpace.llm.parcels import (
    Batches,
    iter_record_blocks,
    group_by_address,
    iter_rows,
    repartition_by_address,
    compress_matrix,
    post,
    decompress_matrix,
)
from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.sources.workspace import materialize, scratch_copy

# Counts above this are considered reliable and are not discounted (Katz, 1987).
_MAX_DISCOUNTED_COUNT = 5

# Approximate fixed overhead of a context word in its cell, in tokens, regardless of its frequency.
_CONTEXT_TOKENS = 8

CHUNK_BYTES = 10 << 20

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata broadcast to every task: the n-gram order, cell size and word frequencies."""

    order: int
    cell_tokens: int
    frequencies: WordFrequencies

    @property
    def cells(self) -> int:
        return (self._length - 1) // self.cell_tokens + 1

    def cell_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cell ID of each n-gram.

        The key space is range-partitioned into cells. Each context word owns a key range, and the hash of the next word
        selects an offset within it. No cell has data for an unknown context word, so those n-grams are spread over the
        whole key space.
        """
        is_known = ngrams[-2] < self.frequencies.unknown
        start, length = np.where(
            is_known, self._stretches(ngrams[-2]), [[0], [self._length]]
        )
        return (start + mix64(ngrams[-1]).view(np.int64) % length) // self.cell_tokens

    def homes_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the first and last cell that store each context's backoff weight."""
        if len(contexts) > 1:
            return np.tile(self.cell_of(contexts), (2, 1))
        start, length = self._stretches(contexts[0])
        return np.stack([start, start + length - 1]) // self.cell_tokens

    def unigram_probability(self, words: np.ndarray) -> np.ndarray:
        """Return discounted unigram probabilities, assigning the leftover probability mass to the unknown word."""
        counts = self.frequencies.counts
        num_words = self.frequencies.words
        discounted = _apply_discounts(
            counts, good_turing_discounts(_compute_counts_of_counts(counts, num_words))
        )
        leftover_mass = (counts - discounted) @ num_words or 1.0
        return (
            np.append(discounted, leftover_mass)
            / (discounted @ num_words + leftover_mass)
        )[np.searchsorted(num_words.cumsum(), words, "right")]

    @property
    def _length(self) -> int:
        return self.frequencies.tokens + _CONTEXT_TOKENS * self.frequencies.unknown + 1

    def _stretches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_offsets = self.frequencies.tokens_before(words)
        counts = self.frequencies.count_of(words)
        return token_offsets + _CONTEXT_TOKENS * words, counts + _CONTEXT_TOKENS


@dataclass(frozen=True)
class KatzModel:
    """A trained model: a ``vocabulary`` table and a ``cells`` table with one row per cell and order (2 and above).

    Each row holds two sorted, compressed matrices: ``ngrams`` with their counts, and ``contexts`` with their totals and
    backoff weights. ``discounts[order][count]`` is the discount ratio applied to an n-gram with that low count.
    """

    layout: ModelLayout
    discounts: dict[int, np.ndarray]
    vocabulary: DataFrame
    cells: DataFrame

    def score(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score documents as in :func:`fit_and_score`, omitting the ``training`` column."""
        spark = docs.sparkSession
        tokenized_df = tokenize(docs, key, text, lit(False), CHUNK_BYTES)
        with releasing_shuffles(spark), scratch_copy(
            spark, tokenized_df, "tokens"
        ) as chunks_df:
            chunks_df = materialize(
                encode_tokens_as_ranks(
                    chunks_df, self.vocabulary, self.layout.frequencies.unknown
                ),
                "chunks",
            )
        return (
            _score_chunks(self, chunks_df)
            .drop("training")
            .withColumnRenamed("key", key)
        )

    def save(self, path: str) -> None:
        """Write the model tables as Parquet to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.cells.write.partitionBy("order").parquet(f"{path}/cells")
        rows = [
            (order, self.layout.cell_tokens, ratios.tolist())
            for order, ratios in self.discounts.items()
        ]
        orders_df = self.cells.sparkSession.createDataFrame(
            rows, "order int, cell_tokens long, discounts array<double>"
        )
        orders_df.coalesce(1).write.parquet(f"{path}/orders")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        vocabulary_df, cells_df, orders_df = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("vocabulary", "cells", "orders")
        )
        rows = orders_df.collect()
        discounts = {row.order: np.array(row.discounts) for row in rows}
        layout = ModelLayout(
            max(discounts), rows[0].cell_tokens, WordFrequencies.of(vocabulary_df)
        )
        return cls(layout, discounts, vocabulary_df, cells_df)


def fit_and_score(
    docs: DataFrame,
    training: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    order: int = 2,
    cell_tokens: int = 1 << 20,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``training`` is true, and return it with lazily evaluated scores for all rows.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended, which also serves as the
    start-of-text context. Each output row has its key, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), and its log10 probability under add-one smoothed unigrams (``base_score``) and the model (``score``).

    A null or empty text consists of the end token only, and long texts are not truncated. Duplicate rows are counted
    and returned once per occurrence. Keys may be null. Other columns are not read. With no training rows, every score
    is 0.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    with releasing_shuffles(spark):
        with scratch_copy(
            spark, tokenize(docs, key, text, training, chunk_bytes), "tokens"
        ) as tokenized_df:
            vocabulary_df = build_vocabulary(tokenized_df)
            layout = ModelLayout(order, cell_tokens, WordFrequencies.of(vocabulary_df))
            chunks_df = materialize(
                encode_tokens_as_ranks(
                    tokenized_df, vocabulary_df, layout.frequencies.unknown
                ),
                "chunks",
            )
        layout_bc = spark.sparkContext.broadcast(layout)
        with scratch_copy(
            spark, _count_ngrams(chunks_df, layout_bc), "ngrams"
        ) as counts_df:
            discounts = _estimate_discounts(counts_df, order)
            cells_df = materialize(
                _with_backoff_weights(
                    counts_df.drop("counts_of_counts"), layout_bc, discounts
                ),
                "cells",
            )
    model = KatzModel(layout, discounts, vocabulary_df, cells_df)
    return model, _score_chunks(model, chunks_df).withColumnRenamed("key", key)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute the Good-Turing discount ratio for each count up to the first reliable one.

    If sparse or unusual data yields a ratio outside (0, 1], that count is not discounted.
    """
    masses = np.arange(len(counts_of_counts)) * counts_of_counts
    with np.errstate(all="ignore"):
        cutoff_ratio = masses[-1] / masses[1]
        ratios = (masses[2:] / masses[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.pad(
        np.where((ratios > 0) & (ratios <= 1), ratios, 1), 1, constant_values=1
    )


def _count_ngrams(chunks_df: DataFrame, layout_bc: Broadcast[ModelLayout]) -> DataFrame:
    def count_per_chunk(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_rows(batches):
            training_indices = np.flatnonzero(
                np.repeat(chunk["training"], chunk["lengths"])
            )
            ngram_counts = sum_ngram_counts(
                extract_chunk_ngrams(chunk, layout_bc.value.order).take(
                    training_indices, axis=1
                )
            )
            yield np.vstack([layout_bc.value.cell_of(ngram_counts[:-1]), ngram_counts])

    def count_per_cell(batches: Batches) -> Batches:
        for cell, rows in group_by_address(batches):
            ngram_counts = np.empty((layout_bc.value.order + 1, 0), np.int64)
            for block in iter_record_blocks(rows):
                ngram_counts = np.hstack([ngram_counts, block[1:]])
                ngram_counts = sum_ngram_counts(ngram_counts[:-1], ngram_counts[-1])
            for order in range(layout_bc.value.order, 1, -1):
                if order < layout_bc.value.order:
                    ngram_counts = sum_ngram_counts(
                        ngram_counts[1:-1], ngram_counts[-1]
                    )
                row = {
                    "cell": cell,
                    "order": order,
                    "ngrams": compress_matrix(ngram_counts),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            **row,
                            "counts_of_counts": _compute_counts_of_counts(
                                ngram_counts[-1]
                            ),
                        }
                    ]
                )

    partial_counts_df = repartition_by_address(
        post(chunks_df.drop("keys"), count_per_chunk, layout_bc.value.cells)
    )
    return partial_counts_df.mapInArrow(
        count_per_cell,
        "cell bigint, order bigint, ngrams binary, counts_of_counts array<bigint>",
    )


def _estimate_discounts(counts_df: DataFrame, max_order: int) -> dict[int, np.ndarray]:
    small_counts = range(_MAX_DISCOUNTED_COUNT + 2)
    sums = array(*(F.sum(col("counts_of_counts")[count]) for count in small_counts))
    counts_by_order = dict(counts_df.groupBy("order").agg(sums).collect())
    return {
        order: good_turing_discounts(
            np.array(counts_by_order.get(order, [0] * len(small_counts)))
        )
        for order in range(2, max_order + 1)
    }


def _with_backoff_weights(
    counts_df: DataFrame,
    layout_bc: Broadcast[ModelLayout],
    discounts: dict[int, np.ndarray],
) -> DataFrame:
    """Add context totals to each row of n-grams, plus backoff weights that normalize each context to sum to exactly 1.

    ``covered`` is the lower-order probability mass of the words seen after a context. A context with no leftover mass
    after discounting gets a pseudocount of 1 for unseen words, so that no word has zero probability.
    """

    def compute_partial_sums(cell_rows: pa.Table) -> pa.Table:
        partial_sums, lower_order_table = [], None
        for row in cell_rows.sort_by("order").to_pylist():
            order, table = row["order"], decompress_matrix(row["ngrams"])
            discounted = _apply_discounts(table[-1], discounts[order])
            if order == 2:
                lower_order_mass = layout_bc.value.unigram_probability(table[1])
            else:
                lower_order_mass = _apply_discounts(
                    lower_order_table[
                        -1, lookup_ngrams(lower_order_table[:-1], table[1:-1])
                    ],
                    discounts[order - 1],
                )
            starts = np.flatnonzero(changes(to_sort_keys(table[:-2])))
            contexts = table[:-2, starts]
            context_array = to_list_array(
                np.arange(len(starts) + 1) * (order - 1), contexts.T.ravel()
            )
            masses = (
                np.add.reduceat(values, starts)
                for values in (discounted, table[-1] - discounted, lower_order_mass)
            )
            columns = [
                context_array,
                np.full(len(starts), row["cell"]),
                *layout_bc.value.homes_of(contexts),
                *masses,
            ]
            partial_sums.append(
                pa.table(
                    columns,
                    ["context", "cell", "first", "last", "kept", "freed", "covered"],
                )
            )
            lower_order_table = table
        return pa.concat_tables(partial_sums)

    def build_cell(cell_rows: pa.Table, context_weights: pa.Table) -> pa.Table:
        ngrams_by_order = {row["order"]: row["ngrams"] for row in cell_rows.to_pylist()}
        output_rows = []
        offsets, words = flatten_lists(context_weights["context"].combine_chunks())
        weights = np.stack([context_weights["total"], context_weights["backoff"]]).view(
            np.int64
        )
        for order in discounts:
            indices = np.flatnonzero(np.diff(offsets) == order - 1)
            contexts = words.to_numpy()[
                offsets[indices] + np.arange(order - 1)[:, None]
            ]
            table = np.vstack([contexts, weights[:, indices]])[
                :, np.argsort(to_sort_keys(contexts))
            ]
            compressed = {
                "ngrams": ngrams_by_order.get(order)
                or compress_matrix(np.empty((order + 1, 0))),
                "contexts": compress_matrix(table),
            }
            output_rows.append(
                {
                    "cell": context_weights["holder"][0].as_py(),
                    "order": order,
                    **compressed,
                }
            )
        return pa.Table.from_pylist(output_rows)

    schema = "context array<long>, cell long, first long, last long, kept double, freed double, covered double"
    contexts_df = (
        counts_df.groupBy("cell")
        .applyInArrow(compute_partial_sums, schema)
        .groupBy("context")
        .agg(
            expr(
                "array_union(collect_list(cell), sequence(min(first), max(last))) AS holders"
            ),
            expr("coalesce(nullif(sum(freed), 0), 1) AS freed"),
            *(F.sum(name).alias(name) for name in ("kept", "covered")),
        )
        .withColumn("total", col("kept") + col("freed"))
    )
    if layout_bc.value.order > 2:
        suffixes_df = prepare_for_skew_join(
            contexts_df.selectExpr("context AS suffix", "total AS suffix_total"),
            "suffix",
        )
        multiword_df = contexts_df.filter("size(context) > 1").withColumn(
            "suffix", F.slice("context", 2, layout_bc.value.order)
        )
        multiword_df = multiword_df.join(suffixes_df, "suffix").withColumn(
            "covered", expr("covered / suffix_total")
        )
        contexts_df = union_all([contexts_df.filter("size(context) = 1"), multiword_df])
    backoff_expr = "freed / total / (1 - covered) AS backoff"
    weights_df = contexts_df.selectExpr(
        "explode(holders) AS holder", "context", "total", backoff_expr
    )
    by_cell = counts_df.groupBy("cell").cogroup(weights_df.groupBy("holder"))
    return by_cell.applyInArrow(
        build_cell, "cell bigint, order bigint, ngrams binary, contexts binary"
    )


def _score_chunks(model: KatzModel, chunks_df: DataFrame) -> DataFrame:
    layout_bc = chunks_df.sparkSession.sparkContext.broadcast(model.layout)
    discounts = model.discounts
    token_count_expr = expr(
        "coalesce(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 0)"
    )
    num_chunks, num_tokens = chunks_df.agg(F.count("*"), token_count_expr).first()
    # If the corpus is larger than the training corpus, replicate each cell proportionally to spread the lookups.
    num_replicas = max(num_tokens // (model.layout.cells * model.layout.cell_tokens), 1)

    def build_requests(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_rows(batches):
            ngrams, _ = distinct(extract_chunk_ngrams(chunk, layout_bc.value.order))
            chunk_ids = np.full(ngrams.shape[1], chunk["chunk"])
            replica = int(mix64(chunk_ids[:1])[0]) % num_replicas
            yield np.vstack(
                [
                    layout_bc.value.cell_of(ngrams) * num_replicas + replica,
                    chunk_ids,
                    ngrams,
                ]
            )

    def serve_requests(batches: Batches) -> Iterator[np.ndarray]:
        for _, rows in group_by_address(batches):
            tables = {}
            for row in rows:
                if row["parcel"] is None:
                    tables[row["order"]] = (
                        decompress_matrix(row["ngrams"]),
                        decompress_matrix(row["contexts"]),
                        discounts[row["order"]],
                    )
                    continue
                for requests in iter_record_blocks(chain([row], rows)):
                    results = _look_up(requests[2:], tables).reshape(
                        -1, requests.shape[1]
                    )
                    yield np.vstack([requests[1], requests[0], results.view(np.uint32)])

    addresses = explode(
        sequence(
            col("cell") * num_replicas, col("cell") * num_replicas + num_replicas - 1
        )
    )
    cells_df = model.cells.select(
        addresses.alias("address"), "order", "ngrams", "contexts"
    )
    requests_df = post(
        chunks_df.select("chunk", "lengths", "tokens"),
        build_requests,
        model.layout.cells * num_replicas,
    )
    responses_df = post(
        repartition_by_address(
            union_all([cells_df, requests_df]), asc_nulls_last("order")
        ),
        serve_requests,
        num_chunks,
    )
    schema = f"key {chunks_df.schema['keys'].dataType.elementType.simpleString()}, training boolean, {_SCORES_SCHEMA}"

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        records = np.hstack(
            [decompress_matrix(payload) for payload in responses["parcel"].to_pylist()]
        )
        return _compute_text_scores(chunk, records, layout_bc.value)

    return (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("address"))
        .applyInArrow(score_chunk, schema)
    )


def _look_up(ngrams: np.ndarray, tables: dict[int, tuple]) -> np.ndarray:
    """Look up the discounted probability of each n-gram's suffix (0 if unseen) and a backoff weight, for orders 2 and up.

    At order 2 the weight belongs to the n-gram's own context. At higher orders it belongs to the next token's context.
    """
    results = np.zeros((len(ngrams) - 1, 2, ngrams.shape[1]), np.float32)
    results[:, 1] = 1
    for order, (ngram_counts, contexts, discounts) in tables.items():
        totals, backoffs = (np.append(row.view(np.float64), 1) for row in contexts[-2:])
        counts = np.append(ngram_counts[-1], 0)[
            lookup_ngrams(ngram_counts[:-1], ngrams[-order:])
        ]
        context_indices = lookup_ngrams(contexts[:-2], ngrams[-order:-1])
        backoff_indices = (
            context_indices
            if order == 2
            else lookup_ngrams(contexts[:-2], ngrams[1 - order :])
        )
        results[order - 2] = (
            _apply_discounts(counts, discounts) / totals[context_indices],
            backoffs[backoff_indices],
        )
    return results


def _compute_text_scores(
    chunk: pa.Table, responses: np.ndarray, layout: ModelLayout
) -> pa.Table:
    """Score every token and sum the scores per text. Relies on each cell responding in the chunk's request order."""
    (row,) = chunk.select(["lengths", "tokens"]).to_pylist()
    ngrams, ngram_indices = distinct(extract_chunk_ngrams(row, layout.order))
    response_indices = np.empty(ngrams.shape[1], np.int64)
    response_indices[np.argsort(layout.cell_of(ngrams), kind="stable")] = np.argsort(
        responses[1], kind="stable"
    )
    results = (
        responses[2:]
        .astype(np.uint32)
        .view(np.float32)
        .take(response_indices, axis=1)
        .reshape(layout.order - 1, 2, -1)
    )
    starts = lengths_to_offsets(row["lengths"])[:-1]
    current = ngram_indices[:-1]
    previous = np.roll(ngram_indices[:-1], 1)
    previous[starts] = ngram_indices[-1]

    def compute_probability(order: int) -> np.ndarray:
        """Apply Katz backoff: use the discounted probability if seen, else the weighted lower-order probability."""
        if order == 1:
            return layout.unigram_probability(ngrams[-1])[current]
        discounted = results[order - 2, 0][current]
        backoff = results[order - 2, 1][current if order == 2 else previous]
        return np.where(
            discounted > 0, discounted, backoff * compute_probability(order - 1)
        )

    counts = layout.frequencies.count_of(ngrams[-1])
    add_one_log_probs = np.log10(
        (counts + 1) / (layout.frequencies.tokens + layout.frequencies.unknown + 1)
    )
    keys, training, lengths = (
        chunk[name].combine_chunks().flatten()
        for name in ("keys", "training", "lengths")
    )
    token_metrics = (
        np.sign(counts)[current],
        add_one_log_probs[current],
        np.log10(compute_probability(layout.order)),
    )
    sums = [np.add.reduceat(values, starts) for values in token_metrics]
    return pa.table(
        [keys, training, lengths, *sums],
        ["key", "training", "n_tokens", "n_known", "base_score", "score"],
    )


def _compute_counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    limit = _MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, limit), weights, limit)[:limit].astype(
        np.int64
    )


def _apply_discounts(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return counts * ratios.take(counts, mode="clip")

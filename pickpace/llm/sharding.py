"""Uniform random shuffle into exactly sized shards, using a single exchange.

Under a uniform permutation, the number of rows sent from each input partition to each contiguous output range follows
a multivariate hypergeometric distribution. Sampling that communication matrix first, permuting within the input
partitions, exchanging, and permuting within the output ranges therefore makes every ordering equally likely (Gustedt,
2008). Each shard consists of one or more such ranges, called splits, depending on its size. The full matrix is never
materialized: each task samples its own row from the shared seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, floor, lit, row_number, xxhash64

from pickpace.llm.arrays import lengths_to_offsets
from pickpace.llm.frames import ROW_BITS, get_shuffle_partitions, with_stable_row_ids
from pickpace.llm.tasks import prepare_session, unique_column_name


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it. Shard row counts differ by at most one.

    Assignment ignores column values, so nulls, empty, long or identical texts and duplicate rows get no special
    treatment. With fewer rows than shards, the last shards are empty. Existing ``shard`` and ``slot`` columns are
    replaced. The result is deterministic for a given seed if the input has the same partitions in the same order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = prepare_session(df.sparkSession)
    row_id_col = unique_column_name("place")
    split_col = unique_column_name("piece")
    indexed_df, source_sizes = with_stable_row_ids(df.drop("shard", "slot"), row_id_col)

    splits_per_shard = -(
        -max(len(source_sizes), get_shuffle_partitions(spark)) // num_shards
    )
    split_sizes = _split_evenly(
        _split_evenly(source_sizes.sum(), num_shards)[:, None], splits_per_shard
    )
    slot_offsets = (split_sizes.cumsum(axis=1) - split_sizes).ravel()

    def assign_splits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_splits = lru_cache(2)(
            lambda source_id: _assign_rows_to_splits(
                source_id, source_sizes, split_sizes.ravel(), seed
            )
        )
        for row_ids in batches:
            source_ids, row_indices = np.divmod(row_ids.to_numpy(), 1 << ROW_BITS)
            split_ids = np.empty(len(row_ids), np.int32)
            for source_id in np.unique(source_ids).tolist():
                split_ids[source_ids == source_id] = get_splits(source_id)[
                    row_indices[source_ids == source_id]
                ]
            yield pa.array(split_ids)

    # For a fixed seed, xxhash64 of a bigint is injective, so the order has no ties and is stable across task retries.
    split_window = Window.partitionBy(split_col).orderBy(
        xxhash64(lit(seed), row_id_col)
    )
    return (
        indexed_df.withColumn(split_col, arrow_udf(assign_splits, "int")(row_id_col))
        .repartitionById(split_sizes.size, split_col)
        .withColumn("shard", floor(col(split_col) / splits_per_shard).cast("int"))
        .withColumn(
            "slot",
            lit(slot_offsets)[col(split_col)] + row_number().over(split_window) - 1,
        )
        .drop(row_id_col, split_col)
    )


def write_shards(df: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Shuffle the rows and write them to a new directory as Parquet, partitioned by ``shard``, sorted by ``slot``."""
    shuffled_df = shuffle_into_shards(df, num_shards, seed=seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def sample_allocation_row(
    source_id: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each target.

    The range of sources is bisected repeatedly, and a random draw divides the targets' capacity between the halves.
    Each draw is seeded by the range it divides, so all sources get the same result without coordination.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = sample_hypergeometric(
            capacity,
            int(source_sizes[low:middle].sum()),
            np.random.default_rng([seed, low, high]),
        )
        low, high, capacity = (
            (low, middle, left_capacity)
            if source_id < middle
            else (middle, high, capacity - left_capacity)
        )
    return capacity


def sample_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw per-category counts from a multivariate hypergeometric distribution, without NumPy's population limit.

    Items are first selected by Bernoulli sampling. The small excess or shortfall is then corrected by removing or
    adding uniformly chosen items. Both steps treat all items alike, so every subset of ``sample_size`` items is
    equally likely.
    """
    counts = rng.binomial(category_sizes, sample_size / max(category_sizes.sum(), 1))
    excess = int(counts.sum()) - sample_size
    pool_offsets = lengths_to_offsets(counts if excess > 0 else category_sizes - counts)
    adjusted_categories = np.searchsorted(
        pool_offsets[1:],
        rng.choice(pool_offsets[-1], abs(excess), replace=False),
        "right",
    )
    return counts - np.sign(excess) * np.bincount(
        adjusted_categories, minlength=len(category_sizes)
    )


def _assign_rows_to_splits(
    source_id: int, source_sizes: np.ndarray, split_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return a split id for each row of a source partition by expanding and permuting its allocation counts."""
    split_ids = np.repeat(
        np.arange(len(split_sizes), dtype=np.int32),
        sample_allocation_row(source_id, source_sizes, split_sizes, seed),
    )
    return np.random.default_rng([seed, source_id, source_id + 1]).permutation(
        split_ids
    )


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    return (totals + np.arange(num_parts)[::-1]) // num_parts

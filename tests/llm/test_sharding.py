import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pickpace.llm.queries import read_table, shard_assignments
from pickpace.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_rows(sharded_df, "shard", "slot")
    assert sorted(assignments) == sorted(
        (row % num_shards, row // num_shards) for row in range(len(assignments))
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([4, 0, 3, 1])
    trials = 20_000
    outcome_counts = Counter(
        tuple(sample_hypergeometric(category_sizes, 3, rng)) for _ in range(trials)
    )
    for outcome, count in outcome_counts.items():
        probability = math.prod(map(math.comb, category_sizes, outcome)) / math.comb(
            8, 3
        )
        assert sum(outcome) == 3 and count / trials == pytest.approx(
            probability, abs=0.012
        )


def test_separately_sampled_allocation_rows_match_marginals_at_trillion_scale():
    source_sizes = np.array([5, 0, 7 * 10**12, 3, 10**12, 1])
    target_sizes = np.array([4 * 10**12, 0, 9, 4 * 10**12])
    matrix = np.array(
        [
            sample_allocation_row(source, source_sizes, target_sizes, seed=1)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_mixes_partitions_and_is_deterministic_per_seed(spark):
    df = spark.range(20_003, numPartitions=7)
    baseline, same_seed, other_seed = (
        np.array(sorted(collect_rows(shuffle_into_shards(df, 3, seed=seed))))
        for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all() and baseline[:, 0].tolist() == list(
        range(20_003)
    )
    assert sorted(map(tuple, baseline[:, 1:])) == sorted(
        (row % 3, row // 3) for row in range(20_003)
    )
    correlations = np.corrcoef(
        [*baseline.T, *other_seed.T[1:], *np.roll(baseline, 1, axis=0).T[1:]]
    ) - np.eye(7)
    assert np.abs(correlations).max() < 0.03


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 11
    )
    assert_balanced_and_contiguous(sharded_df, 11)
    assert_same_rows(
        collect_rows(sharded_df.filter("place = 'mine'"), "doc_id", "text"),
        make_edge_case_rows(),
    )
    assert shuffle_into_shards(documents(spark, []), 8).isEmpty()


def test_duplicate_rows_are_distributed_across_shard_files_in_slot_order(
    spark, tmp_path
):
    write_shards(documents(spark, [(1, "same")] * 101), f"{tmp_path}/out", 2)
    for shard, size in enumerate((51, 50)):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_query_assigns_every_document_to_a_shard(spark, sample):
    assignments_df = shard_assignments(spark, sample)
    assert_balanced_and_contiguous(assignments_df, 8)
    rows = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(assignments_df.drop("shard", "slot")), expected)

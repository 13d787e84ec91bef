import math

import numpy as np
import pytest

from pickpace.llm import embedding_duplicates
from pickpace.llm.definitions import EMBEDDING_GROUPS_SQL
from pickpace.llm.embedding_duplicates import group_similar_vectors
from pickpace.llm.queries import embedding_groups, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    brute_force_components,
    sql_rows,
    table,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_links_and_groups_match_brute_force(spark, monkeypatch, block_rows):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 8)) * [4, 3, 2, 1, 1, 1, 1, 1]
    dense_cluster = rng.normal(size=8) + rng.normal(size=(250, 8)) / 100
    matrix = rng.permutation(
        np.vstack([scattered, dense_cluster, scattered[:20], scattered[:5] * 3])
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.97
    component_ids = brute_force_components(
        range(len(matrix)), lambda i, j: adjacency[i, j]
    )

    block_pair_counts = []
    original_join_blocks = embedding_duplicates._join_blocks

    def spy_join_blocks(sorted_df, block_pairs, *args):
        block_pair_counts.append(block_pairs.count())
        return original_join_blocks(sorted_df, block_pairs, *args)

    monkeypatch.setattr(embedding_duplicates, "_join_blocks", spy_join_blocks)
    result = group_similar_vectors(
        make_embeddings_df(spark, enumerate(matrix.tolist())),
        0.97,
        block_rows=block_rows,
        axes=4,
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]
    assert_same_rows(collect_rows(result), expected)
    num_blocks = math.ceil(755 / block_rows)
    assert block_pair_counts[0] <= max(num_blocks * (num_blocks + 1) / 2 * 0.5, 1)


def test_block_size_grows_with_row_count_up_to_byte_limit(spark):
    def get_block_size(num_rows, num_dims):
        vectors_df = spark.range(num_rows).selectExpr(
            f"array_repeat(1F, {num_dims}) AS vector"
        )
        return embedding_duplicates._choose_block_size(vectors_df, 16)

    assert (
        get_block_size(10_000, 64)
        < get_block_size(50_000, 64)
        < get_block_size(5_000_000, 64)
        == 32_768
    )
    assert get_block_size(5_000_000, 1024) == 2048


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *[
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, [1e300, 4e299]),
            (3, [1e-300, 9e-301]),
            (None, [1.0, 0.0]),
        ],
        *[(4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, -0.0]), (6, [-1.0, 0.0])],
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        *[
            (1, 2, 1, True),
            (1, 2, 1, True),
            (2, 3, 1, False),
            (3, 1, 1, False),
            (None, 0, None, True),
        ],
        *[(4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)],
    ]
    assert_same_rows(
        collect_rows(
            group_similar_vectors(
                with_conflicting_columns(make_embeddings_df(spark, rows))
            )
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, sample, tmp_path):
    original_df = read_table(spark, sample, "embeddings").select("vec_id", "embedding")
    perturbed_df = original_df.limit(80).selectExpr(
        "vec_id + 1000", "transform(embedding, (x, i) -> if(i < vec_id % 20, 0F, x))"
    )
    original_df.union(perturbed_df).toPandas().to_parquet(
        tmp_path / "embeddings.parquet"
    )
    for table_name in ("documents", "pages"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{sample}/{table_name}.parquet"
        )
    expected = sql_rows(tmp_path, EMBEDDING_GROUPS_SQL)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 80
    assert_same_rows(collect_rows(embedding_groups(spark, tmp_path)), expected)

"""Test distributed operators against plain Python references, using small chunk sizes to exercise boundaries."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import expr, lit

from pickpace.insights.product_pairs import find_top_split_pairs
from pickpace.operators.graphs import connected_components, trace_roots
from pickpace.operators.histories import (
    choose_block_size,
    compute_state_runs,
    with_next_value,
)
from pickpace.operators.joins import (
    filter_by_keys,
    collapse_to_weighted,
    expand_weighted,
    join_weighted,
)
from pickpace.operators.sampling import stratified_sample
from pickpace.operators.series import exact_quantiles, fill_series_gaps, running_totals
from pickpace.operators.versions import get_latest_live
from pickpace.session import clone_session
from tests.compare import assert_same_rows, collect_rows
from tests.extracts import at


@pytest.fixture
def chance():
    return random.Random(7)


def test_get_latest_live_takes_all_columns_from_same_version(spark):
    rows = [
        (1, "old", 1, True, False),
        (1, None, 2, True, False),
        (1, "new", 3, False, False),
        (2, "x", 1, True, True),
    ]
    versions_df = spark.createDataFrame(
        rows, ["pk", "note", "version_no", "cir_iscurrent", "cir_isdeleted"]
    )
    assert collect_rows(get_latest_live(versions_df, "pk", "note")) == [(1, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_expanded_weighted_join_matches_regular_join(spark, chance, how):
    left, right = (
        spark.createDataFrame(
            [(chance.choice(keys), chance.choice("ab")) for _ in range(40)],
            ["key", name],
        )
        for name, keys in (("x", [1, 1, 2, 3, None]), ("y", [1, 1, 2, None]))
    )
    weighted_df = join_weighted(
        collapse_to_weighted(left, "key", "x"),
        collapse_to_weighted(right, "key", "y"),
        "key",
        how,
    )
    assert_same_rows(
        collect_rows(expand_weighted(weighted_df, chunk=7)),
        collect_rows(left.join(right, "key", how)),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_filter_by_keys_keeps_each_matching_row_once(spark, broadcast_rows):
    history_df = spark.createDataFrame(
        [(key,) for key in (1, 2, 2, 3, 4, 5, None)], "key bigint"
    )
    keys_df = spark.createDataFrame([(key,) for key in (2, 4, 4, None)], "key bigint")
    assert_same_rows(
        collect_rows(filter_by_keys(history_df, keys_df, "key", broadcast_rows)),
        [(2,), (2,), (4,)],
    )
    assert filter_by_keys(history_df, keys_df.limit(0), "key", broadcast_rows).isEmpty()


def test_fill_series_gaps_zero_fills_leading_interior_and_trailing_gaps(spark):
    df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 6), (None, 1, 7)], "key string, step int, amount int"
    )
    expected = [("a", n + 1, v) for n, v in enumerate([0, 5, 0, 6, 0])] + [
        (None, n, 7 * (n == 1)) for n in range(1, 6)
    ]
    assert_same_rows(
        collect_rows(fill_series_gaps(df, ["key"], "step", lit(1), lit(5), ["amount"])),
        expected,
    )


def test_running_totals_accumulate_across_slices(spark, chance):
    events = [
        (
            chance.choice(["a", "a", None]),
            chance.randint(-40, 40),
            chance.randint(-3, 9),
        )
        for _ in range(150)
    ]
    df = spark.createDataFrame(
        [*events, ("a", None, 99)], "key string, time int, amount int"
    )
    totals_df = running_totals(df, ["key"], "time", expr("time div 6"), ["amount"])
    expected = {
        (key, time, sum(a for k, t, a in events if k == key and t <= time))
        for key, time, _ in events
    }
    assert_same_rows(collect_rows(totals_df, "key", "time", "running_amount"), expected)


def test_exact_quantiles_match_nearest_rank_method(spark, chance):
    groups = {
        key: [chance.randint(-20, 60) for _ in range(size)]
        for key, size in {"a": 1, "b": 10, None: 301}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram_df = collapse_to_weighted(
        spark.createDataFrame(rows, "key string, value bigint"), "key", "value"
    )
    quantiles = {"median": Fraction(1, 2), "tail": Fraction(9, 10)}
    expected = [
        (k, *(sorted(v)[math.ceil(q * len(v)) - 1] for q in quantiles.values()))
        for k, v in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            exact_quantiles(
                histogram_df, ["key"], "value", quantiles, values_per_slice=8
            )
        ),
        expected,
    )


@pytest.mark.parametrize("block", [None, 1, 9])
def test_state_runs_and_next_values_are_independent_of_block_size(spark, chance, block):
    versions, expected_runs = [], []
    for pk, count in {1: 150, 2: 1, 3: 6}.items():
        history = [
            (
                pk,
                version_no,
                at(f"2024-03-{chance.randint(10, 28)}"),
                chance.choice([*"aaab", None]),
                -version_no,
            )
            for version_no in sorted(chance.sample(range(-20, 250), count))
        ]
        groups = [list(group) for _, group in groupby(history, key=lambda row: row[3])]
        for group, next_row in zip(
            groups, [*(group[0] for group in groups[1:]), (None,) * 5]
        ):
            expected_runs.append((*group[0], next_row[2], len(group), next_row[4]))
        versions += history + history[::3]
    df = spark.createDataFrame(
        versions,
        "pk int, version_no int, modifiedts timestamp_ntz, state string, tag int",
    )
    result_df = with_next_value(
        compute_state_runs(df, "pk", ["state"], ["tag"], block), "pk", "tag", block
    )
    assert_same_rows(collect_rows(result_df), expected_runs)


def test_block_size_is_set_only_for_potentially_long_histories(spark):
    assert choose_block_size(spark.range(1, 50).toDF("version_no")) is None
    assert choose_block_size(spark.range(0).toDF("version_no")) is None
    assert choose_block_size(spark.range(1, 10**6, 10**5).toDF("version_no"))


def test_trace_roots_handles_long_chains_cycles_and_missing_parents(spark, chance):
    parents = {0: None, **{n: n - 1 for n in range(1, 70)}}
    parents |= {
        100: 100,
        101: 100,
        110: 111,
        111: 112,
        112: 110,
        113: 112,
        120: 999,
        121: 120,
    }
    parents |= {
        n: chance.choice([5, 5, 113, 121, n - 1, None]) for n in range(200, 260)
    }

    def find_root(node):
        root = node
        for hops in range(len(parents)):
            if parents[root] not in parents:
                return node, -node, root, -root, hops
            root = parents[root]
        return node, -node, None, None, None

    nodes_df = spark.createDataFrame(
        [(n, p, -n) for n, p in parents.items()], "node bigint, parent bigint, tag int"
    )
    assert_same_rows(
        collect_rows(trace_roots(nodes_df, "tag")),
        [find_root(n) for n, p in parents.items() if p is not None],
    )


@pytest.mark.parametrize("edges_per_batch", [1, 25, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, chance, edges_per_batch
):
    spark = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    )
    edges = (
        [(n, n + 1) for n in range(80)]
        + [(100, n) for n in range(101, 160)] * 2
        + [(3, 3)]
    )
    edges += [tuple(chance.sample(range(200, 320), 2)) for _ in range(70)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
    actual = defaultdict(list)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in members for component, members in actual.items())


@pytest.mark.parametrize("top", [3, 40, 10_000])
def test_top_split_pairs_match_brute_force(spark, chance, top):
    orders = [
        chance.choices(
            range(60), [1 / (n + 1) for n in range(60)], k=chance.randint(1, 5)
        )
        for _ in range(300)
    ]
    orders.append(range(70))
    baskets = [
        {product: chance.sample(range(3), chance.randint(1, 2)) for product in items}
        for items in orders
    ]
    pair_counts, split_counts = Counter(), Counter()
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            pair_counts[a, b] += 1
            split_counts[a, b] += not set(basket[a]) & set(basket[b])
    top_pairs = sorted(
        +split_counts, key=lambda pair: (-split_counts[pair], -pair_counts[pair], pair)
    )[:top]
    rows = [
        (order_pk, *item)
        for order_pk, basket in enumerate(baskets)
        for item in basket.items()
    ]
    df = spark.createDataFrame(
        rows, "ord_pk bigint, p_product bigint, warehouses array<bigint>"
    )
    result_df = find_top_split_pairs(df, top, first_candidates=4, products_per_task=8)
    assert_same_rows(
        collect_rows(result_df),
        [
            (*p, pair_counts[p], split_counts[p], rank)
            for rank, p in enumerate(top_pairs, 1)
        ],
    )


def test_stratified_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(4003).selectExpr(
        "nullif(id div 10, 0) AS stratum", "id % 10 AS member"
    )
    sample = collect_rows(stratified_sample(df, ["stratum"], "member", 5))
    assert_same_rows(
        collect_rows(
            stratified_sample(df.union(df).repartition(3), ["stratum"], "member", 5)
        ),
        sample,
    )
    assert Counter(Counter(row[0] for row in sample).values()) == {5: 400, 3: 1}
    assert sum(row[3] for row in sample) == 4003
    assert all(
        160 <= count <= 240 for count in Counter(row[1] for row in sample).values()
    )


def test_large_partitioned_sample_is_superset_of_smaller_sample(spark):
    df = spark.range(30_000).selectExpr("0 AS stratum", "id AS member")
    samples = (
        stratified_sample(df, ["stratum"], "member", size) for size in (999, 1001)
    )
    small, large = (set(collect_rows(sample, "member")) for sample in samples)
    assert small < large and len(large) == 1001

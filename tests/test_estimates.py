"""Test approximate and sampled results against exact results, within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from pickpace.audits.coverage import sla_validation_sample
from pickpace.insights.products import approx_frequent_products
from pickpace.insights.reach import approx_distinct_orders
from pickpace.insights.waits import approx_pack_time_quantiles
from tests.compare import run_sql_definition, collect_rows
from tests.extracts import entry, line


@pytest.fixture(params=["sf0.1", "messy"])
def folder(request, data_dir, messy):
    return messy if request.param == "messy" else str(data_dir / request.param)


def test_distinct_orders_and_customers_are_within_five_percent_at_every_level(
    spark, folder
):
    exact = defaultdict(lambda: (set(), set()))
    for week, mode, order_no, _, account in run_sql_definition(folder, "worked_pairs"):
        for level, label in {
            "week": week,
            "period": week and week[:9],
            "year": week and week[:6],
            "all": None,
        }.items():
            exact[level, label, mode][0].add(order_no)
            exact[level, label, mode][1].add(account)
    estimates = collect_rows(approx_distinct_orders(spark, folder))
    assert Counter(row[:3] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        for estimate, distinct_values in zip(row[3:], exact[row[:3]]):
            count = len(distinct_values - {None})
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_pack_time_quantiles_are_within_rank_error(spark, folder):
    delivery_types = dict(
        run_sql_definition(folder, "latest_codes", "SELECT pk, code FROM {}")
    )
    pack_time_query = """SELECT p_warehouse, p_ofcorderdeliverytype, date_diff('minute', sent_ts, packed_ts) AS minutes
        FROM {} WHERE cancel_ts IS NULL AND packed_ts >= sent_ts ORDER BY minutes"""
    exact = defaultdict(list)
    for warehouse, delivery_type, minutes in run_sql_definition(
        folder, "latest_consignments", pack_time_query
    ):
        exact[warehouse, delivery_types.get(delivery_type)].append(minutes)
    estimates = collect_rows(approx_pack_time_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in exact.items()
    }
    for warehouse, delivery_type, count, *quantiles in estimates:
        values = exact[warehouse, delivery_type]
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(values, value) <= (q + 0.005) * count + 1
            assert bisect_right(values, value) >= (q - 0.005) * count - 1


def assert_frequent_products_within_bounds(spark, folder):
    exact = Counter(
        run_sql_definition(
            folder, "product_picks", "SELECT p_warehouse, p_product FROM {}"
        )
    )
    totals = Counter(warehouse for warehouse, _ in exact.elements())
    estimates = collect_rows(approx_frequent_products(spark, folder))
    assert {row[:2] for row in estimates} >= {
        key for key, count in exact.items() if count * 50 >= totals[key[0]]
    }
    for warehouse, product, estimate, total in estimates:
        assert total == totals[warehouse]
        assert (
            exact[warehouse, product] >= 0.015 * total
            and abs(estimate - exact[warehouse, product]) <= 0.005 * total
        )


def test_frequent_products_are_within_error_bounds(spark, folder):
    assert_frequent_products_within_bounds(spark, folder)


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, extract
):
    products = [1] * 400 + [2] * 299 + [3] * 2000 + list(range(10, 17_311))
    folder = extract(
        orderentries=[
            line(pk, p_product=product) for pk, product in enumerate(products)
        ],
        consignmententries=[
            entry(pk, con_pk=1, oren_pk=pk) for pk in range(len(products))
        ],
    )
    assert_frequent_products_within_bounds(spark, folder)


def test_validation_sample_draws_up_to_five_rows_per_stratum(spark, messy):
    population_query = (
        "SELECT DISTINCT store_no, c_failed_fulfilment_sla, con_no FROM {}"
    )
    population = run_sql_definition(messy, "faster_delivery", population_query)
    sizes = Counter(row[:2] for row in population)
    sampled_rows = collect_rows(sla_validation_sample(spark, messy))
    assert Counter(row[:3] for row in sampled_rows) <= Counter(population)
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: min(size, 5) for stratum, size in sizes.items()
    }
    assert all(
        row[3:] == (sizes[row[:2]], sizes[row[:2]] / min(sizes[row[:2]], 5))
        for row in sampled_rows
    )

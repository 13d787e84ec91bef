"""Tests for reports that share a single join of consignments and orders. All test data is synthetic."""

import pytest

from pickpace import Extract, StoredTable
from pickpace.functions.fulfilment import is_fraud_cleared
from pickpace.insights.stores import store_week_scorecard
from pickpace.operators.joins import collapse_to_weighted
from pickpace.operators.orders import consignments_with_orders, with_orders
from pickpace.operators.versions import filter_live
from pickpace.plans.publish import store_reports
from pickpace.plans.restatements import REPORT_KEYS
from pickpace.rules import AS_OF
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.extracts import consignment, entry, line, order, pickup


@pytest.fixture
def odd_orders(extract):
    """Build an extract of edge-case orders.

    Order 1 has duplicates and conflicting live rows, 2 has no fraud check result, 3 is deleted and 4 is missing.
    """
    conflicting_orders = [
        order(version_no=2, p_subtotal="55"),
        order(version_no=3, p_fraudulent=1, p_originalversion=9),
    ]
    edge_case_consignments = [consignment(pk, ord_pk=pk) for pk in (2, 3, 4)]
    return extract(
        orders_all=[
            order(),
            order(),
            *conflicting_orders,
            order(2, p_fraudulent=None),
            order(3, cir_isdeleted=True),
        ],
        orderentries=[line(), line(2, ord_pk=2)],
        consignments=[
            consignment(),
            consignment(),
            *edge_case_consignments,
            consignment(5, ord_pk=None),
            pickup(6),
        ],
        consignmententries=[
            entry(pk, oren_pk=2 if pk == 2 else 1) for pk in range(1, 7)
        ],
    )


def test_order_weights_match_with_and_without_prejoined_orders(spark, odd_orders):
    extract = Extract.open(spark, odd_orders)
    for df in (filter_live(extract.consignments), consignments_with_orders(extract)):
        for order_filter, expected in (
            (True, [(1, 8), (2, 1), (6, 4)]),
            (is_fraud_cleared(), [(1, 6), (6, 3)]),
        ):
            assert_same_rows(
                collect_rows(
                    collapse_to_weighted(
                        with_orders(df, extract, only=order_filter), "con_pk"
                    )
                ),
                expected,
            )


def test_scorecard_reports_do_not_rescan_consignments_or_orders(spark, odd_orders):
    scorecard_df = store_week_scorecard(spark, odd_orders)
    assert not [
        file
        for file in scorecard_df.inputFiles()
        if "/consignments." in file or "/orders_all." in file
    ]
    assert (
        assert_matches_definition(scorecard_df, "store_week_scorecard", odd_orders) == 1
    )


def test_restated_reports_and_feeds_do_not_rescan_consignments_or_orders(
    spark, odd_orders, tmp_path, monkeypatch
):
    input_files = {}
    original_replace = StoredTable.replace

    def spy_replace(table, df, *args):
        input_files[table.path] = {file.rpartition("/")[2] for file in df.inputFiles()}
        original_replace(table, df, *args)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    tables = store_reports(
        spark,
        Extract.open(spark, odd_orders),
        tmp_path,
        {"edition": 1},
        AS_OF,
        reports=REPORT_KEYS,
    )
    for name, table in tables.items():
        assert not input_files[table.path] & {
            "consignments.parquet",
            "orders_all.parquet",
        }
        assert_matches_definition(table.read(), name, odd_orders)
    assert not input_files[tables["psr"].path] & {
        "warehouses.parquet",
        "dim_date.parquet",
    }

    unreadable_extract = Extract(
        lambda table: pytest.fail(f"{table} was opened although every report is stored")
    )
    rerun_tables = store_reports(
        spark, unreadable_extract, tmp_path, {"edition": 1}, AS_OF, reports=REPORT_KEYS
    )
    assert rerun_tables.keys() == tables.keys()

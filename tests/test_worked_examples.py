"""Job tests against hand-calculated results, each covering a null and a boundary case. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from pickpace.catalog import discover_jobs
from pickpace.insights.stores import build_store_sla_ranking
from tests.compare import assert_same_rows, collect_rows
from tests.extracts import (
    CODE_PKS,
    at,
    make_code_rows,
    consignment,
    entry,
    line,
    order,
    pickup,
    write_extract,
)

JOBS = discover_jobs()
WEEK = "FY2024P09W3"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
HOME = "HOME_DELIVERY"
PICKUP = "INSTORE_PICKUP"
STANDARD = "home-standard"
VICTORIA = ("Victoria", "VIC", "0001")
PICKED = {"picked_ts": "2024-03-04 10:00"}
UNPACKED = {"p_status": "WAVED", "packed_ts": None}

# The second store has no location, and its address has no state.
STORES = [
    {"pk": 1, "p_storenumber": "0001", "p_name": "First", "p_address": 1},
    {"pk": 2, "p_storenumber": "0002", "p_name": "Second", "p_address": 3},
]


def links(*pairs):
    """Return store, warehouse and bridge tables that link each (store, warehouse) pair."""
    rows = [
        {"pk": pk, "sourcepk": store, "targetpk": warehouse}
        for pk, (store, warehouse) in enumerate(pairs)
    ]
    return {
        "pointofservice": STORES,
        "warehouses": [{"pk": 1}, {"pk": 2}],
        "pos2warehouserel": rows,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a shared extract with three orders and five consignments.

    The net unit price is 8 on the first order, which is discounted, and 10 on the second. C1 is packed exactly at its
    due time, and C2 is packed late but in exactly one day. C3 is picked and replaces C4, which the customer cancelled.
    C5 is still open and has no warehouse or delivery type.
    """
    on_time = {"packed_ts": "2024-03-04 15:00", "promise_ts": "2024-03-04 15:00"}
    late = {"sent_ts": "2024-03-04 11:59:30", "packed_ts": "2024-03-05 11:59:59"}
    cancelled = {
        "p_status": "CANCELLED",
        "p_rejectreason": "CANCELLED_BY_CUSTOMER",
        "cancel_ts": "2024-03-04 12:00",
    }
    return write_extract(
        tmp_path_factory.mktemp("shop"),
        orders_all=[
            order(1, p_totaldiscounts="22"),
            order(2, p_deliverymode=None, p_subtotal="0", p_totaldiscounts="5"),
            order(3, createdts="2024-05-12 23:59", p_subtotal=None),
        ],
        orderentries=[
            line(1),
            line(2, ord_pk=2, p_product=None, units_ordered=5, p_totalprice="55"),
            line(3, ord_pk=3, units_ordered=0, p_totalprice="10"),
        ],
        consignments=[
            consignment(1, p_shippitprice="5", **on_time, **PICKED),
            consignment(2, p_shippitprice="5", p_shippingaddress=4, **late, **PICKED),
            consignment(
                3,
                ord_pk=2,
                p_warehouse=2,
                p_status="PICKED",
                packed_ts=None,
                p_replaces=4,
                **PICKED,
            ),
            pickup(4, ord_pk=2, packed_ts=None, **cancelled),
            consignment(
                5, ord_pk=3, p_warehouse=None, p_ofcorderdeliverytype=None, **UNPACKED
            ),
        ],
        consignmententries=[
            entry(1, units_assigned=6, units_completed=6),
            entry(2, units_assigned=4, units_completed=3),
            entry(3, oren_pk=2, units_assigned=5, units_completed=None),
            entry(4, oren_pk=2, units_assigned=2, units_completed=1),
        ],
        addresses=[
            {"pk": pk, "p_district": state}
            for pk, state in enumerate(["VIC", "NSW", None, " victoria "], 1)
        ],
        **links((1, 1), (2, 2)),
    )


@pytest.fixture
def check(spark):
    def assert_job_output(job, extract_dir, expected, *columns, where="true"):
        assert_same_rows(
            collect_rows(JOBS[job](spark, extract_dir).filter(where), *columns),
            expected,
        )

    return assert_job_output


EXPECTED_SHOP_RESULTS = {
    "psr_by_delivery_mode": [
        (WEEK, MONDAY, *VICTORIA, HOME, STANDARD, 1, 6, 6, 48.0),
        (WEEK, TUESDAY, *VICTORIA, HOME, STANDARD, 1, 4, 3, 24.0),
        (None, MONDAY, None, None, "0002", HOME, None, 0, 0, 0, 0.0),
        (None, MONDAY, *VICTORIA, PICKUP, None, 0, 0, 0, 10.0),
    ],
    "psr_status_detail": [
        (WEEK, 2, at("2024-03-04 15:00"), "0001", HOME, "SHIPPED", None, 1, 6, 6, 48.0),
        (
            WEEK,
            2,
            at("2024-03-05 11:59:59"),
            "0001",
            HOME,
            "SHIPPED",
            None,
            1,
            4,
            3,
            24.0,
        ),
        (None, 1, at("2024-03-04 10:00"), "0002", HOME, "PICKED", None, 0, 0, 0, 0.0),
        (
            None,
            1,
            at("2024-03-04 12:00"),
            "0001",
            PICKUP,
            "CANCELLED",
            "CANCELLED_BY_CUSTOMER",
            0,
            0,
            0,
            10.0,
        ),
    ],
    "open_order_attributes": [(None, MONDAY, None, None, "0002", HOME, 1, 5, None)],
    "store_week_scorecard": [(WEEK, "0001", 0.9, 72.0, None, 1.0, 2 / 3)],
    "week_attribution_shift": [
        (WEEK, WEEK, WEEK, 2, 1, True),
        (WEEK, None, WEEK, 2, 1, False),
        ("FY2024P11W3", None, None, 1, 1, False),
    ],
    "delivery_lane_matrix": [
        ("VIC", "NSW", 1, 1, 1, 0.5, True),
        ("VIC", "VIC", 1, 1, 1, 0.5, False),
        (None, "NSW", 1, 0, 0, 1.0, None),
    ],
    "store_hourly_workload": [
        ("0001", 1, 9, 2, 0, 2 / 3),
        ("0001", 1, 11, 1, 1, 1 / 3),
    ],
    "split_shipment_cost": [
        (STANDARD, 2, 1, 0, Decimal("10.00"), Decimal("5.00")),
        (STANDARD, 1, 1, 0, Decimal("0.00"), Decimal("0.00")),
        (None, 1, 1, 0, Decimal("0.00"), Decimal("0.00")),
    ],
    "stream_hourly_throughput": [
        (1, at("2024-03-04 09:00"), 2, 0, 0),
        (1, at("2024-03-04 11:00"), 1, 0, 0),
        (1, at("2024-03-04 12:00"), 0, 0, 1),
        (1, at("2024-03-04 15:00"), 0, 1, 0),
        (1, at("2024-03-05 11:00"), 0, 1, 0),
        (2, at("2024-03-04 09:00"), 1, 0, 0),
        (None, at("2024-03-04 09:00"), 1, 0, 0),
    ],
    # C1 is on time in every scenario. C2 is late unless it arrived after the cut-off; C3 was not packed.
    "cutoff_sensitivity": [
        ("VIC", cutoff, due, 2, int(cutoff > 11), (cutoff > 11) / 2)
        for cutoff in range(10, 15)
        for due in (15, 17, 19)
    ],
}


@pytest.mark.parametrize("job", EXPECTED_SHOP_RESULTS)
def test_job_output_matches_expected_shop_results(check, shop, job):
    check(job, shop, EXPECTED_SHOP_RESULTS[job])


def test_fulfilment_sla_detail_reports_durations_and_pass_flags(check, shop):
    expected = [
        ("C1", "VIC", "NSW", 0.25, 69.625, 1, 1),
        ("C2", "VIC", " victoria ", 1.0, 70 - 719 / 1440, 1, 1),
        ("C3", None, "NSW", None, 69.625, 0, 0),
    ]
    columns = "con_no from_state dest_state fulfil_duration_elapsed current_age_days pass_1day pass_2day"
    check("fulfilment_sla_detail", shop, expected, *columns.split())


def test_rollup_distinguishes_null_groups_from_totals(check, shop):
    expected = [
        ("period", "FY2024P09", "state", "VIC", 2, 10, 9, 72.0, 0.9),
        ("period", None, "state", "VIC", 0, 0, 0, 10.0, None),
        ("period", None, "state", None, 0, 0, 0, 0.0, None),
        ("all", None, "all", None, 2, 10, 9, 82.0, 0.9),
    ]
    check(
        "net_sales_fiscal_rollup",
        shop,
        expected,
        where="time_level || place_level IN ('periodstate', 'allall')",
    )


def test_order_lines_are_priced_from_report_start_inclusive(check, extract):
    extract_dir = extract(
        orders_all=[
            order(1, p_totaldiscounts="22", p_fraudulent=1),
            order(2),
            order(3, p_subtotal="0"),
        ],
        consignments=[
            consignment(1, packed_ts="2023-01-01 00:00"),
            consignment(2, ord_pk=2, packed_ts="2022-12-31 23:59:59"),
            consignment(3, ord_pk=3),
        ],
        orderentries=[
            *[
                line(1),
                line(1),
                line(2, units_ordered=0),
                line(3, p_totalprice=None, p_product=None),
            ],
            *[line(4, ord_pk=2), line(5, ord_pk=3)],
        ],
        products=[{"pk": 1, "p_code": " a\t "}],
    )
    expected = [
        (1, "a\t", 11.0, 2.2),
        (2, "a\t", 0.0, 0.0),
        (3, None, None, None),
        (5, "a\t", 11.0, 0.0),
    ]
    check(
        "order_line_results",
        extract_dir,
        expected,
        "oren_pk",
        "sku_no",
        "adj_item_base_price",
        "discount_per_item",
    )


def test_carriers_are_grouped_by_trimmed_lowercase_name(check, extract):
    rows = [
        consignment(
            1, p_carrier=" Post ", p_shippitprice="5", packed_ts="2024-03-04 15:00"
        ),
        consignment(2, p_carrier="POST", packed_ts="2024-03-04 15:00:01"),
        consignment(3, p_carrier=" "),
    ]
    expected = [
        (WEEK, "post", 2, 1, Decimal("5.00"), 5.0, 2 / 3),
        (WEEK, None, 1, 0, None, None, 1 / 3),
    ]
    extract_dir = extract(
        consignments=rows, consignmententries=[entry(1), entry(2), entry(3)]
    )
    check("carrier_performance", extract_dir, expected)


def test_reports_join_fanout_from_store_paths_and_lookups(check, extract):
    extract_dir = extract(
        consignments=[consignment(1), consignment(2, p_warehouse=None, p_status=None)],
        consignmententries=[entry(1), entry(1)],
        enumerationvalues=[
            *make_code_rows(),
            {
                "pk": CODE_PKS["SHIPPED"],
                "code": "SENT",
                "version_no": 0,
                "cir_iscurrent": False,
            },
        ],
        **links((1, 1), (1, 1), (2, 1)),
    )
    bridge = [
        (1, "0001", 2, 2, "VIC", "Australia/Melbourne", 1),
        (1, "0002", 1, 2, None, None, 1),
    ]
    check("store_bridge", extract_dir, [*bridge, (None, None, 0, 0, None, None, 1)])
    fanout = [
        ("status", 2, 1, 1, 3, 2),
        ("type", 2, 0, 0, 2, 2),
        ("reason", 2, 2, 0, 2, 2),
    ]
    fanout.append(("store_path", 2, 1, 1, 4, 4))
    check(
        "lookup_fanout_audit",
        extract_dir,
        [*fanout, ("mode", 1, 0, 0, 1, 1), ("product", 1, 0, 0, 1, 1)],
    )
    # One entry (8 units at 10) appears twice and fans out over three join paths: a duplicated link and a second store.
    check(
        "psr_inflation",
        extract_dir,
        [(WEEK, HOME, 60, 10, 48, 8, 480.0, 80.0, 160.0, 400.0)],
    )


def test_exclusion_funnel_reports_first_matching_reason(check, extract):
    cases = {
        "no_activity": {"packed_ts": None, "ord_pk": None},
        "kept": {"packed_ts": "2023-06-01 00:00"},
        "too_early": {"packed_ts": "2023-05-31 23:59:59"},
        "no_order": {"ord_pk": None, "p_status": None},
        "unscreened": {"ord_pk": 2},
        "fraud": {"ord_pk": 3},
        "no_status": {"p_status": None},
        "not_started": {"p_status": "WAVED"},
        "no_entries": {},
    }
    rows = [
        consignment(pk, **overrides)
        for pk, overrides in enumerate([*cases.values(), {"p_warehouse": None}])
    ]
    extract_dir = extract(
        consignments=rows,
        orders_all=[order(1), order(2, p_fraudulent=None), order(3, p_fraudulent=1)],
    )
    expected = [
        *((1, outcome, 1, 1 / 9) for outcome in cases),
        (None, "no_store", 1, 1.0),
    ]
    check("report_exclusion_funnel", extract_dir, expected)


def test_foreign_keys_are_classified_as_null_missing_not_live_or_resolved(
    check, extract
):
    extract_dir = extract(
        orders_all=[
            order(1),
            order(1, version_no=0, cir_iscurrent=False),
            order(2, cir_isdeleted=True),
        ],
        consignments=[
            consignment(pk, ord_pk=order_pk)
            for pk, order_pk in enumerate([1, 2, 9, 9, None])
        ]
        * 2,
        orderentries=[],
    )
    expected = [
        ("consignments.p_order", 5, 1, 2, 1, 1, 1),
        ("orderentries.p_order", 0, 0, 0, 0, 0, 0),
    ]
    check(
        "orphan_reference_audit", extract_dir, expected, where="link LIKE '%.p_order'"
    )


def test_version_flag_audit_detects_invalid_current_flags(check, extract):
    flags = [
        (1, 1, None),
        (2, 1, True),
        (2, 5, True),
        (3, 1, True),
        (3, 2, False),
        *[(4, 2, True)] * 2,
        (5, 9, True),
    ]
    extract_dir = extract(
        warehouses=[
            dict(zip(("pk", "version_no", "cir_iscurrent"), row)) for row in flags
        ]
    )
    problems = [
        ("no_current", 0, 0, 1),
        ("several_current", 2, 2, 5),
        ("stale_current", 1, 1, 2),
        ("repeated_current", 2, 1, 2),
    ]
    check(
        "version_flag_audit",
        extract_dir,
        [("warehouses", pk, *problem) for pk, problem in enumerate(problems, 1)],
    )


def test_order_total_reconciliation_flags_one_cent_difference(check, extract):
    extract_dir = extract(
        orders_all=[
            order(1),
            order(2, p_subtotal="110.01"),
            order(3, p_subtotal=None),
            order(4),
        ],
        orderentries=[
            line(pk, ord_pk=order_pk) for pk, order_pk in enumerate([1, 2, 3, 5, None])
        ]
        * 2,
    )
    expected = [
        *[(2, "mismatch", Decimal("0.01"), 1), (3, "null_amount", None, 1)],
        *[(4, "no_lines", Decimal("110.00"), 0), (5, "no_order", None, 1)],
    ]
    check(
        "order_total_reconciliation",
        extract_dir,
        expected,
        "ord_pk",
        "problem",
        "difference",
        "line_count",
    )


def test_line_allocation_reconciliation_flags_one_unit_difference(check, extract):
    units = [(10, 10), (9, None), (11, 0), (10, 11), (10, 10)]
    extract_dir = extract(
        orderentries=[*map(line, range(4)), line(4, ord_pk=None)],
        consignmententries=[
            entry(
                pk,
                con_pk=1,
                oren_pk=pk,
                units_assigned=assigned,
                units_completed=completed,
            )
            for pk, (assigned, completed) in enumerate(units)
        ],
    )
    expected = [
        *[(1, 1, "under_assigned", 10, 9, 0, 1), (2, 1, "over_assigned", 10, 11, 0, 1)],
        *[
            (3, 1, "over_picked", 10, 10, 11, 1),
            (4, None, "under_assigned", 10, 0, 0, 0),
        ],
    ]
    check("line_allocation_reconciliation", extract_dir, expected)


def test_open_reports_gap_lists_consignments_in_only_one_report(check, extract):
    picked = {"p_status": "PICKED", "packed_ts": None, **PICKED}
    extract_dir = extract(
        # Fiscal year 2023 begins on 27 June 2022.
        orders_all=[
            order(1),
            order(2, createdts="2022-06-26 23:59"),
            order(3, createdts="2022-06-27"),
        ],
        consignments=[
            consignment(1, **UNPACKED),
            *(consignment(pk, ord_pk=pk, **picked) for pk in (2, 3)),
        ],
        orderentries=[line(pk, ord_pk=pk) for pk in (1, 2, 3)],
        consignmententries=[entry(pk, oren_pk=pk) for pk in (1, 2, 3)],
    )
    check(
        "open_reports_gap",
        extract_dir,
        [("C1", "open_orders", 70, False), ("C2", "open_order_attributes", None, True)],
    )


def test_open_order_ageing_bucket_boundaries(check, extract):
    days = [
        "05-14",
        "05-12",
        "05-11",
        "05-10",
        "05-09",
        "05-06",
        "05-05",
        "04-13",
        "04-12",
    ]
    extract_dir = extract(
        orders_all=[
            order(pk, createdts=f"2024-{day} 23:59") for pk, day in enumerate(days)
        ],
        consignments=[
            consignment(pk, ord_pk=pk, p_warehouse=None, **UNPACKED)
            for pk in range(len(days))
        ],
    )
    check("open_order_ageing", extract_dir, [(None, HOME, 9, 2, 2, 2, 2, 1, 31)])


def test_year_over_year_comparisons_use_same_fiscal_week(check, extract):
    extract_dir = extract(
        orders_all=[order(1), order(2, p_deliverymode=None)],
        consignments=[
            consignment(1, packed_ts="2023-03-12 23:59"),
            consignment(2),
            consignment(3),
            consignment(4, ord_pk=2),
        ],
        consignmententries=[entry(1), entry(2), entry(3)],
    )
    trend = [
        ("0001", "FY2023P09W3", 80.0, None, 80.0, 80.0, None),
        ("0001", "FY2023P10W1", 0.0, 0.0, 20.0, 80.0, None),
        ("0001", "FY2023P10W2", 0.0, 0.0, 0.0, 80.0, None),
        ("0001", WEEK, 160.0, 0.0, 40.0, 160.0, 80.0),
    ]
    check(
        "weekly_sales_trend",
        extract_dir,
        trend,
        where=f"fy_pw IN {tuple(row[1] for row in trend)}",
    )
    this_year = [
        (WEEK, STANDARD, 0.5, 2 / 3, 2.0, 1.0),
        (WEEK, None, 0.5, 1 / 3, 1.0, None),
    ]
    check(
        "delivery_mode_mix",
        extract_dir,
        [("FY2023P09W3", STANDARD, 1.0, 1.0, 1.0, None), *this_year],
    )


def test_tied_sla_rates_share_a_rank_and_null_states_form_a_partition(spark):
    failures = {
        ("A", "VIC"): [0, 1],
        ("B", None): [0, 0, 1, 1],
        ("C", None): [1],
        (None, None): [0],
    }
    rows = [
        (WEEK, *store, failed)
        for store, outcomes in failures.items()
        for failed in outcomes
    ]
    sla_df = spark.createDataFrame(
        rows, "fy_pw string, store_no string, state string, c_failed_fulfilment_sla int"
    )
    ranked_df = build_store_sla_ranking(
        sla_df.selectExpr("*", "1 AS con_count", "DATE '2024-03-04' AS tz_adj_due_ts")
    )
    assert_same_rows(
        collect_rows(ranked_df, "store_no", "chain_rank", "state_rank"),
        [("A", 1, 1), ("B", 1, 1), ("C", 3, 2)],
    )


def test_top_ten_short_picks_break_ties_by_product_key(check, extract):
    picks = [(product, 9) for product in range(1, 12)] + [(11, 12), (11, 9), (12, None)]
    extract_dir = extract(
        consignments=[consignment(**PICKED)],
        orderentries=[line(pk, p_product=pk) for pk in range(1, 13)],
        consignmententries=[
            entry(pk, con_pk=1, oren_pk=product, units_completed=units)
            for pk, (product, units) in enumerate(picks)
        ],
    )
    tied_rows = [
        (1, product, "SKU1" if product == 1 else None, 1, 1, 10, product + 1)
        for product in range(1, 10)
    ]
    check("product_short_picks", extract_dir, [(1, 11, None, 2, 2, 30, 1), *tied_rows])


def test_cancelled_value_counts_once_as_replaced_or_lost(check, extract):
    sunday_rows = [consignment(pk, cancel_ts="2024-03-10 23:59:59") for pk in (1, 2)]
    monday_row = consignment(3, cancel_ts="2024-03-11", p_rejectreason="NO_STOCK_FOUND")
    extract_dir = extract(
        consignments=[
            *sunday_rows,
            monday_row,
            consignment(4, p_replaces=1),
            consignment(5, p_replaces=1),
        ],
        consignmententries=[
            entry(1),
            entry(2, units_assigned=1),
            entry(3, units_assigned=None),
        ],
    )
    expected = [
        (WEEK, None, 2, 1, 110.0, 11.0),
        ("FY2024P09W4", "NO_STOCK_FOUND", 1, 0, 0.0, 0.0),
    ]
    check("cancelled_value_by_reason", extract_dir, expected)


def test_on_time_in_full_thresholds_are_inclusive(check, extract):
    extract_dir = extract(
        orders_all=[order(1), order(2), order(3, p_deliverymode=None)],
        orderentries=[line(pk, ord_pk=pk) for pk in (1, 2, 3)],
        consignments=[
            consignment(1, packed_ts="2024-03-04 13:00"),
            pickup(2, ord_pk=2),
        ],
        consignmententries=[entry(pk, oren_pk=pk, units_completed=10) for pk in (1, 2)],
    )
    check(
        "order_on_time_in_full",
        extract_dir,
        [(WEEK, STANDARD, 2, 2, 1, 1), (WEEK, None, 1, 0, 0, 0)],
    )


def test_pickup_wait_ends_at_first_terminal_status(check, extract):
    def make_version(pk, version_no, status, hour, **overrides):
        timestamps = {
            "ready_ts": "2024-03-04 12:00",
            "modifiedts": f"2024-03-04 {hour}:00",
        }
        return pickup(
            pk, version_no=version_no, p_status=status, **timestamps, **overrides
        )

    rows = [
        *[
            make_version(1, 1, "PICKUP_COMPLETE", 15, cir_iscurrent=False),
            make_version(1, 2, "RETURNED_TO_FLOOR", 20),
        ],
        *[
            make_version(2, 1, "PARTIALLY_PICKED_UP", 12),
            make_version(3, 1, "PICKUP_COMPLETE", 11),
        ],
        *[
            make_version(4, 1, "RETURNED_TO_FLOOR", 13),
            make_version(5, 1, "READY_FOR_PICKUP", 12, p_warehouse=None),
        ],
    ]
    check(
        "pickup_collection_wait",
        extract(consignments=rows),
        [(1, 4, 3, 1, 0, 1.5), (None, 1, 0, 0, 1, None)],
    )


def test_due_work_and_promise_windows_exclude_cancelled_archived_and_fraudulent_rows(
    check, extract
):
    orders = [
        order(1),
        order(2, p_originalversion=1),
        order(3, p_fraudulent=1),
        order(4, p_fraudulent=None),
    ]
    on_time = {"promise_ts": "2024-03-04 10:40", "ready_ts": "2024-03-04 10:40"}
    rows = [
        *(
            pickup(
                pk, ord_pk=pk, con_no="C1", promise_ts="2024-03-04 10:39", **UNPACKED
            )
            for pk in range(1, 6)
        ),
        consignment(6, p_status="CANCELLED", packed_ts=None),
        pickup(7, p_status="CANCELLED", packed_ts=None),
        *[pickup(8, **on_time), pickup(9, promise_ts=None)],
    ]
    extract_dir = extract(
        orders_all=orders, consignments=rows, **links((1, 1), (1, 1), (2, 1))
    )
    expected_due = [("0001", 1, at("2024-03-04 15:00")), ("0002", 1, None)]
    check("due_work_list", extract_dir, expected_due, "store_no", "con_pk", "due_local")
    check(
        "pickup_promise_windows", extract_dir, [(1, 0, 1, 0, 0.0), (1, 100, 1, 1, 1.0)]
    )


def test_value_waterfall_allocates_each_unit_to_one_component(spark, extract):
    extract_dir = extract(
        orders_all=[
            order(p_subtotal="220", p_totaldiscounts="22"),
            order(2, p_deliverymode=None, p_subtotal=None),
        ],
        orderentries=[
            line(),
            line(2, ord_pk=2),
            line(3, units_ordered=0),
            line(4, p_totalprice=None),
        ],
        consignments=[
            consignment(),
            consignment(2, cancel_ts="2024-03-05"),
            consignment(3, ord_pk=2),
        ],
        consignmententries=[
            entry(1, units_assigned=4, units_completed=3),
            entry(2, units_assigned=3),
            entry(3),
            entry(4, con_pk=1, units_assigned=2, units_completed=None),
            entry(5, con_pk=3, oren_pk=2, units_completed=12),
            entry(6, con_pk=3, oren_pk=2, units_completed=None),
        ],
    )
    split_row = (WEEK, STANDARD, 110.0, 22.0, 11.0, 33.0, 11.0, 3.3, 2.7, 27.0)
    over_picked_row = (WEEK, None, 110.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, 100.0)
    assert_same_rows(
        collect_rows(JOBS["order_value_waterfall"](spark, extract_dir)),
        [split_row, over_picked_row],
    )


def test_relinking_warehouse_reattributes_earlier_consignments_to_new_store(
    spark, extract
):
    link = {"pk": 1, "targetpk": 1, "sourcepk": 1, "cir_iscurrent": False}
    superseded_link = {**link, "version_no": 2, "modifiedts": "2024-03-06"}
    current_link = {
        **link,
        "sourcepk": 2,
        "version_no": 3,
        "modifiedts": "2024-03-05",
        "cir_iscurrent": True,
    }
    sent_times = (
        "2024-03-04 08:59",
        "2024-03-04 09:00",
        "2024-03-05",
        "2024-03-07",
        None,
    )
    extract_dir = extract(
        pointofservice=STORES,
        pos2warehouserel=[link, link, superseded_link, current_link],
        consignments=[
            consignment(pk, sent_ts=sent_ts) for pk, sent_ts in enumerate(sent_times)
        ],
    )
    drift_rows = collect_rows(JOBS["store_attribution_drift"](spark, extract_dir))
    assert_same_rows(
        drift_rows, [(WEEK, "0001", 1, 0, 0, 1), (WEEK, "0002", 2, 4, 2, 0)]
    )

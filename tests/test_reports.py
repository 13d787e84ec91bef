"""Tests for report business rules, using extracts small enough to verify by hand."""

from datetime import date

from pickpace.reports.due_times import faster_delivery, faster_delivery_last_10_days
from pickpace.reports.holidays import consignment_holiday_counts
from pickpace.reports.mode_share import delivery_mode_share
from pickpace.reports.open_work import open_orders
from pickpace.reports.packing_sla import fulfilment_sla
from pickpace.reports.pick_success import psr
from pickpace.reports.picking import picking_onepass
from pickpace.reports.pickup_sla import cc_sla
from pickpace.reports.splits import splits
from tests.compare import assert_same_rows, collect_rows
from tests.extracts import (
    CODE_PKS,
    at,
    make_calendar_rows,
    make_code_rows,
    consignment,
    entry,
    make_location_row,
    order,
    pickup,
)

WEEK = "FY2024P09W3"
OLD_EXPRESS = {
    "pk": CODE_PKS["EXPRESS"],
    "code": "EXPRESS",
    "version_no": 0,
    "cir_iscurrent": False,
}


def test_splits_ranks_null_week_first_and_replaces_view(spark, extract):
    folder = extract(
        orders_all=[
            order(1),
            order(2, createdts="2024-03-11"),
            order(3, createdts="2023-05-05"),
            order(4, p_fraudulent=None),
        ],
        consignments=[
            consignment(pk, ord_pk=ord_pk) for pk, ord_pk in enumerate([1, 1, 2, 3, 4])
        ]
        * 2,
        dim_date=make_calendar_rows(without=["2023-05-05"]),
    )
    expected = [(None, 1, 1.0), ("FY2024P09W4", 2, 1.0), (WEEK, 3, 2.0)]
    assert_same_rows(
        collect_rows(splits(spark, folder), "fy_pw", "fyp_rank", "splits"), expected
    )

    splits(spark, folder, since=date(2024, 3, 1), until=date(2024, 3, 10))
    assert collect_rows(spark.sql("SELECT fy_pw, fyp_rank FROM splits")) == [(WEEK, 1)]


def test_order_packed_across_two_weeks_counts_in_both(spark, extract):
    next_week_consignment = consignment(2, packed_ts=None, picked_ts="2024-03-11")
    report_df = delivery_mode_share(
        spark,
        extract(consignments=[consignment(1), next_week_consignment, consignment(3)]),
    )
    assert_same_rows(
        collect_rows(report_df),
        [(WEEK, 1, 2, "home-standard"), ("FY2024P09W4", 1, 1, "home-standard")],
    )


def test_cc_sla_counts_ready_or_overdue_pickups_with_sufficient_lead_time(
    spark, extract
):
    folder = extract(
        consignments=[
            *[pickup(1, ready_ts="2024-03-04 13:00")] * 2,
            pickup(2, ready_ts="2024-03-04 13:00:01"),
            pickup(3),
            pickup(4, sent_ts="2024-03-03 09:00:59", promise_ts="2024-03-03 10:40"),
            pickup(5, promise_ts="2024-03-04 10:39:59"),
        ]
    )
    columns = ("stw_date", "total_con_count", "sla_achieved_count")
    sunday_row = (date(2024, 3, 3), 1, 0)
    assert collect_rows(
        cc_sla(spark, folder, as_of=at("2024-03-04 13:00")), *columns
    ) == [sunday_row, (date(2024, 3, 4), 2, 1)]
    assert collect_rows(
        cc_sla(spark, folder, as_of=at("2024-03-04 13:01")), *columns
    ) == [sunday_row, (date(2024, 3, 4), 3, 1)]


def test_psr_duplicates_inflate_units_and_sales_but_not_consignment_count(
    spark, extract
):
    folder = extract(
        orders_all=[order(p_totaldiscounts="11")] * 3,
        consignments=[consignment(p_ofcorderdeliverytype="EXPRESS")] * 5,
        consignmententries=[entry()] * 7,
        enumerationvalues=[*make_code_rows(), OLD_EXPRESS],
    )
    fanout = 3 * 5 * 7 * 2
    expected = (
        WEEK,
        date(2024, 3, 4),
        "Victoria",
        "VIC",
        "0001",
        "EXPRESS",
        1,
        10 * fanout,
        8 * fanout,
        72.0 * fanout,
    )
    assert_same_rows(collect_rows(psr(spark, folder)), [expected])


def test_customer_cancellation_zeroes_counts_but_keeps_sales(spark, extract):
    cancelled = consignment(
        p_status="CANCELLED",
        p_rejectreason="CANCELLED_BY_CUSTOMER",
        packed_ts=None,
        cancel_ts="2024-03-05",
    )
    expected = (
        None,
        date(2024, 3, 5),
        "Victoria",
        "VIC",
        "0001",
        "HOME_DELIVERY",
        0,
        0,
        0,
        80.0,
    )
    assert_same_rows(
        collect_rows(psr(spark, extract(consignments=[cancelled]))), [expected]
    )


def test_due_times_use_store_time_zone(spark, extract):
    # 14:30 in Melbourne is before noon in Perth, so the consignment is due the same day: 18:00 in Melbourne.
    sent = {"sent_ts": "2024-03-04 14:30"}
    folder = extract(
        consignments=[
            consignment(1, **sent, packed_ts="2024-03-04 18:00"),
            consignment(2, **sent, packed_ts="2024-03-04 18:00:01"),
            consignment(
                3, **sent, packed_ts="2024-03-04 15:00", cancel_ts="2024-03-11 09:00"
            ),
        ],
        consignmententries=[entry(1), entry(2), entry(3)],
        dim_location=[make_location_row(zone="Australia/Perth")],
    )
    columns = ("con_no", "fyp_rank", "tz_adj_due_ts", "c_failed_fulfilment_sla")
    due_ts = at("2024-03-04 15:00")
    expected = [("C1", 2, due_ts, 0), ("C2", 2, due_ts, 1), ("C3", 1, due_ts, 1)]
    assert_same_rows(collect_rows(faster_delivery(spark, folder), *columns), expected)
    assert (
        collect_rows(
            faster_delivery_last_10_days(spark, folder, as_of=at("2024-03-21 23:00")),
            *columns
        )
        == expected[2:]
    )


def test_holidays_extend_packing_sla_and_old_code_versions_inflate_only_pass_counts(
    spark, extract
):
    folder = extract(
        consignments=[
            consignment(
                1, packed_ts="2024-03-06 09:00:59", p_ofcorderdeliverytype="EXPRESS"
            ),
            consignment(2, packed_ts="2024-03-06 09:01"),
            consignment(3, packed_ts=None),
        ],
        dim_date=make_calendar_rows(
            {"2024-03-05": ["VIC", "VIC"], "2024-03-06": ["WA"], "2024-03-11": ["VIC"]}
        ),
        enumerationvalues=[*make_code_rows(), OLD_EXPRESS],
    )
    assert_same_rows(
        collect_rows(consignment_holiday_counts(spark, folder)),
        [("C1", 1), ("C2", 1), ("C3", 2)],
    )
    weekly_rows = collect_rows(
        fulfilment_sla(spark, folder),
        "fy_pw",
        "con_total_1day",
        "con_pass_1day",
        "con_pass_2day",
    )
    assert_same_rows(weekly_rows, [(WEEK, 2, 2, 3), (None, 1, 0, 0)])


def test_open_orders_keeps_duplicates_and_consignments_without_store(spark, extract):
    folder = extract(
        consignments=[
            consignment(1, p_status="WAVED", p_ofcorderdeliverytype="EXPRESS"),
            consignment(
                2, p_status="PICKED", p_warehouse=None, p_ofcorderdeliverytype=None
            ),
            consignment(3, p_status="WAVED", cancel_ts="2024-03-05"),
            consignment(4),
        ],
        enumerationvalues=[*make_code_rows(), OLD_EXPRESS],
    )
    expected = [(WEEK, "Victoria", "VIC", "EXPRESS", 1, "C1")] * 2 + [
        (WEEK, None, None, None, 1, "C2")
    ]
    assert_same_rows(
        collect_rows(open_orders(spark, folder, as_of=at("2024-03-05 00:00"))), expected
    )


def test_onepass_requires_every_entry_fully_picked(spark, extract):
    folder = extract(
        consignments=[pickup(1, ready_ts="2024-03-04 12:00"), pickup(2)],
        consignmententries=[
            entry(1, units_completed=10),
            entry(2, units_completed=10),
            entry(3, con_pk=2, units_completed=None),
        ],
    )
    columns = (
        "c_onepass",
        "cnc_sla_achieved_count",
        "sum_unit_p_qty",
        "sum_unit_s_qty",
        "net_sales",
    )
    assert_same_rows(
        collect_rows(picking_onepass(spark, folder), *columns),
        [(1, 1, 10, 10, 100.0), (0, 0, 20, 10, 100.0)],
    )

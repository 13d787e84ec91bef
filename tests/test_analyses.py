"""Test boundary conditions and ties in the audits and analyses, using extracts small enough to verify by hand."""

from datetime import date

from pickpace.audits.inflation import psr_inflation
from pickpace.insights.backlog import (
    daily_backlog,
    open_consignments_point_in_time,
    queue_depth_at_dispatch,
)
from pickpace.insights.deadlines import due_work_list
from pickpace.insights.networks import fraud_linked_accounts
from pickpace.insights.stores import build_sla_breach_streaks
from tests.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.extracts import at, consignment, make_location_row, order, write_extract
from tests.messy import generate_messy_tables


def test_inflation_compares_published_report_with_deduplicated_extract(
    spark, messy, tmp_path
):
    deduplicated_tables = {}
    for table, rows in generate_messy_tables(seed=1).items():
        current_rows = [
            row
            for row in rows
            if row.get("cir_iscurrent", True) and not row.get("cir_isdeleted")
        ]
        latest_by_key = {
            next(iter(row.values())): row
            for row in sorted(current_rows, key=lambda row: row.get("version_no", 1))
        }
        deduplicated_tables[table] = list(latest_by_key.values())
    totals_sql = """SELECT fy_pw, ofc_type, coalesce(sum(COLUMNS('units_.*|wk_net_sales')), 0) FROM {} GROUP BY ALL"""
    numbered_store_pks = {
        store["pk"]
        for store in deduplicated_tables["pointofservice"]
        if store.get("p_storenumber") is not None
    }
    link_by_warehouse = {
        link["targetpk"]: link
        for link in deduplicated_tables["pos2warehouserel"]
        if link["sourcepk"] in numbered_store_pks
    }
    tables_without_fanout = {
        **deduplicated_tables,
        "pos2warehouserel": list(link_by_warehouse.values()),
    }
    published, with_fanout, clean = (
        {row[:2]: row[2:] for row in run_sql_definition(input_dir, "psr", totals_sql)}
        for input_dir in (
            messy,
            write_extract(tmp_path / "a", **deduplicated_tables),
            write_extract(tmp_path / "b", **tables_without_fanout),
        )
    )
    expected, zero_totals = [], (0, 0, 0.0)
    for key in published | clean:
        assigned, completed, sales = zip(
            published.get(key, zero_totals), clean.get(key, zero_totals)
        )
        fanout_sales = with_fanout.get(key, zero_totals)[2] - sales[1]
        expected.append(
            (*key, *assigned, *completed, *sales, fanout_sales, sales[0] - sales[1])
        )
    assert published != with_fanout != clean
    assert_same_rows(collect_rows(psr_inflation(spark, messy)), expected)


def test_work_list_computes_time_remaining_in_store_timezone(spark, extract):
    open_consignment = consignment(
        p_status="WAVED", sent_ts="2024-03-04 14:30", packed_ts=None
    )
    input_dir = extract(
        consignments=[open_consignment, consignment(2)],
        dim_location=[make_location_row(zone="Australia/Perth")],
    )
    work_list_df = due_work_list(spark, input_dir, as_of=at("2024-03-04 17:00"))
    assert collect_rows(work_list_df, "con_no", "due_local", "minutes_left") == [
        ("C1", at("2024-03-04 15:00"), 60)
    ]


def test_queue_depth_excludes_consignments_sent_or_packed_at_same_timestamp(
    spark, extract
):
    intervals = [
        ("03 09:00", None),
        ("04 08:00", "04 09:00"),
        ("04 08:30", "04 07:00"),
    ] + [("04 09:00", None)] * 2
    rows = [
        consignment(
            pk, sent_ts=f"2024-03-{sent}", packed_ts=packed and f"2024-03-{packed}"
        )
        for pk, (sent, packed) in enumerate(intervals)
    ]
    queue_df = queue_depth_at_dispatch(spark, extract(consignments=rows))
    actual = collect_rows(queue_df, "con_pk", "queue_depth", "sent_last_24h")
    assert_same_rows(actual, [(0, 0, 0), (1, 1, 1), (2, 2, 2), (3, 1, 3), (4, 1, 3)])


def test_backlog_includes_opening_balance_and_never_goes_negative(spark, extract):
    rows = [
        consignment(1, sent_ts="2000-01-01", packed_ts=None),
        consignment(2, packed_ts="2024-03-01"),
    ]
    backlog_df = daily_backlog(
        spark,
        extract(consignments=rows),
        since=date(2024, 3, 3),
        as_of=at("2024-03-05 10:00"),
    )
    assert_same_rows(
        collect_rows(backlog_df),
        [(1, date(2024, 3, 3), 0, 0, 1), (1, date(2024, 3, 4), 1, 1, 1)],
    )


def test_snapshot_uses_highest_version_modified_before_midnight_cutoff(spark, extract):
    changes = [
        ("03-04 09:00", "WAVED"),
        ("03-26 00:00", "ON_HOLD"),
        ("03-18 00:00", "PICKED"),
    ]
    versions = [
        consignment(version_no=version, modifiedts=f"2024-{timestamp}", p_status=status)
        for version, (timestamp, status) in enumerate(changes)
    ]
    snapshots_df = open_consignments_point_in_time(
        spark, extract(consignments=versions), as_of=at("2024-04-01")
    )
    expected = [
        ("03-11", "WAVED", 0),
        ("03-18", "WAVED", 1),
        ("03-25", "PICKED", 1),
        ("04-01", "PICKED", 1),
    ]
    assert [
        (f"{day:%m-%d}", status, aged_count)
        for day, status, _, aged_count in sorted(collect_rows(snapshots_df))
    ] == expected


def test_breach_streak_skips_closed_days_and_ends_when_sla_target_is_exactly_met(spark):
    rows = [
        ("A", date(2024, 3, day), 10, achieved_count)
        for day, achieved_count in {1: 8, 4: 0, 5: 9, 6: 5}.items()
    ]
    schema = "location_code string, stw_date date, total_con_count bigint, sla_achieved_count bigint"
    assert_same_rows(
        collect_rows(build_sla_breach_streaks(spark.createDataFrame(rows, schema))),
        [
            ("A", date(2024, 3, 1), date(2024, 3, 4), 2, 12, False),
            ("A", date(2024, 3, 6), date(2024, 3, 6), 1, 5, True),
        ],
    )


def test_accounts_are_linked_transitively_but_not_through_guest_orders(spark, extract):
    user_address_pairs = [
        (10, 1),
        (11, 1),
        (11, 2),
        (12, 2),
        (None, 2),
        (None, 3),
        (13, 3),
        (14, None),
    ]
    input_dir = extract(
        orders_all=[
            order(pk, p_user=user, p_fraudulent=int(user == 12))
            for pk, (user, _) in enumerate(user_address_pairs)
        ],
        consignments=[
            consignment(pk, ord_pk=pk, p_shippingaddress=address)
            for pk, (_, address) in enumerate(user_address_pairs)
        ],
    )
    expected = [(user, 10, 3, 4, 1) for user in (10, 11, 12)] + [
        (13, 13, 1, 1, 0),
        (14, 14, 1, 1, 0),
    ]
    assert_same_rows(collect_rows(fraud_linked_accounts(spark, input_dir)), expected)

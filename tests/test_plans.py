"""Test the batch jobs that persist their results: stored output, recovery after interruption, and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pickpace import Extract, StoredTable
from pickpace.catalog import discover_jobs
from pickpace.plans.backfill import psr_period_backfill
from pickpace.plans.facts import consignment_fact_table
from pickpace.plans.history import consignment_status_history
from pickpace.plans.load import (
    read_accepted_rows,
    load_order_feeds,
    read_quarantined_rows,
)
from pickpace.plans.merge import merge_consignment_changes
from pickpace.plans.publish import publish_all_reports
from pickpace.plans.refresh import splits_incremental_refresh, touched_weeks
from pickpace.sources.schemas import TABLE_SCHEMAS, ORDER_FEEDS, SchemaError
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
)
from tests.extracts import at, consignment, entry, order


def list_commits(output_dir):
    return sorted(
        path.relative_to(output_dir) for path in output_dir.glob("*/_commits/*.json")
    )


def test_publish_resumes_after_interruption_and_commits_each_report_once(
    spark, messy, tmp_path, stop_at_commit
):
    stop_at_commit("psr", 1)
    with pytest.raises(InterruptedError):
        publish_all_reports(spark, messy, tmp_path)
    assert StoredTable(spark, tmp_path / "order_line_results").exists
    assert not StoredTable(spark, tmp_path / "psr").exists

    summary = collect_rows(publish_all_reports(spark, messy, tmp_path))
    assert len(summary) == 11 and len(list_commits(tmp_path)) == 13
    for report, row_count, column_names in summary:
        assert (
            assert_matches_definition(spark.table(report), report, messy) == row_count
        )
        assert (
            ",".join(StoredTable(spark, tmp_path / report).read().columns)
            == column_names
        )

    assert_same_rows(collect_rows(publish_all_reports(spark, messy, tmp_path)), summary)
    assert len(list_commits(tmp_path)) == 13

    feeds = (
        "order_line_results",
        "daily_picking_results",
        "consignment_holiday_counts",
    )
    for name in (
        "store_week_scorecard",
        "psr_by_delivery_mode",
        "picking_onepass",
        "fulfilment_sla",
    ):
        downstream_df = discover_jobs()[name](spark, messy)
        assert any(str(tmp_path) in file for file in downstream_df.inputFiles())
        assert_matches_definition(downstream_df, name, messy)
    discover_jobs()["psr"](spark, messy, since=date(2024, 4, 1))
    discover_jobs()["fulfilment_sla"](spark, messy, as_of=at("2024-01-01"))
    assert all(
        str(tmp_path / feed) in file
        for feed in feeds
        for file in spark.table(feed).inputFiles()
    )

    ages = collect_rows(spark.table("open_orders"), "order_age")
    publish_all_reports(spark, messy, tmp_path, as_of=at("2024-05-15"))
    assert_same_rows(
        collect_rows(spark.table("open_orders"), "order_age"),
        [(age + 2,) for (age,) in ages],
    )


def test_report_with_custom_date_range_does_not_overwrite_published_feed(spark, messy):
    discover_jobs()["order_line_results"](spark, messy)
    discover_jobs()["psr"](spark, messy, since=date(2024, 4, 1))
    assert_matches_definition(
        spark.table("order_line_results"), "order_line_results", messy
    )


@pytest.mark.parametrize("job", [publish_all_reports, load_order_feeds])
def test_missing_input_column_fails_before_writing(spark, extract, tmp_path, job):
    folder = extract()
    path = f"{folder}/consignmententries.parquet"
    pq.write_table(pq.read_table(path).drop_columns("p_quantity"), path)
    with pytest.raises(SchemaError, match="consignmententries.p_quantity"):
        job(spark, folder, tmp_path)
    assert not list(tmp_path.iterdir())


def test_load_preserves_all_rows_and_is_idempotent(
    spark, messy, extract, tmp_path, stop_at_commit
):
    stop_at_commit("consignments", 1)
    with pytest.raises(InterruptedError):
        load_order_feeds(spark, messy, tmp_path)
    counts = collect_rows(load_order_feeds(spark, messy, tmp_path))
    for feed in ORDER_FEEDS:
        accepted = collect_rows(read_accepted_rows(spark, tmp_path, feed))
        quarantined = collect_rows(
            read_quarantined_rows(spark, tmp_path, feed), *TABLE_SCHEMAS[feed]
        )
        assert_same_rows(
            collect_rows(
                spark.read.parquet(StoredTable(spark, tmp_path / feed).base_folder)
            ),
            accepted,
        )
        assert len(set(accepted)) == len(accepted)
        assert_same_rows(
            accepted + quarantined,
            collect_rows(spark.read.parquet(f"{messy}/{feed}.parquet")),
        )
    assert_same_rows(collect_rows(load_order_feeds(spark, messy, tmp_path)), counts)
    assert len(list_commits(tmp_path)) == 2 * len(ORDER_FEEDS)

    reload_counts_df = load_order_feeds(spark, extract(), tmp_path)
    assert_same_rows(
        collect_rows(reload_counts_df), [(feed, "accepted", 1) for feed in ORDER_FEEDS]
    )


def test_merge_is_independent_of_batch_boundaries_interruptions_and_reruns(
    spark, messy, tmp_path, stop_at_commit
):
    batch_boundaries = [date(2023, 6, 1), date(2023, 1, 1), date(2024, 4, 2)]
    stop_at_commit("current_consignments", 3)
    with pytest.raises(InterruptedError):
        merge_consignment_changes(spark, messy, tmp_path, borders=batch_boundaries)
    for expected_commits in (4, 5):
        merged_df = merge_consignment_changes(
            spark, messy, tmp_path, borders=batch_boundaries
        )
        assert_matches_definition(merged_df, "merge_consignment_changes", messy)
        assert len(list_commits(tmp_path)) == expected_commits
    assert StoredTable(spark, tmp_path / "current_consignments").read().columns == list(
        TABLE_SCHEMAS["consignments"]
    )


def test_late_arriving_older_version_does_not_undo_delete(spark, extract):
    tombstone = consignment(version_no=3, cir_isdeleted=True, cir_loadedts="2024-03-01")
    late_version = consignment(version_no=2, cir_loadedts="2024-05-01")
    assert merge_consignment_changes(
        spark, extract(consignments=[tombstone, late_version])
    ).isEmpty()


def test_new_rows_loaded_before_batch_boundary_are_not_skipped(
    spark, extract, tmp_path
):
    for rows in (
        [consignment(1)],
        [consignment(1), consignment(2, cir_loadedts="2024-03-20")],
    ):
        folder = extract(consignments=rows)
        assert merge_consignment_changes(spark, folder, tmp_path).count() == len(rows)
        assert collect_rows(
            splits_incremental_refresh(spark, folder, tmp_path), "conno"
        ) == [(len(rows),)]


def test_delete_closes_status_interval_and_rerun_overwrites_history(
    spark, extract, tmp_path
):
    changes = [
        ("WAVED", False),
        ("WAVED", False),
        ("WAVED", True),
        ("WAVED", False),
        (None, False),
    ]
    versions = [
        consignment(
            version_no=day,
            modifiedts=f"2024-03-0{day}",
            p_status=status,
            cir_isdeleted=is_deleted,
        )
        for day, (status, is_deleted) in enumerate(changes, start=1)
    ]
    consignment_status_history(spark, extract(), tmp_path)
    assert_same_rows(
        collect_rows(
            consignment_status_history(
                spark, extract(consignments=versions * 2), tmp_path
            )
        ),
        [
            (1, 1, 1, "WAVED", at("2024-03-01"), at("2024-03-03"), 2),
            (1, 4, 1, "WAVED", at("2024-03-04"), at("2024-03-05"), 1),
            (1, 5, 1, None, at("2024-03-05"), None, 1),
        ],
    )


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, extract, tmp_path
):
    consignment_fact_table(
        spark, extract(consignments=[consignment(9, packed_ts="2023-01-01")]), tmp_path
    )
    rows = [
        consignment(1),
        consignment(2, cancel_ts="2024-04-01"),
        consignment(3, packed_ts=None),
    ]
    facts_df = consignment_fact_table(spark, extract(consignments=rows), tmp_path)
    assert_same_rows(
        collect_rows(facts_df, "con_no", "units_assigned"),
        [("C1", 10), ("C2", 0), ("C3", 0)],
    )
    base_path = StoredTable(spark, tmp_path / "consignment_fact_table").base_folder
    assert collect_rows(
        spark.read.parquet(f"{base_path}/activity_month=2024-04-01"), "con_no"
    ) == [("C2",)]


def test_backfill_updates_only_its_date_range(spark, sample, tmp_path, stop_at_commit):
    stale_dir = tmp_path / "outdated"
    output_dir = tmp_path / "output"
    stale_dir.mkdir()
    for table in TABLE_SCHEMAS:
        cutoff_filter = (
            pc.field("cir_loadedts") < at("2024-04-15")
            if table == "consignments"
            else None
        )
        rows = pq.read_table(Path(sample, f"{table}.parquet"), filters=cutoff_filter)
        pq.write_table(rows, stale_dir / f"{table}.parquet")
    query = "SELECT *, fk_created_date BETWEEN '2024-04-01' AND '2024-04-28' AS inside FROM {} WHERE "
    expected = run_sql_definition(sample, "psr", query + "inside") + run_sql_definition(
        stale_dir, "psr", query + "NOT inside"
    )

    stop_at_commit("psr_by_day", 2, after=True)
    with pytest.raises(InterruptedError):
        psr_period_backfill(spark, sample, output_dir)
    assert_same_rows(
        collect_rows(psr_period_backfill(spark, sample, output_dir)), expected
    )


def test_backfill_clears_day_with_no_remaining_rows(spark, extract, tmp_path):
    def make_extract(*packed_dates):
        rows = [
            consignment(pk, packed_ts=day)
            for pk, day in enumerate(packed_dates, start=1)
        ]
        return extract(consignments=rows, consignmententries=[entry(1), entry(2)])

    psr_period_backfill(spark, make_extract("2024-03-31", "2024-04-01"), tmp_path)
    report_df = psr_period_backfill(
        spark, make_extract("2024-03-30", "2024-04-29"), tmp_path
    )
    assert collect_rows(report_df, "fk_created_date", "backfilled") == [
        (date(2024, 3, 31), False)
    ]


def test_incremental_refresh_resumes_and_matches_full_recompute_for_any_cutoff(
    spark, messy, tmp_path, stop_at_commit
):
    stop_at_commit("weekly_splits", 2)
    with pytest.raises(InterruptedError):
        splits_incremental_refresh(spark, messy, tmp_path, first_load=date(2023, 7, 1))
    for _ in range(2):
        assert_matches_definition(
            splits_incremental_refresh(spark, messy, tmp_path), "splits", messy
        )


def test_incremental_refresh_recomputes_only_affected_weeks_and_drops_empty_weeks(
    spark, extract, tmp_path
):
    orders = [
        order(1),
        order(2, createdts="2024-03-11"),
        order(3, createdts="2024-03-18"),
    ]
    initial_rows = [consignment(pk, ord_pk=pk) for pk in (1, 2, 3)]
    splits_incremental_refresh(
        spark, extract(orders_all=orders, consignments=initial_rows), tmp_path
    )

    updates = [
        consignment(1, cir_iscurrent=False),
        consignment(1, ord_pk=2, version_no=2, cir_loadedts="2024-05-01"),
    ]
    folder = extract(orders_all=orders, consignments=updates + initial_rows[1:])
    affected_weeks_df = touched_weeks(
        Extract.from_folder(spark, folder), at("2024-04-29")
    )
    assert_same_rows(
        collect_rows(affected_weeks_df, "fy_pw"), [("FY2024P09W3",), ("FY2024P09W4",)]
    )
    report = collect_rows(
        splits_incremental_refresh(spark, folder, tmp_path),
        "fy_pw",
        "fyp_rank",
        "conno",
    )
    assert_same_rows(report, [("FY2024P09W5", 1, 1), ("FY2024P09W4", 2, 2)])

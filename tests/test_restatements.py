"""Tests for restating stored reports from newer extracts and logging the changes. All test data is synthetic."""

import pytest

from pickpace import Extract, StoredTable
from pickpace.plans.publish import store_reports
from pickpace.plans.restatements import restate_reports, get_restatement_log, diff_rows
from pickpace.rules import AS_OF
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.extracts import consignment, entry


def test_diff_rows_is_null_safe_and_compares_doubles_with_tolerance(spark):
    def make_report(*rows):
        return spark.createDataFrame(rows, "week string, fyp_rank int, sales double")

    old_df = make_report(
        (None, 1, 1.0),
        ("a", 1, None),
        ("b", 1, None),
        ("c", 1, 1.0),
        ("d", None, None),
        ("e", 1, 0.0),
    )
    new_df = make_report(
        (None, 2, 1.0005),
        ("a", 1, None),
        ("b", 1, 0.0),
        ("c", 1, 1.002),
        ("d ", 1, 1.0),
        ("e", 1, 0.001),
    )
    changes = collect_rows(
        diff_rows(old_df, new_df, ["week"]),
        "week",
        "change",
        "earlier.sales",
        "later.sales",
    )
    expected_updates = [("b", "changed", None, 0.0), ("c", "changed", 1.0, 1.002)]
    assert_same_rows(
        changes,
        [*expected_updates, ("d", "removed", None, None), ("d ", "added", None, 1.0)],
    )


def test_changes_are_logged_exactly_once_when_input_changes_after_failure(
    spark, extract, tmp_path, stop_at_commit
):
    def make_extract(units_by_day):
        consignments = [
            consignment(day, packed_ts=f"2024-03-0{day}") for day in units_by_day
        ]
        entries = [
            entry(day, units_completed=units) for day, units in units_by_day.items()
        ]
        return extract(consignments=consignments, consignmententries=entries)

    def restate_and_count(folder):
        summary_df = restate_reports(spark, folder, tmp_path).filter("report = 'psr'")
        return collect_rows(summary_df, "added", "removed", "changed", "unchanged")

    assert restate_and_count(make_extract({4: 8, 5: 8, 6: 8})) == [(0, 0, 0, 3)]
    stop_at_commit("psr_restatements", 2)
    with pytest.raises(InterruptedError):
        restate_and_count(make_extract({4: 8, 5: 9, 6: 8}))
    latest_folder = make_extract({4: 8, 5: 10, 7: 1})
    assert (
        restate_and_count(latest_folder)
        == restate_and_count(latest_folder)
        == [(1, 1, 1, 1)]
    )

    log_df = get_restatement_log(spark, tmp_path, "psr").read()
    select_exprs = (
        "revision",
        "day(fk_created_date)",
        "change",
        "earlier.units_completed",
        "later.units_completed",
    )
    expected = [
        (1, 5, "changed", 8, 9),
        (2, 5, "changed", 9, 10),
        (2, 6, "removed", 8, None),
        (2, 7, "added", None, 1),
    ]
    assert_same_rows(collect_rows(log_df.selectExpr(*select_exprs)), expected)
    assert_same_rows(
        collect_rows(StoredTable(spark, tmp_path / "psr").read(), "units_completed"),
        [(8,), (10,), (1,)],
    )


def test_reports_stored_together_join_feeds_once(spark, messy, tmp_path, monkeypatch):
    input_files = {}
    original_replace = StoredTable.replace

    def spy_replace(table, df, *args):
        input_files[table.path] = df.inputFiles()
        original_replace(table, df, *args)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    reports = ("psr", "psr_by_delivery_mode", "open_order_attributes")
    tables = store_reports(
        spark,
        Extract.open(spark, messy),
        tmp_path,
        {"edition": 1},
        AS_OF,
        reports=reports,
    )
    for report in reports:
        assert not [
            file
            for file in input_files[tables[report].path]
            if "/consignment" in file or "/order" in file
        ]
        assert_matches_definition(tables[report].read(), report, messy)

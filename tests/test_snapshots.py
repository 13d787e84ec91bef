"""Tests for snapshots with advancing as-of times, late-arriving rows and stream restarts. All test data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from pickpace import Extract
from pickpace.streaming import snapshots
from pickpace.streaming.feed import read_feed_stream
from pickpace.streaming.snapshots import (
    start_service_snapshots_stream,
    request_snapshot,
    service_snapshots,
    stream_service_snapshots,
)
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.extracts import at, pickup, write_table

NOON = at("2024-03-04 12:00")
TUESDAY = at("2024-03-05")
FRIDAY = at("2024-03-08")
WAITING = {"p_status": "WAVED", "packed_ts": None}


def test_metrics_advance_with_as_of_time_and_late_rows_correct_affected_snapshots(
    spark, extract, tmp_path
):
    def collect_metrics():
        columns = (
            "as_of",
            "pickups_due",
            "pickups_on_time",
            "open_consignments",
            "mean_order_age",
        )
        return collect_rows(service_snapshots(spark, output_dir), *columns)

    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    waiting_pickups = [
        pickup(1, **WAITING),
        pickup(2, **WAITING),
        pickup(3, con_no="C2", **WAITING),
    ]
    write_table(feed_dir / "1.parquet", "consignments", waiting_pickups)
    changes_df = read_feed_stream(spark, str(feed_dir), "consignments")
    query = start_service_snapshots_stream(
        changes_df, Extract.from_folder(spark, extract()), output_dir, "50 milliseconds"
    )
    try:
        for as_of in (NOON, FRIDAY, TUESDAY, FRIDAY):
            request_snapshot(spark, output_dir, as_of, wait_for=query)
        assert_same_rows(
            collect_metrics(),
            [(NOON, 0, 0, 2, 0.0), (TUESDAY, 2, 0, 2, 1.0), (FRIDAY, 2, 0, 2, 4.0)],
        )

        ready = pickup(
            1,
            version_no=2,
            ready_ts="2024-03-04 13:00",
            cir_loadedts=TUESDAY,
            cir_iscurrent=False,
        )
        deleted_same_con_no = pickup(
            3, con_no="C2", version_no=2, cir_isdeleted=True, cir_loadedts=TUESDAY
        )
        write_table(
            tmp_path / "2.parquet",
            "consignments",
            [ready, ready, deleted_same_con_no, *waiting_pickups],
        )
        (feed_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert_same_rows(
            collect_metrics(),
            [(NOON, 0, 0, 2, 0.0), (TUESDAY, 2, 1, 1, 1.0), (FRIDAY, 2, 1, 1, 4.0)],
        )
    finally:
        query.stop()
    with pytest.raises(RuntimeError, match="stopped"):
        request_snapshot(spark, output_dir, at("2024-04-01"), wait_for=query)


def test_only_later_snapshots_filter_history_and_each_step_scans_it_once(
    spark, extract, monkeypatch
):
    scan_counts = []
    original_scratch_copy = snapshots.scratch_copy

    def spy_scratch_copy(session, df, purpose):
        if purpose == "changed-history":
            scan_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("FileScan")
            )
        return original_scratch_copy(session, df, purpose)

    monkeypatch.setattr(snapshots, "scratch_copy", spy_scratch_copy)
    result_df = stream_service_snapshots(
        spark, extract(consignments=[pickup(**WAITING)]), presents=[NOON, TUESDAY]
    )
    assert_same_rows(
        collect_rows(result_df, "as_of", "pickups_due"), [(NOON, 0), (TUESDAY, 1)]
    )
    # One scan of the history, plus one of the keys found by the previous step.
    assert scan_counts == [1, 2, 2, 2]


@pytest.mark.parametrize("unnumbered", [[], [pickup(4, con_no=None, **WAITING)]])
def test_deduplicates_rows_and_ignores_null_key_or_con_no(spark, extract, unnumbered):
    renumbered = pickup(2, con_no="C1", version_no=2, cir_loadedts=TUESDAY, **WAITING)
    null_key_rows = [pickup(None, **WAITING), pickup(3, version_no=None, **WAITING)]
    rows = [
        *[pickup(1, **WAITING)] * 3,
        pickup(2, **WAITING),
        renumbered,
        renumbered,
        *null_key_rows,
        *unnumbered,
    ]
    result_df = stream_service_snapshots(
        spark, extract(consignments=rows), presents=[NOON, TUESDAY], batches=1
    )
    assert_same_rows(
        collect_rows(result_df, "as_of", "pickups_due", "open_consignments"),
        [(NOON, 0, 2), (TUESDAY, 1, 1)],
    )


def test_snapshots_requested_before_data_arrives_converge_after_two_failures(
    spark, messy, tmp_path, stop_at_commit
):
    for as_of in ("2024-04-29", "2024-05-13", "2024-05-20"):
        request_snapshot(spark, tmp_path, at(as_of))
    for after_commit in (False, True):
        stop_at_commit("service_snapshots", 2, after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream_service_snapshots(spark, messy, tmp_path)
    for _ in range(2):
        assert_matches_definition(
            stream_service_snapshots(spark, messy, tmp_path),
            "stream_service_snapshots",
            messy,
        )

"""Tests for streaming state across micro-batches and recovery from failures at commit time."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pickpace import Extract, StoredTable
from pickpace.catalog import discover_jobs
from pickpace.streaming.breach_alerts import (
    start_pickup_breach_stream,
    read_pickup_alerts,
)
from pickpace.streaming.dispatch_match import (
    start_order_dispatch_stream,
    order_dispatches,
)
from pickpace.streaming.feed import read_feed_stream, replay_feed
from pickpace.streaming.lateness import feed_lateness, stream_feed_lateness
from pickpace.streaming.open_board import start_open_consignments_stream, open_board
from pickpace.streaming.packing_sessions import (
    start_packing_sessions_stream,
    packing_sessions,
)
from pickpace.streaming.pickup_sla import start_cc_sla_stream, live_cc_sla
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.extracts import at, consignment, order, pickup, write_table

TRIGGER_INTERVAL = "50 milliseconds"


class LandingZone:
    """Streaming source directories that receive feed files one micro-batch at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def stream(self, table="consignments"):
        (self.folder / table).mkdir()
        return read_feed_stream(self.spark, str(self.folder / table), table)

    def deliver(self, *rows, table="consignments"):
        self.deliveries += 1
        staging_path = self.folder / f"{self.deliveries}.parquet"
        write_table(staging_path, table, rows)
        (self.folder / table / staging_path.name).hardlink_to(staging_path)
        (query,) = self.spark.streams.active
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()


@pytest.fixture
def landing(spark, tmp_path_factory):
    yield LandingZone(spark, tmp_path_factory.mktemp("landing"))
    for query in spark.streams.active:
        query.stop()


@pytest.mark.parametrize(
    ("name", "table", "after"),
    [
        ("stream_cc_sla", "live_cc_sla", False),
        ("stream_order_dispatch_match", "order_dispatches", False),
        ("stream_open_consignments", "open_board", False),
        ("stream_hourly_throughput", "hourly_throughput", False),
        ("stream_pickup_breach_alerts", "unmet_promises", True),
        ("stream_packing_sessions", "packing_sessions", True),
        ("stream_feed_lateness", "feed_lateness", True),
    ],
)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, messy, tmp_path, stop_at_commit, name, table, after
):
    stop_at_commit(table, 2, after=after)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        discover_jobs()[name](spark, messy, tmp_path, batches=4, state_partitions=2)
    assert_matches_definition(
        discover_jobs()[name](spark, messy, tmp_path, batches=4, state_partitions=2),
        name,
        messy,
    )


@pytest.mark.parametrize("first_files", [1, 3])
def test_feed_ingests_new_files_and_is_copied_only_with_few_initial_files(
    spark, tmp_path, first_files
):
    folder = tmp_path / "an extract"
    output_dir = tmp_path / "output"
    for pk in range(1, 5):
        write_table(
            folder / "consignments.parquet" / f"{pk}.parquet",
            "consignments",
            [consignment(pk)],
        )
        if pk >= first_files:
            lateness_df = stream_feed_lateness(
                spark, folder, output_dir, state_partitions=2
            )
            assert collect_rows(lateness_df, "row_count") == [(pk,)] * 4
    assert (
        collect_rows(
            stream_feed_lateness(spark, folder, output_dir, batches=9), "row_count"
        )
        == [(4,)] * 4
    )
    assert feed_lateness(spark, output_dir).position == {"batch": 3}
    assert any(output_dir.glob("*.replay/**/*.parquet")) == (first_files == 1)
    assert len(list(output_dir.glob("*.checkpoint/state/0/[0-9]"))) == 2


def test_replay_rejects_different_or_modified_extract(spark, extract, tmp_path):
    folder = extract()
    replay_feed(spark, folder, "consignments", tmp_path)
    write_table(
        Path(folder, "consignments.parquet"),
        "consignments",
        [consignment(7), consignment(8)],
    )
    for mismatched_folder in (extract(), folder):
        with pytest.raises(ValueError, match="another extract"):
            replay_feed(spark, mismatched_folder, "consignments", tmp_path)


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, extract, tmp_path):
    feed_lateness(spark, tmp_path).replace(spark.range(1), {"batch": 5})
    with pytest.raises(
        StreamingQueryException, match="ahead of its stream's checkpoint"
    ):
        stream_feed_lateness(spark, extract(), tmp_path)


def test_out_of_order_version_does_not_reopen_consignment(
    spark, extract, landing, tmp_path
):
    start_open_consignments_stream(
        landing.stream(),
        Extract.from_folder(spark, extract()),
        tmp_path,
        TRIGGER_INTERVAL,
    )
    landing.deliver(*(consignment(pk, p_status="WAVED") for pk in (1, 2, 3)))
    assert open_board(spark, tmp_path).read().count() == 3
    landing.deliver(
        consignment(1, version_no=3),
        consignment(2, version_no=3, p_status="WAVED", cir_isdeleted=True),
    )
    landing.deliver(
        *(consignment(pk, version_no=2, p_status="PICKED") for pk in (1, 2, 3))
    )
    assert collect_rows(open_board(spark, tmp_path).read(), "con_pk", "status") == [
        (3, "PICKED")
    ]


def test_newer_version_retracts_previous_contribution_to_cc_sla(
    spark, extract, landing, tmp_path
):
    def collect_counts():
        return collect_rows(
            live_cc_sla(spark, tmp_path).read(), "total_con_count", "sla_achieved_count"
        )

    start_cc_sla_stream(
        landing.stream(),
        Extract.from_folder(spark, extract()),
        tmp_path,
        interval=TRIGGER_INTERVAL,
    )
    landing.deliver(pickup(1), pickup(2), pickup(3, sent_ts="2024-03-01"))
    assert_same_rows(collect_counts(), [(2, 0), (1, 0)])
    landing.deliver(
        pickup(1, version_no=2, ready_ts="2024-03-04 12:00"),
        pickup(3, version_no=2, cancel_ts="2024-03-05"),
    )
    assert collect_counts() == [(2, 1)]
    landing.deliver(pickup(2, version_no=2, sent_ts="2024-03-02"))
    assert_same_rows(collect_counts(), [(1, 1), (1, 0)])


def test_restart_with_later_as_of_counts_overdue_pickups_with_no_updates(
    spark, extract, tmp_path
):
    landing_dir = tmp_path / "landed"
    tables = Extract.from_folder(spark, extract())
    for hour, row, expected in [
        (12, pickup(1), []),
        (14, consignment(2, sent_ts="2024-03-01"), [(1,)]),
    ]:
        write_table(landing_dir / f"{hour}.parquet", "consignments", [row])
        changes_df = read_feed_stream(spark, str(landing_dir), "consignments")
        start_cc_sla_stream(
            changes_df, tables, tmp_path, at(f"2024-03-04 {hour}:00")
        ).awaitTermination()
        assert (
            collect_rows(live_cc_sla(spark, tmp_path).read(), "total_con_count")
            == expected
        )


def test_advancing_clock_counts_overdue_pickup_without_update_or_restart(
    spark, extract, landing, tmp_path
):
    clock = [at("2024-03-04 12:00")]
    start_cc_sla_stream(
        landing.stream(),
        Extract.from_folder(spark, extract()),
        tmp_path,
        lambda: clock[-1],
        TRIGGER_INTERVAL,
    )
    landing.deliver(pickup(1))
    assert live_cc_sla(spark, tmp_path).read().isEmpty()
    clock.append(at("2024-03-04 14:00"))
    landing.deliver(consignment(2, sent_ts="2024-03-01"))
    assert collect_rows(
        live_cc_sla(spark, tmp_path).read(), "total_con_count", "sla_achieved_count"
    ) == [(1, 0)]


def test_alert_fires_as_event_time_advances_then_is_updated_or_retracted(
    spark, extract, landing, tmp_path
):
    def collect_alerts():
        return sorted(
            collect_rows(
                read_pickup_alerts(spark, tmp_path),
                "con_pk",
                "outcome",
                "minutes_overdue",
            )
        )

    start_pickup_breach_stream(
        landing.stream(),
        Extract.from_folder(spark, extract()),
        tmp_path,
        TRIGGER_INTERVAL,
    )
    landing.deliver(
        pickup(1), pickup(2), pickup(3), consignment(8, modifiedts="2024-03-04 13:00")
    )
    assert collect_alerts() == []
    landing.deliver(consignment(9, modifiedts="2024-03-04 13:20"))
    assert collect_alerts() == [
        (1, "waiting", 20),
        (2, "waiting", 20),
        (3, "waiting", 20),
    ]
    landing.deliver(
        pickup(1, version_no=2, ready_ts="2024-03-04 13:00"),
        pickup(
            2, version_no=2, ready_ts="2024-03-04 13:05", modifiedts="2024-03-04 13:30"
        ),
    )
    assert collect_alerts() == [(2, "ready_late", 5), (3, "waiting", 30)]


def test_late_event_merges_two_packing_sessions(spark, landing, tmp_path):
    def make_event(pk, time):
        return consignment(pk, packed_ts=f"2024-03-04 {time}")

    def collect_sessions():
        rows = collect_rows(
            packing_sessions(spark, tmp_path).read(),
            "session_start",
            "session_end",
            "packed",
        )
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", count) for start, end, count in rows
        )

    start_packing_sessions_stream(landing.stream(), tmp_path, interval=TRIGGER_INTERVAL)
    landing.deliver(
        make_event(1, "10:00"), make_event(2, "11:00"), make_event(3, "11:30:00.000001")
    )
    assert collect_sessions() == [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 1),
        ("11:30", "11:30", 1),
    ]
    landing.deliver(
        make_event(1, "10:00"), make_event(4, "10:30"), make_event(5, "09:45")
    )
    assert collect_sessions() == [("09:45", "11:00", 4), ("11:30", "11:30", 1)]


def test_orders_and_consignments_match_regardless_of_arrival_order(
    spark, landing, tmp_path
):
    def collect_matches():
        return sorted(
            collect_rows(
                order_dispatches(spark, tmp_path).read(),
                "ord_pk",
                "first_sent",
                "stalled",
            )
        )

    start_order_dispatch_stream(
        landing.stream("orders_all"),
        landing.stream(),
        tmp_path,
        interval=TRIGGER_INTERVAL,
    )
    landing.deliver(
        consignment(1), consignment(2, ord_pk=2, sent_ts="2024-03-04 09:30:01")
    )
    landing.deliver(order(1), order(2), table="orders_all")
    assert collect_matches() == [(1, at("2024-03-04 09:00"), False), (2, None, True)]
    landing.deliver(
        consignment(3, ord_pk=2, sent_ts="2024-03-04 09:30"),
        consignment(1, version_no=2),
    )
    assert StoredTable(spark, tmp_path / "order_dispatch_events").read().count() == 5
    assert collect_matches() == [
        (1, at("2024-03-04 09:00"), False),
        (2, at("2024-03-04 09:30"), False),
    ]

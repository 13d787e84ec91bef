"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from pickpace import Extract, StoredTable
from pickpace.catalog import discover_jobs
from pickpace.operators.joins import expand_weighted, prepare_for_skew_join
from pickpace.operators.orders import consignments_with_orders
from pickpace.reports.due_times import compute_due_time_outcomes
from pickpace.reports.pick_success import build_psr
from pickpace.reports.splits import build_splits
from pickpace.session import apply_defaults
from tests.compare import assert_matches_definition, collect_rows
from tests.extracts import consignment, entry, line, order


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large feeds."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_predicate_pushdown_and_column_pruning(cluster, messy):
    plan = get_physical_plan(build_splits(Extract.from_folder(cluster, messy)))
    orders_scan = re.search(r"FileScan .*/orders_all.parquet.*", plan)[0]
    consignments_scan = re.search(r"FileScan .*/consignments.parquet.*", plan)[0]
    assert (
        "GreaterThanOrEqual(createdts,2023-01-01T00:00)" in orders_scan
        and "p_deliverynote" not in orders_scan
    )
    assert (
        "EqualTo(cir_iscurrent,true)" in consignments_scan
        and "IsNull(p_canceldate)" in consignments_scan
    )
    assert "p_carrier" not in consignments_scan


def count_shuffles(df):
    return len(re.findall(r"- Exchange ", get_physical_plan(df)))


def find_unfiltered_shuffles(df, table):
    """Return the Exchange nodes fed by a scan of the table with no semi-join in between."""

    def walk_plan(node, exchange):
        node_name = node.nodeName()
        exchange = (
            node
            if node_name == "Exchange"
            else None if "LeftSemi" in node.simpleString(99) else exchange
        )
        if exchange and node_name.startswith("Scan") and f"/{table}" in node.toString():
            yield exchange.toString()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index), exchange)

    assert f"/{table}" in get_physical_plan(df)
    return list(walk_plan(df._jdf.queryExecution().executedPlan().initialPlan(), None))


@pytest.fixture
def upserts(monkeypatch):
    """Return a helper that records a callback's result for each DataFrame upserted into the named, existing table."""
    original_upsert = StoredTable.upsert

    def capture_upserts(table_name, callback):
        captured = []

        def spy_upsert(table, df, *args, **kwargs):
            if table.exists and table.path.endswith(table_name):
                captured.append(callback(df))
            original_upsert(table, df, *args, **kwargs)

        monkeypatch.setattr(StoredTable, "upsert", spy_upsert)
        return captured

    return capture_upserts


def test_due_time_outcomes_scan_consignments_once_with_date_pushdown(cluster, messy):
    plan = get_physical_plan(
        compute_due_time_outcomes(Extract.from_folder(cluster, messy))
    )
    (scan,) = re.findall(r"FileScan .*/consignments.parquet.*", plan)
    assert "GreaterThanOrEqual(p_packeddate,2023-06-01T00:00)" in scan


@pytest.mark.parametrize(
    "name", ["faster_delivery", "faster_delivery_last_10_days", "psr_status_detail"]
)
def test_week_ranking_does_not_rescan_feeds_regardless_of_projection(
    cluster, messy, name
):
    report_df = discover_jobs()[name](cluster, messy)
    assert messy not in get_physical_plan(report_df) + get_physical_plan(
        report_df.select("store_no", "fyp_rank", "con_count")
    )


@pytest.mark.parametrize(
    ("name", "table", "history"),
    [
        ("merge_consignment_changes", "current_consignments", "current_consignments"),
        ("stream_order_dispatch_match", "order_dispatches", "order_dispatch_events"),
        ("splits_incremental_refresh", "weekly_splits", "consignments.parquet"),
    ],
)
def test_history_is_filtered_to_batch_keys_before_shuffle(
    cluster, messy, upserts, name, table, history
):
    batch_shuffles = upserts(table, lambda df: find_unfiltered_shuffles(df, history))
    discover_jobs()[name](cluster, messy)
    assert batch_shuffles and not any(batch_shuffles)


def test_pickup_stream_pushes_changed_dates_into_promises_scan(cluster, messy, upserts):
    batch_scans = upserts(
        "live_cc_sla",
        lambda df: re.findall(r"FileScan .*/pickup_promises/.*", get_physical_plan(df)),
    )
    discover_jobs()["stream_cc_sla"](cluster, messy, batches=2, state_partitions=2)
    assert batch_scans[0] and all(
        re.search(r"PushedFilters: .*In\(stw_date", scan) for scan in batch_scans[0]
    )


def test_incremental_refresh_pushes_week_bounds_into_orders_scan(
    cluster, extract, upserts
):
    batch_scans = upserts(
        "weekly_splits",
        lambda df: re.findall(
            r"FileScan .*/orders_all.parquet.*", get_physical_plan(df)
        ),
    )
    discover_jobs()["splits_incremental_refresh"](cluster, extract())
    week_bounds = (
        "GreaterThanOrEqual(createdts,2024-03-04T00:00)",
        "LessThan(createdts,2024-03-11T00:00)",
    )
    assert batch_scans[0] and all(
        bound in scan for scan in batch_scans[0] for bound in week_bounds
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("order_line_results", 4),
        ("psr", 14),
        ("fulfilment_sla", 17),
        ("psr_inflation", 25),
    ],
)
def test_reports_stay_within_shuffle_budget(cluster, messy, name, most):
    report_df = discover_jobs()[name](cluster, messy)
    assert count_shuffles(
        report_df
    ) <= most and "SortMergeJoin [store_address" not in get_physical_plan(report_df)


def test_scorecard_uses_inner_joins_for_calendar_lookups(cluster, messy):
    plan = get_physical_plan(discover_jobs()["store_week_scorecard"](cluster, messy))
    assert re.findall(r"HashJoin .*\[calendar_date#\d+\], (\w+)", plan) == ["Inner"] * 4


def test_expand_weighted_shuffles_only_high_weight_rows(cluster):
    plan = get_physical_plan(
        expand_weighted(cluster.range(9).selectExpr("id AS weight"))
    )
    assert (
        re.search(r"Exchange RoundRobin(?s:.*)Filter \(id#\d+L > 10000\)", plan)
        and plan.count("Exchange") == 1
    )


def test_lookups_are_broadcast_only_within_limit(cluster, messy):
    extract = Extract.from_folder(cluster, messy)
    assert not re.search(
        r"hashpartitioning\((p_status|p_warehouse|store_no)",
        get_physical_plan(build_psr(extract)),
    )
    no_broadcast_df = build_psr(Extract(extract.table, broadcast_limit=100))
    assert "Broadcast" not in get_physical_plan(no_broadcast_df)
    assert_matches_definition(no_broadcast_df, "psr", messy)


def test_skewed_key_is_split_in_join_with_aggregated_side(cluster):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = cluster.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    aggregated_df = (
        cluster.range(90_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    for right_df, expect_skew_join in (
        (aggregated_df, False),
        (prepare_for_skew_join(aggregated_df, "key"), True),
    ):
        joined_df = (
            skewed_df.join(right_df, "key").distinct().selectExpr("sum(id * count)")
        )
        joined_df.collect()
        assert ("skew=true" in get_physical_plan(joined_df)) == expect_skew_join


def test_skewed_order_key_is_split_in_shared_join(cluster, extract):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    columns = (
        "id AS pk",
        "if(id % 3 = 0, 1, -id) AS p_order",
        "true AS cir_iscurrent",
        "false AS cir_isdeleted",
    )
    consignments_df = cluster.range(90_000, numPartitions=8).selectExpr(*columns)
    joined_df = consignments_with_orders(
        Extract.open(cluster, extract()).replace(consignments=consignments_df)
    )
    totals_df = joined_df.selectExpr("max(con_pk)", "sum(order_weight)")
    assert collect_rows(totals_df) == [
        (89_999, 30_000)
    ] and "skew=true" in get_physical_plan(totals_df)


def test_expand_weighted_spreads_high_weight_row_across_partitions(cluster):
    expanded_df = expand_weighted(cluster.range(1).selectExpr("id", "80001L AS weight"))
    partition_counts_df = (
        expanded_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_rows(
        partition_counts_df.selectExpr("sum(count)", "max(count) <= 10001")
    ) == [(80_001, True)]


def test_duplicates_in_every_feed_multiply_totals_without_join_explosion(
    cluster, extract
):
    copies = 20_000
    folder = extract(
        orders_all=[order()] * copies,
        orderentries=[line()] * copies,
        consignments=[consignment()] * copies,
        consignmententries=[entry()] * copies,
        addresses=[{"pk": 1}, {"pk": 2}] * copies,
    )
    assert collect_rows(
        discover_jobs()["psr"](cluster, folder), "consignments", "units_assigned"
    ) == [(1, 10 * copies**3)]
    assert collect_rows(
        discover_jobs()["faster_delivery"](cluster, folder), "con_count", "wk_s_qty"
    ) == [(1, 8 * copies**3)]
    assert collect_rows(
        discover_jobs()["fulfilment_sla"](cluster, folder),
        "con_total_1day",
        "con_pass_1day",
    ) == [(1, copies**4)]


@pytest.mark.parametrize(
    "name",
    [name for name, job in discover_jobs().items() if ".reports." in job.__module__],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(cluster, messy, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow",
        get_physical_plan(discover_jobs()[name](cluster, messy)),
    )

"""One-pass picking reports: whether the store picked every assigned unit of a consignment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, isnull

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import (
    ACTIVITY_TIME_COLUMNS,
    activity_time,
    is_active,
    is_ready_in_time,
)
from pickpace.functions.times import date_of
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import (
    with_codes,
    with_location,
    with_stores,
    with_fiscal_week,
)
from pickpace.operators.versions import get_latest_live
from pickpace.reports.order_lines import (
    build_order_line_results,
    net_unit_price,
    get_or_build_order_lines,
)
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view, publish_feed, get_stored_views

_FEED_NAME = "daily_picking_results"


def daily_picking_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish picking results per consignment and store, the input to the weekly picking report."""
    return publish_temp_view(_load_picking_results(spark, folder), _FEED_NAME)


def picking_onepass(spark: SparkSession, folder: str) -> DataFrame:
    """Publish weekly picking totals per store, delivery type and one-pass flag."""
    stored_views = get_stored_views(spark, folder, _FEED_NAME)
    picking_results = (
        stored_views[_FEED_NAME]
        if stored_views
        else publish_feed(_load_picking_results(spark, folder), _FEED_NAME, folder)
    )
    return publish_temp_view(build_picking_onepass(picking_results), "picking_onepass")


def build_daily_picking_results(
    extract: Extract,
    order_lines: DataFrame | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build one row per store and consignment picked, packed or cancelled in the date range.

    Consignments without entries and stores without a store number are excluded.
    """
    if order_lines is None:
        order_lines = build_order_line_results(extract)
    consignments = get_latest_live(
        extract.consignments,
        "con_pk",
        "con_no",
        "p_warehouse",
        "p_ofcorderdeliverytype",
        "ready_ts",
        "promise_ts",
        *ACTIVITY_TIME_COLUMNS,
    )
    activity_filter = (
        is_active(since or date.min, until)
        if since or until
        else activity_time().isNotNull()
    )
    joined_df = consignments.filter(activity_filter).join(
        _aggregate_entry_totals(extract, order_lines), "con_pk"
    )
    joined_df = with_location(
        with_stores(joined_df, extract).filter("store_no IS NOT NULL"),
        extract,
        "state",
        "state_abv",
    )
    return with_fiscal_week(
        with_codes(joined_df, extract, "ofc_type"), extract, "packed_ts"
    ).select(
        "con_pk",
        "store_no",
        "con_no",
        date_of(activity_time()).alias("activity_date"),
        "fy_pw",
        "state",
        "state_abv",
        "ofc_type",
        "c_onepass",
        to_flag(is_ready_in_time()).alias("cnc_sla_achieved_count"),
        to_flag(isnull("cancel_ts")).alias("con_count"),
        "day_p_qty",
        "day_s_qty",
        "day_net_sales",
    )


def build_picking_onepass(picking_results: DataFrame) -> DataFrame:
    """Aggregate ``daily_picking_results`` by week. Only ``count_con_no`` deduplicates by consignment number."""
    keys = ("fy_pw", "store_no", "state", "state_abv", "c_onepass")
    sum_columns = {
        "net_con_count": "con_count",
        "sum_unit_p_qty": "day_p_qty",
        "sum_unit_s_qty": "day_s_qty",
        "net_sales": "day_net_sales",
    }
    return (
        picking_results.groupBy(*keys, "ofc_type")
        .agg(
            F.sum("cnc_sla_achieved_count").alias("cnc_sla_achieved_count"),
            countDistinct("con_no").alias("count_con_no"),
            *(F.sum(source).alias(name) for name, source in sum_columns.items()),
        )
        .select(
            *keys, "cnc_sla_achieved_count", "count_con_no", "ofc_type", *sum_columns
        )
    )


def _load_picking_results(spark: SparkSession, folder: str) -> DataFrame:
    extract = Extract.open(spark, folder)
    return build_daily_picking_results(
        extract, get_or_build_order_lines(spark, folder, extract)
    )


def _aggregate_entry_totals(extract: Extract, order_lines: DataFrame) -> DataFrame:
    """Sum units and net sales per consignment, and flag whether every entry was picked in full."""
    prices = order_lines.groupBy("oren_pk").agg(
        F.sum(net_unit_price()).alias("net_price")
    )
    entries = get_latest_live(
        extract.entries,
        "entry_pk",
        "con_pk",
        "oren_pk",
        "units_assigned",
        "units_completed",
    )
    return (
        entries.join(prepare_for_skew_join(prices, "oren_pk"), "oren_pk", "left")
        .groupBy("con_pk")
        .agg(
            F.min(to_flag(col("units_completed") == col("units_assigned"))).alias(
                "c_onepass"
            ),
            F.sum("units_assigned").alias("day_p_qty"),
            F.sum("units_completed").alias("day_s_qty"),
            F.sum(col("units_completed") * col("net_price")).alias("day_net_sales"),
        )
    )

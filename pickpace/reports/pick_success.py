"""Pick success report: units completed versus units assigned per store, and the resulting net sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pickpace.functions.columns import coalesce_zero
from pickpace.functions.fulfilment import (
    ACTIVITY_TIME_COLUMNS,
    activity_time,
    credited_work_measures,
    is_active,
    is_fraud_cleared,
    is_started,
)
from pickpace.functions.times import date_of
from pickpace.operators.joins import join_weighted, prepare_for_skew_join
from pickpace.operators.lookups import (
    CODE_FOREIGN_KEYS,
    with_code_versions,
    with_location,
    with_stores,
    with_fiscal_week,
    with_week_rank,
)
from pickpace.operators.orders import has_order_columns, with_orders
from pickpace.operators.versions import filter_live
from pickpace.reports.order_lines import (
    build_order_line_results,
    net_unit_price,
    get_or_build_order_lines,
)
from pickpace.rules import CANCELLED_BY_CUSTOMER, REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view

# fy_pw is derived from the packing time and activity_ts from the last activity, so unpacked consignments have no week.
_DETAIL_GROUP_KEYS = (
    "fy_pw",
    "activity_ts",
    "store_no",
    "ofc_type",
    "status",
    "reject_reason",
)
_MEASURE_COLUMNS = ("units_assigned", "units_completed", "wk_net_sales")


def psr(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish consignments, units assigned, units completed and net sales per day, store and delivery type."""
    extract = Extract.open(spark, folder)
    return publish_temp_view(
        build_psr(
            extract,
            get_or_build_order_lines(spark, folder, extract, since, until),
            since,
            until,
        ),
        "psr",
    )


def psr_by_delivery_mode(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish the pick success report, additionally grouped by the order's delivery mode."""
    extract = Extract.open(spark, folder)
    order_lines = get_or_build_order_lines(spark, folder, extract, since, until)
    return publish_temp_view(
        build_psr(extract, order_lines, since, until, by_delivery_mode=True),
        "psr_by_delivery_mode",
    )


def psr_status_detail(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Return pick success by status and reject reason, to show which consignments the report zeroes out."""
    return build_psr_status_detail(
        Extract.open(spark, folder), since=since, until=until
    )


def build_psr(
    extract: Extract,
    order_lines: DataFrame | None = None,
    since: date = REPORTS_SINCE,
    until: date | None = None,
    *,
    by_delivery_mode: bool = False,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Build the report for activity in the date range. ``order_lines`` supplies prices and is built if omitted.

    If ``matched`` (the output of :func:`build_matched_consignments`) is provided, no order feeds are read.
    """
    order_code_columns = ["delivery_mode"] if by_delivery_mode else []
    picks = _get_credited_picks(
        extract, order_lines, since, until, *order_code_columns, matched=matched
    )
    return aggregate_daily_totals(picks, extract, *order_code_columns)


def build_psr_status_detail(
    extract: Extract,
    order_lines: DataFrame | None = None,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Build the report's measures per activity time, status and reject reason, before the daily rollup."""
    detail_totals = (
        _get_credited_picks(extract, order_lines, since, until)
        .groupBy(*_DETAIL_GROUP_KEYS)
        .agg(
            F.sum("consignments").alias("con_count"),
            F.sum("units_assigned").alias("wk_p_qty"),
            F.sum("units_completed").alias("wk_s_qty"),
            F.sum("wk_net_sales").alias("wk_net_sales"),
        )
    )
    return with_week_rank(detail_totals, extract).select(
        "fy_pw", "fyp_rank", *detail_totals.columns[1:]
    )


def compute_consignment_totals(
    extract: Extract,
    order_lines: DataFrame,
    consignments: DataFrame,
    *order_code_columns: str,
    only: Column | bool = True,
) -> DataFrame:
    """Sum units and net sales per consignment number, store, delivery type, status, reject reason and activity time.

    ``consignments`` must include ``status``. An entry is included if its order line and consignment belong to the same
    live order and that order satisfies ``only``. It is counted once per matching row combination (join fan-out).
    Unless ``consignments`` already has order columns, orders are joined after aggregating entries per consignment.
    """
    foreign_keys = (CODE_FOREIGN_KEYS[name] for name in order_code_columns)
    joined_df = _with_entry_totals(
        consignments, extract, order_lines, *foreign_keys, only=only
    )
    return aggregate_consignment_totals(
        _with_lookups(joined_df, extract), extract, *order_code_columns
    )


def build_matched_consignments(extract: Extract, order_lines: DataFrame) -> DataFrame:
    """Join live consignments to their stores, entry totals and order fraud flag and delivery mode, with a row weight.

    These joins are shared by the pick success report and the open work totals, and are independent of the date range.
    """
    order_columns = ("p_fraudulent", "p_deliverymode")
    joined_df = _with_lookups(
        _with_entry_totals(
            filter_live(extract.consignments), extract, order_lines, *order_columns
        ),
        extract,
    )
    lookup_columns = ("fy_pw", "store_no", "ofc_type", "reject_reason")
    return joined_df.select(
        "con_no",
        CODE_FOREIGN_KEYS["status"],
        *lookup_columns,
        *ACTIVITY_TIME_COLUMNS,
        *order_columns,
        *_MEASURE_COLUMNS,
        "weight",
    )


def aggregate_consignment_totals(
    matched: DataFrame, extract: Extract, *order_code_columns: str
) -> DataFrame:
    """Run the aggregation step of :func:`compute_consignment_totals` on rows with totals, lookups and ``status``."""
    enriched_df = with_code_versions(
        matched.withColumn("activity_ts", activity_time()), extract, *order_code_columns
    )
    weighted_sums = (
        expr(f"sum({name} * weight) AS {name}") for name in _MEASURE_COLUMNS
    )
    return enriched_df.groupBy("con_no", *_DETAIL_GROUP_KEYS, *order_code_columns).agg(
        *weighted_sums
    )


def get_started_consignments(
    extract: Extract, since: date = REPORTS_SINCE, until: date | None = None
) -> DataFrame:
    """Return live, started consignments with activity in the date range, including their ``status``."""
    return _filter_started(filter_live(extract.consignments), extract, since, until)


def apply_credit_rules(totals: DataFrame) -> DataFrame:
    """Zero out uncredited measures. Customer cancellations don't count against the store; sales are never zeroed."""
    return totals.withColumns(
        credited_work_measures(~col("reject_reason").eqNullSafe(CANCELLED_BY_CUSTOMER))
    )


def aggregate_daily_totals(
    totals: DataFrame, extract: Extract, *extra_keys: str
) -> DataFrame:
    """Sum ``consignments``, units and net sales per week, activity date, store and type, and add the store's state."""
    keys = ("store_no", "ofc_type", *extra_keys)
    measures = ("consignments", *_MEASURE_COLUMNS)
    daily_totals = totals.groupBy(
        "fy_pw", date_of("activity_ts").alias("fk_created_date"), *keys
    ).agg(*(F.sum(name).alias(name) for name in measures))
    return with_location(daily_totals, extract, "state", "state_abv").select(
        "fy_pw", "fk_created_date", "state", "state_abv", *keys, *measures
    )


def _filter_started(
    consignments: DataFrame, extract: Extract, since: date, until: date | None
) -> DataFrame:
    active_df = consignments.filter(is_active(since, until))
    return with_code_versions(active_df, extract, "status", live_only=True).filter(
        is_started()
    )


def _with_entry_totals(
    consignments: DataFrame,
    extract: Extract,
    order_lines: DataFrame,
    *order_columns: str,
    only: Column | bool = True,
) -> DataFrame:
    prices = order_lines.select(
        "ord_pk", "oren_pk", net_unit_price().alias("net_price")
    )
    entries = filter_live(extract.entries).join(prices, "oren_pk")
    entries = entries.withColumn(
        "wk_net_sales", coalesce_zero("units_completed") * col("net_price")
    )
    totals = entries.groupBy("con_pk", "ord_pk").agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
    if has_order_columns(consignments):
        consignments = with_orders(consignments, extract, *order_columns, only=only)
        return consignments.join(
            prepare_for_skew_join(totals, "con_pk"), ["con_pk", "ord_pk"]
        )
    return join_weighted(
        consignments,
        with_orders(totals, extract, *order_columns, only=only),
        ["con_pk", "ord_pk"],
    )


def _with_lookups(consignments: DataFrame, extract: Extract) -> DataFrame:
    """Add the store, delivery type, reject reason and fiscal week of packing."""
    enriched_df = with_code_versions(
        with_stores(consignments, extract), extract, "ofc_type", "reject_reason"
    )
    return with_fiscal_week(enriched_df, extract, "packed_ts")


def _get_credited_picks(
    extract: Extract,
    order_lines: DataFrame | None,
    since: date,
    until: date | None,
    *order_code_columns: str,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Return credited totals for started consignments of fraud-cleared orders, excluding null store numbers."""
    if matched is not None:
        totals = aggregate_consignment_totals(
            _filter_started(matched.filter(is_fraud_cleared()), extract, since, until),
            extract,
            *order_code_columns,
        )
    else:
        if order_lines is None:
            order_lines = build_order_line_results(extract, since, until)
        started_df = get_started_consignments(extract, since, until)
        totals = compute_consignment_totals(
            extract,
            order_lines,
            started_df,
            *order_code_columns,
            only=is_fraud_cleared(),
        )
    return apply_credit_rules(totals.filter("store_no IS NOT NULL"))

"""Report coverage audits that explain why a consignment appears in one report or fiscal week but not another."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    countDistinct,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    some,
)

from pickpace.functions.columns import first_matching_label, share_of_group_total
from pickpace.functions.fulfilment import (
    ACTIVITY_TIME_COLUMNS,
    activity_time,
    is_active,
    is_fraud_cleared,
    is_started,
)
from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_codes,
    with_fiscal_week,
)
from pickpace.operators.sampling import stratified_sample
from pickpace.operators.versions import get_latest_live, filter_live
from pickpace.reports.due_times import compute_due_time_outcomes
from pickpace.reports.open_work import (
    compute_open_consignment_totals,
    get_weighted_open_orders,
)
from pickpace.reports.order_lines import build_order_line_results
from pickpace.rules import AS_OF, DUE_TIMES_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import get_stored_views


def report_exclusion_funnel(
    spark: SparkSession, folder: str, *, since: date = DUE_TIMES_SINCE
) -> DataFrame:
    """Explain, per warehouse, why consignments are excluded from the due-time report."""
    return build_report_exclusion_funnel(Extract.open(spark, folder), since)


def open_reports_gap(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the consignments that appear in only one of the two open-order reports."""
    order_lines = get_stored_views(spark, folder, "order_line_results").get(
        "order_line_results"
    )
    return build_open_reports_gap(Extract.open(spark, folder), as_of, order_lines)


def week_attribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile weekly totals across reports that date consignments by order, packing or last activity time."""
    return build_week_attribution_shift(Extract.open(spark, folder))


def sla_validation_sample(
    spark: SparkSession, folder: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Reproducibly sample passed and failed consignments per store, for manual validation of the due-time report."""
    return build_sla_validation_sample(
        compute_due_time_outcomes(Extract.open(spark, folder)), size, seed
    )


def build_report_exclusion_funnel(
    extract: Extract, since: date = DUE_TIMES_SINCE
) -> DataFrame:
    """Count each consignment once, under the first report filter it fails, or as ``kept`` if it passes them all."""
    consignments_df = get_latest_live(
        extract.consignments,
        "con_pk",
        "ord_pk",
        "p_warehouse",
        "p_status",
        *ACTIVITY_TIME_COLUMNS,
    )
    has_entries_df = (
        filter_live(extract.entries)
        .selectExpr("con_pk", "true AS has_entries")
        .distinct()
    )
    orders_df = get_latest_live(extract.orders, "ord_pk", "p_fraudulent").withColumn(
        "has_order", lit(True)
    )
    has_store_df = count_store_paths(extract, "store_no").filter("store_no IS NOT NULL")
    has_store_df = has_store_df.selectExpr(
        "p_warehouse", "true AS has_store"
    ).distinct()
    outcome = first_matching_label(
        no_activity=isnull(activity_time()),
        too_early=~is_active(since).eqNullSafe(True),
        no_order=isnull("has_order"),
        unscreened=isnull("p_fraudulent"),
        fraud=~is_fraud_cleared(),
        no_status=isnull("status"),
        not_started=~is_started(),
        no_store=isnull("has_store"),
        no_entries=isnull("has_entries"),
    ).otherwise("kept")
    joined_df = (
        consignments_df.join(has_entries_df, "con_pk", "left")
        .join(prepare_for_skew_join(orders_df, "ord_pk"), "ord_pk", "left")
        .join(
            extract.broadcast_if_small(has_store_df, *STORE_PATH_TABLES),
            "p_warehouse",
            "left",
        )
    )
    return (
        with_codes(joined_df, extract, "status")
        .groupBy("p_warehouse", outcome.alias("outcome"))
        .agg(count("*").alias("consignments"))
        .withColumn("share", share_of_group_total("consignments", "p_warehouse"))
    )


def build_open_reports_gap(
    extract: Extract, as_of: datetime = AS_OF, order_lines: DataFrame | None = None
) -> DataFrame:
    """Return the consignments that appear in only one of the two open-order reports.

    ``order_has_results`` is false when the order is missing from the price feed, and therefore from the daily totals.
    """
    if order_lines is None:
        order_lines = build_order_line_results(extract)
    open_orders_df = get_weighted_open_orders(extract, as_of).selectExpr(
        "conno AS con_no", "true AS listed", "order_age"
    )
    open_totals_df = compute_open_consignment_totals(extract, order_lines).selectExpr(
        "con_no", "false AS listed"
    )
    unmatched_df = (
        union_all([open_orders_df, open_totals_df])
        .groupBy("con_no")
        .agg(
            some("listed").alias("ever"),
            every("listed").alias("always"),
            F.max("order_age").alias("order_age"),
        )
        .filter("ever = always")
        .selectExpr(
            "con_no",
            "if(always, 'open_orders', 'open_order_attributes') AS only_in",
            "order_age",
        )
    )
    priced_orders_df = order_lines.selectExpr("ord_pk", "true AS priced").distinct()
    return (
        filter_live(extract.consignments)
        .join(prepare_for_skew_join(unmatched_df, "con_no"), "con_no")
        .join(prepare_for_skew_join(priced_orders_df, "ord_pk"), "ord_pk", "left")
        .groupBy(*unmatched_df.columns)
        .agg(some(isnotnull("priced")).alias("order_has_results"))
    )


def build_week_attribution_shift(extract: Extract) -> DataFrame:
    """Count consignments by order, packing and activity week. Sum by one week column to get totals on that basis."""
    orders_df = get_latest_live(extract.orders, "ord_pk", "createdts")
    consignments_df = get_latest_live(
        extract.consignments, "con_pk", "ord_pk", *ACTIVITY_TIME_COLUMNS
    )
    consignments_df = consignments_df.join(
        prepare_for_skew_join(orders_df, "ord_pk"), "ord_pk"
    )
    week_timestamps = {
        "order_week": "createdts",
        "packed_week": "packed_ts",
        "activity_week": activity_time(),
    }
    for week_col, ts in week_timestamps.items():
        consignments_df = with_fiscal_week(consignments_df, extract, ts, label=week_col)
    return (
        consignments_df.groupBy(*week_timestamps)
        .agg(count("*").alias("consignments"), countDistinct("ord_pk").alias("orders"))
        .withColumn(
            "same_week",
            expr("(order_week = packed_week AND packed_week = activity_week) IS TRUE"),
        )
    )


def build_sla_validation_sample(
    outcomes_df: DataFrame, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample ``size`` consignment numbers per store and ``faster_delivery`` outcome. Weights sum to the population."""
    return stratified_sample(
        outcomes_df, ["store_no", "c_failed_fulfilment_sla"], "con_no", size, seed
    )

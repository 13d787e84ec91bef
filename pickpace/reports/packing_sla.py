"""Packing SLA for deliveries: consignments packed within one and two days, excluding public holidays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, countDistinct, expr, isnull

from pickpace.functions.columns import ColumnOrName, to_flag
from pickpace.functions.fulfilment import is_pickup, is_started
from pickpace.functions.times import (
    MINUTES_PER_DAY,
    minutes_between,
    timestamp_ntz_literal,
)
from pickpace.operators.joins import (
    MAX_BROADCAST_KEYS,
    collapse_to_weighted,
    expand_weighted,
    join_weighted,
    prepare_for_skew_join,
)
from pickpace.operators.lookups import (
    with_code_versions,
    with_location,
    with_stores,
    with_fiscal_week,
)
from pickpace.operators.orders import with_orders
from pickpace.operators.versions import filter_live
from pickpace.reports.holidays import build_consignment_holiday_counts
from pickpace.rules import AS_OF
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view, publish_feed, get_stored_views

_WEEK_COLUMNS = (
    "accounting_year",
    "accounting_month_number",
    "financial_week_in_period",
)


def fulfilment_sla(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish counts of deliveries packed within one and two days, per store and packing week."""
    extract = Extract.open(spark, folder)
    feed_name = "consignment_holiday_counts"
    stored_views = get_stored_views(spark, folder, feed_name, as_of=as_of)
    holiday_counts = (
        stored_views[feed_name]
        if stored_views
        else publish_feed(
            build_consignment_holiday_counts(extract, as_of), feed_name, folder
        )
    )
    return publish_temp_view(
        build_fulfilment_sla(extract, holiday_counts), "fulfilment_sla"
    )


def fulfilment_sla_detail(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return detail rows for auditing the report, with origin, destination, elapsed days and current age."""
    return build_fulfilment_sla_detail(Extract.open(spark, folder), as_of)


def build_fulfilment_sla(
    extract: Extract, holiday_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate SLA totals and pass counts per store and packing week.

    The total counts distinct consignment numbers while passes count joined rows, so passes can exceed the total.
    """
    if holiday_counts is None:
        holiday_counts = build_consignment_holiday_counts(extract)
    group_keys = (*_WEEK_COLUMNS, "fy_pw", "store_no", "store_name")
    weekly_totals = (
        with_fiscal_week(
            compute_delivery_sla_flags(extract, holiday_counts),
            extract,
            "packed_ts",
            *_WEEK_COLUMNS,
        )
        .groupBy(*group_keys)
        .agg(
            countDistinct("con_no").alias("con_total_1day"),
            expr("sum(pass_1day * weight) AS con_pass_1day"),
            expr("sum(pass_2day * weight) AS con_pass_2day"),
        )
    )
    return with_location(weekly_totals, extract, "state", "state_abv").select(
        *group_keys,
        "state",
        "state_abv",
        "con_total_1day",
        "con_pass_1day",
        "con_pass_2day",
    )


def build_fulfilment_sla_detail(extract: Extract, as_of: datetime = AS_OF) -> DataFrame:
    """Return one row per join match counted by the report, preserving duplicates."""
    deliveries = compute_delivery_sla_flags(
        extract, build_consignment_holiday_counts(extract, as_of), described=True
    )
    return expand_weighted(
        deliveries.select(
            "ord_no",
            col("createdts").alias("ord_date"),
            "con_no",
            col("sent_ts").alias("stw_date"),
            col("packed_ts").alias("con_packedts"),
            col("status").alias("con_status"),
            "store_no",
            "store_name",
            "from_state",
            col("p_district").alias("dest_state"),
            col("p_postalcode").alias("dest_postcode"),
            col("p_town").alias("dest_suburb"),
            "lifetime_count_ph",
            "fulfil_duration_elapsed",
            _working_days_until(timestamp_ntz_literal(as_of)).alias("current_age_days"),
            "pass_1day",
            "pass_2day",
            "weight",
        )
    )


def compute_delivery_sla_flags(
    extract: Extract, holiday_counts: DataFrame, *, described: bool = False
) -> DataFrame:
    """Return started, uncancelled deliveries as weighted rows with SLA pass flags.

    A delivery must match an order, a store and both the store and shipping addresses. Order and address detail
    columns are included only if ``described`` is true, since counting needs just the join keys.
    """
    order_columns = ("ord_no", "createdts") if described else ()
    destination_columns = ("p_district", "p_postalcode", "p_town") if described else ()
    addresses = filter_live(extract.table("addresses"))
    destinations = collapse_to_weighted(
        addresses, col("pk").alias("p_shippingaddress"), *destination_columns
    )

    deliveries = with_code_versions(
        filter_live(extract.consignments), extract, "status", "ofc_type"
    )
    deliveries = deliveries.filter(isnull("cancel_ts") & is_started() & ~is_pickup())
    deliveries = with_orders(deliveries, extract, *order_columns)
    deliveries = deliveries.join(
        prepare_for_skew_join(holiday_counts, "con_no"), "con_no"
    )
    deliveries = join_weighted(
        deliveries,
        prepare_for_skew_join(destinations, "p_shippingaddress"),
        "p_shippingaddress",
    )
    deliveries = with_stores(deliveries, extract, "store_name", "store_address")
    deliveries = join_weighted(
        deliveries, _get_store_addresses(extract, described), "store_address"
    )
    elapsed_days = col("fulfil_duration_elapsed")
    return deliveries.withColumn(
        "fulfil_duration_elapsed", _working_days_until("packed_ts")
    ).withColumns(
        {
            "pass_1day": to_flag(elapsed_days <= 1),
            "pass_2day": to_flag(elapsed_days <= 2),
        }
    )


def _get_store_addresses(extract: Extract, described: bool) -> DataFrame:
    """Return the small set of live store addresses, filtering out customer addresses before any shuffle."""
    store_address_keys = extract.lookup("pointofservice").selectExpr(
        "p_address AS store_address"
    )
    addresses = filter_live(extract.table("addresses")).selectExpr(
        "pk AS store_address", "p_district AS from_state"
    )
    store_addresses = addresses.join(
        extract.broadcast_if_small(store_address_keys, "pointofservice"),
        "store_address",
        "left_semi",
    )
    if not described:
        return extract.broadcast_if_small(
            collapse_to_weighted(store_addresses, "store_address"), "pointofservice"
        )
    # The store count bounds the addresses but not the states in their live versions, so count before broadcasting.
    address_states = collapse_to_weighted(
        store_addresses, "store_address", "from_state"
    )
    return (
        broadcast(address_states)
        if address_states.count() <= MAX_BROADCAST_KEYS
        else address_states
    )


def _working_days_until(end: ColumnOrName) -> Column:
    return minutes_between("sent_ts", end) / MINUTES_PER_DAY - col("lifetime_count_ph")

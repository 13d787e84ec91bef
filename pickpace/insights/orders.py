"""Order-level metrics: split shipment cost, on-time in-full (OTIF) fulfilment and cancelled value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr, when

from pickpace.functions.columns import to_flag, coalesce_zero
from pickpace.functions.fulfilment import is_pickup, is_reportable
from pickpace.functions.money import MONEY_TOTAL_TYPE, unit_price
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import with_codes, with_fiscal_week
from pickpace.operators.versions import get_latest_live, filter_live
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract


def split_shipment_cost(
    spark: SparkSession, folder: str, *, since: date = REPORTS_SINCE
) -> DataFrame:
    """Count orders by delivery mode and parcel count, with the delivery cost beyond their most expensive parcel."""
    return build_split_shipment_cost(Extract.open(spark, folder), since)


def order_on_time_in_full(
    spark: SparkSession, folder: str, *, since: date = REPORTS_SINCE
) -> DataFrame:
    """Count orders fulfilled on time and in full, per order week and delivery mode."""
    return build_order_on_time_in_full(Extract.open(spark, folder), since)


def cancelled_value_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancelled consignments per week and reason, with the value reallocated and the value lost."""
    return build_cancelled_value_by_reason(Extract.open(spark, folder))


def build_split_shipment_cost(
    extract: Extract, since: date = REPORTS_SINCE
) -> DataFrame:
    """Aggregate delivery costs, treating each uncancelled consignment as a parcel and a null price as 0."""
    price = coalesce_zero("p_shippitprice")
    order_costs = (
        _get_uncancelled_consignments(extract, "p_warehouse", "p_shippitprice")
        .groupBy("ord_pk")
        .agg(
            count("*").alias("parcels"),
            (F.min("p_warehouse") != F.max("p_warehouse")).alias("several_warehouses"),
            F.sum(price).alias("cost"),
            F.max(price).alias("dearest"),
        )
    )
    return (
        with_codes(
            _get_reportable_orders(extract, since).join(order_costs, "ord_pk"),
            extract,
            "delivery_mode",
        )
        .groupBy("delivery_mode", "parcels")
        .agg(
            count("*").alias("orders"),
            count_if("several_warehouses").alias("multi_warehouse_orders"),
            F.sum("cost").cast(MONEY_TOTAL_TYPE).alias("delivery_cost"),
            F.sum(col("cost") - col("dearest"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("extra_cost"),
        )
    )


def build_order_on_time_in_full(
    extract: Extract, since: date = REPORTS_SINCE
) -> DataFrame:
    """Count on-time and in-full orders per fiscal week and delivery mode.

    An order is in full if its own parcels contain every unit of every line. It is on time if it has at least one parcel
    and all of its parcels were completed by their promised time.
    """
    parcels = _get_uncancelled_consignments(
        extract, "p_ofcorderdeliverytype", "promise_ts", "packed_ts", "ready_ts"
    )
    completed_ts = when(is_pickup(), col("ready_ts")).otherwise(col("packed_ts"))
    on_time_flags = (
        with_codes(parcels, extract, "ofc_type")
        .groupBy("ord_pk")
        .agg((F.min(to_flag(completed_ts <= col("promise_ts"))) == 1).alias("on_time"))
    )
    picked_units = (
        get_latest_live(
            extract.entries, "entry_pk", "con_pk", "oren_pk", "units_completed"
        )
        .join(prepare_for_skew_join(parcels, "con_pk"), "con_pk")
        .groupBy("oren_pk", "ord_pk")
        .agg(F.sum("units_completed").alias("units_found"))
    )
    in_full_flags = (
        get_latest_live(extract.lines, "oren_pk", "ord_pk", "units_ordered")
        .filter("units_ordered > 0")
        .join(picked_units, ["oren_pk", "ord_pk"], "left")
        .groupBy("ord_pk")
        .agg(
            every(coalesce_zero("units_found") >= col("units_ordered")).alias("in_full")
        )
    )
    orders = (
        _get_reportable_orders(extract, since)
        .join(in_full_flags, "ord_pk")
        .join(on_time_flags, "ord_pk", "left")
    )
    return (
        with_fiscal_week(
            with_codes(orders, extract, "delivery_mode"), extract, "createdts"
        )
        .groupBy("fy_pw", "delivery_mode")
        .agg(
            count("*").alias("orders"),
            count_if("in_full").alias("in_full"),
            count_if("on_time").alias("on_time"),
            count_if(col("on_time") & col("in_full")).alias("on_time_in_full"),
        )
    )


def build_cancelled_value_by_reason(extract: Extract) -> DataFrame:
    """Sum assigned units at their line's unit price (before discount, with tax) per cancellation week and reason."""
    consignments = get_latest_live(
        extract.consignments, "con_pk", "cancel_ts", "p_rejectreason", "p_replaces"
    )
    replaced = consignments.selectExpr(
        "p_replaces AS con_pk", "true AS replaced"
    ).distinct()
    # Cancellations are rare. This filter is pushed down to the scan and prunes most entries before the join to lines.
    candidate_keys = (
        filter_live(extract.consignments)
        .filter("cancel_ts IS NOT NULL")
        .select("con_pk")
        .distinct()
    )
    lines = get_latest_live(extract.lines, "oren_pk", "units_ordered", "p_totalprice")
    consignment_values = (
        get_latest_live(
            extract.entries, "entry_pk", "con_pk", "oren_pk", "units_assigned"
        )
        .join(prepare_for_skew_join(candidate_keys, "con_pk"), "con_pk", "left_semi")
        .join(prepare_for_skew_join(lines, "oren_pk"), "oren_pk")
        .groupBy("con_pk")
        .agg(
            F.sum(
                col("units_assigned") * unit_price("p_totalprice", "units_ordered")
            ).alias("value")
        )
    )
    cancelled = consignments.filter("cancel_ts IS NOT NULL").join(
        replaced, "con_pk", "left"
    )
    cancelled = cancelled.join(consignment_values, "con_pk", "left").fillna(
        {"replaced": False, "value": 0.0}
    )
    return (
        with_fiscal_week(
            with_codes(cancelled, extract, "reject_reason"), extract, "cancel_ts"
        )
        .groupBy("fy_pw", "reject_reason")
        .agg(
            count("*").alias("consignments"),
            count_if("replaced").alias("replaced"),
            expr("sum(if(replaced, value, 0)) AS value_replaced"),
            expr("sum(if(replaced, 0, value)) AS value_lost"),
        )
    )


def _get_reportable_orders(extract: Extract, since: date) -> DataFrame:
    orders = get_latest_live(
        extract.orders,
        "ord_pk",
        "createdts",
        "p_fraudulent",
        "p_originalversion",
        "p_deliverymode",
    )
    return orders.filter(is_reportable(since))


def _get_uncancelled_consignments(extract: Extract, *columns: str) -> DataFrame:
    return get_latest_live(
        extract.consignments, "con_pk", "ord_pk", "cancel_ts", *columns
    ).filter("cancel_ts IS NULL")

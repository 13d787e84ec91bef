"""Store deadlines: time remaining on open consignments, and pickup performance by promise window."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from pickpace.functions.columns import safe_divide
from pickpace.functions.fulfilment import (
    is_fraud_cleared,
    is_pickup_outcome_known,
    is_open,
    is_original_order,
    is_pickup,
    is_ready_in_time,
)
from pickpace.functions.times import (
    MINUTES_PER_DAY,
    due_time,
    minutes_between,
    to_store_local_time,
    timestamp_ntz_literal,
    is_in_date_range,
)
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import with_codes, with_location, with_stores
from pickpace.operators.records import get_dispatched_consignments
from pickpace.operators.versions import get_latest_live
from pickpace.rules import AS_OF, CANCELLED, MIN_PROMISE_MINUTES, REPORTS_SINCE
from pickpace.sources.extract import Extract

# Lower bound of each promise window band, in minutes.
_PROMISE_BANDS = (0, MIN_PROMISE_MINUTES, 240, 720, MINUTES_PER_DAY)


def due_work_list(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List each store's unpacked consignments with the minutes left until they are due, to prioritise picking."""
    return build_due_work_list(Extract.open(spark, folder), as_of)


def pickup_promise_windows(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    since: date = REPORTS_SINCE,
) -> DataFrame:
    """Return on-time pickup rates per warehouse and promise window, including windows too short for the SLA report."""
    return build_pickup_promise_windows(Extract.open(spark, folder), as_of, since)


def build_due_work_list(extract: Extract, as_of: datetime = AS_OF) -> DataFrame:
    """Return one row per open, unpacked consignment and store with a non-null store number.

    ``minutes_left`` is negative when the consignment is overdue, and null when the store has no time zone.
    """
    pending = _get_valid_order_consignments(
        extract,
        "con_no",
        "p_status",
        "p_ofcorderdeliverytype",
        "packed_ts",
        "cancel_ts",
    )
    pending = with_codes(pending, extract, "status", "ofc_type")
    pending = pending.filter(
        is_open() & (col("status") != CANCELLED) & isnull("packed_ts")
    )
    return (
        with_location(
            with_stores(pending, extract).filter("store_no IS NOT NULL"),
            extract,
            "zone",
        )
        .withColumn("sent_local", to_store_local_time("sent_ts", "zone"))
        .withColumn("due_local", due_time("sent_local"))
        .withColumn(
            "minutes_left",
            minutes_between(
                to_store_local_time(timestamp_ntz_literal(as_of), "zone"), "due_local"
            ),
        )
        .select(
            "store_no",
            "con_pk",
            "con_no",
            "status",
            "ofc_type",
            "sent_local",
            "due_local",
            "minutes_left",
        )
    )


def build_pickup_promise_windows(
    extract: Extract, as_of: datetime = AS_OF, since: date = REPORTS_SINCE
) -> DataFrame:
    """Aggregate uncancelled pickups that are ready or overdue. Promises earlier than dispatch go in the first band."""
    pickups = _get_valid_order_consignments(
        extract,
        "p_status",
        "p_ofcorderdeliverytype",
        "promise_ts",
        "ready_ts",
        "cancel_ts",
    )
    pickups = pickups.filter("cancel_ts IS NULL AND promise_ts IS NOT NULL")
    band = greatest(
        lit(0), *(when(col("minutes") >= start, start) for start in _PROMISE_BANDS)
    )
    return (
        with_codes(pickups, extract, "status", "ofc_type")
        .filter(~col("status").eqNullSafe(CANCELLED))
        .filter(
            is_pickup()
            & is_in_date_range("sent_ts", since)
            & is_pickup_outcome_known(as_of)
        )
        .withColumn("minutes", minutes_between("sent_ts", "promise_ts"))
        .groupBy("p_warehouse", band.alias("from_minutes"))
        .agg(count("*").alias("promises"), count_if(is_ready_in_time()).alias("kept"))
        .withColumn("kept_rate", safe_divide("kept", "promises"))
    )


def _get_valid_order_consignments(extract: Extract, *columns: str) -> DataFrame:
    """Return dispatched consignments whose order is fraud-cleared and not an archived copy, as in the reports."""
    orders = get_latest_live(
        extract.orders, "ord_pk", "p_fraudulent", "p_originalversion"
    )
    orders = orders.filter(is_fraud_cleared() & is_original_order())
    return get_dispatched_consignments(extract, "ord_pk", *columns).join(
        prepare_for_skew_join(orders, "ord_pk"), "ord_pk", "left_semi"
    )

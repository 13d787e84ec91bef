"""Same- and next-business-day fulfilment SLA, evaluated in each store's local time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import (
    activity_time,
    credited_work_measures,
    is_active,
    is_fraud_cleared,
    is_started,
)
from pickpace.functions.times import (
    day_of_week,
    due_time,
    to_store_local_time,
    system_time,
)
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import (
    with_code_versions,
    with_location,
    with_stores,
    with_fiscal_week,
    with_week_rank,
)
from pickpace.operators.orders import with_orders
from pickpace.operators.scope import scope_to_activity
from pickpace.operators.versions import filter_live
from pickpace.rules import AS_OF, DUE_TIMES_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view


def faster_delivery(
    spark: SparkSession,
    folder: str,
    *,
    since: date = DUE_TIMES_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish each consignment's due time, units and cost per store, and whether the due time was missed."""
    return publish_temp_view(
        build_faster_delivery(Extract.open(spark, folder), since, until),
        "faster_delivery",
    )


def faster_delivery_last_10_days(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the daily operations view: :func:`faster_delivery` for activity from ten days before ``as_of`` onward."""
    since = system_time(as_of).date() - timedelta(days=10)
    extract = scope_to_activity(Extract.open(spark, folder), since)
    return publish_temp_view(
        build_faster_delivery(extract, since), "faster_delivery_last_10_days"
    )


def build_faster_delivery(
    extract: Extract, since: date = DUE_TIMES_SINCE, until: date | None = None
) -> DataFrame:
    """Build the report for activity in the date range, with its weeks ranked newest first."""
    outcomes = compute_due_time_outcomes(extract, since, until)
    return with_week_rank(outcomes, extract).select(
        *outcomes.columns[:2], "fyp_rank", *outcomes.columns[2:]
    )


def compute_due_time_outcomes(
    extract: Extract, since: date = DUE_TIMES_SINCE, until: date | None = None
) -> DataFrame:
    """Compute the report rows without the week rank.

    A consignment fails the SLA if it was cancelled (or, if not cancelled, packed) after its due time. One with a
    missing timestamp or no valid time zone is not flagged as failed. Store names come from the location lookup and
    are null when there is no match.
    """
    flagged_df = (
        _get_started_consignment_totals(extract, since, until)
        .withColumns(
            {
                "stw_tz_adj": to_store_local_time("sent_ts", "zone"),
                "packed_tz_adj": to_store_local_time("packed_ts", "zone"),
            }
        )
        .withColumn(
            "ended", coalesce(to_store_local_time("cancel_ts", "zone"), "packed_tz_adj")
        )
        .withColumn("failed", to_flag(col("ended") > due_time("stw_tz_adj")))
    )
    column_mapping = {
        "financial_year": "financial_year",
        "fy_pw": "fy_pw",
        "location_code": "store_no",
        "location_name": "store_name",
        "ord_no": "ord_no",
        "con_no": "con_no",
        "p_carrier": "carrier",
        "state_abv": "state",
        "sent_ts": "stw_date",
        "packed_ts": "packed_date",
        "promise_ts": "promise_date",
        "p_shippitprice": "con_delivery_cost",
        "ofc_type": "ofc_type",
    }
    aggregated_df = flagged_df.groupBy(
        *column_mapping, "status", "stw_tz_adj", "packed_tz_adj", "failed"
    ).agg(
        expr("sum(units_assigned * weight) AS units_assigned"),
        expr("sum(units_completed * weight) AS units_completed"),
    )
    measures = credited_work_measures()
    return aggregated_df.withColumnsRenamed(column_mapping).select(
        *column_mapping.values(),
        measures["consignments"].alias("con_count"),
        measures["units_assigned"].alias("wk_p_qty"),
        measures["units_completed"].alias("wk_s_qty"),
        "stw_tz_adj",
        "packed_tz_adj",
        day_of_week("stw_tz_adj").alias("day_of_wk"),
        due_time("stw_tz_adj").alias("tz_adj_due_ts"),
        col("failed").alias("c_failed_fulfilment_sla"),
    )


def _get_started_consignment_totals(
    extract: Extract, since: date, until: date | None
) -> DataFrame:
    """Return weighted, started consignments of fraud-cleared orders with unit totals, per non-null store number."""
    unit_totals = (
        filter_live(extract.entries)
        .groupBy("con_pk")
        .agg(
            F.sum("units_assigned").alias("units_assigned"),
            F.sum("units_completed").alias("units_completed"),
        )
    )
    consignments = filter_live(extract.consignments).filter(is_active(since, until))
    consignments = with_code_versions(
        consignments, extract, "status", live_only=True
    ).filter(is_started())
    consignments = with_orders(
        consignments.join(prepare_for_skew_join(unit_totals, "con_pk"), "con_pk"),
        extract,
        "ord_no",
        only=is_fraud_cleared(),
    )
    consignments = with_code_versions(
        with_stores(consignments, extract).filter("store_no IS NOT NULL"),
        extract,
        "ofc_type",
    )
    consignments = with_location(
        consignments, extract, "location_code", "location_name", "state_abv", "zone"
    )
    return with_fiscal_week(consignments, extract, activity_time(), "financial_year")

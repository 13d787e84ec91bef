"""Click-and-collect versus home delivery volumes per fiscal week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, countDistinct, isnull

from pickpace.functions.fulfilment import is_fraud_cleared, is_original_order
from pickpace.functions.times import is_coalesced_in_date_range
from pickpace.operators.lookups import with_code_versions, with_fiscal_week
from pickpace.operators.orders import with_orders
from pickpace.operators.versions import filter_live
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view

_ACTIVITY_TIME_COLUMNS = ("packed_ts", "picked_ts")


def delivery_mode_share(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish distinct order and consignment counts per fiscal week and delivery mode."""
    return publish_temp_view(
        build_delivery_mode_share(Extract.open(spark, folder), since, until),
        "delivery_mode_share",
    )


def build_delivery_mode_share(
    extract: Extract, since: date = REPORTS_SINCE, until: date | None = None
) -> DataFrame:
    """Compute exact distinct counts. An order with consignments packed in two different weeks counts in both."""
    return (
        worked_pairs(extract, since, until, "ord_no")
        .groupBy("fy_pw", "delivery_mode")
        .agg(
            countDistinct("ord_no").alias("count_ord_no"),
            countDistinct("con_no").alias("count_con_no"),
        )
        .select("fy_pw", "count_ord_no", "count_con_no", "delivery_mode")
    )


def worked_pairs(
    extract: Extract, since: date, until: date | None, *order_columns: str
) -> DataFrame:
    """Join fraud-cleared original orders to their uncancelled consignments, and add the fiscal week.

    The week is based on the packing time, falling back to the picking time. Each order-consignment pair appears under
    every current and historical code of the order's delivery mode.
    """
    consignments = filter_live(extract.consignments).filter(
        isnull("cancel_ts")
        & is_coalesced_in_date_range(_ACTIVITY_TIME_COLUMNS, since, until)
    )
    consignments = consignments.withColumn(
        "worked_ts", coalesce(*_ACTIVITY_TIME_COLUMNS)
    )
    order_consignments = with_orders(
        consignments,
        extract,
        "p_deliverymode",
        *order_columns,
        only=is_fraud_cleared() & is_original_order(),
    )
    order_consignments = order_consignments.select(
        "ord_pk", "con_no", "worked_ts", "p_deliverymode", *order_columns
    )
    return with_code_versions(
        with_fiscal_week(order_consignments, extract, "worked_ts"),
        extract,
        "delivery_mode",
    )

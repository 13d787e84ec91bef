"""Unit selling price per order line, used as the price feed for the picking reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pickpace.functions.fulfilment import is_active, is_original_order
from pickpace.functions.money import net_of_tax, unit_discount, unit_price
from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.operators.orders import has_order_columns, with_orders
from pickpace.operators.versions import filter_live
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view, publish_feed, get_stored_views

_VIEW_NAME = "order_line_results"


def order_line_results(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish the unit price and the share of the order's discount for every line with fulfilment activity."""
    return publish_temp_view(
        build_order_line_results(Extract.open(spark, folder), since, until), _VIEW_NAME
    )


def get_or_build_order_lines(
    spark: SparkSession,
    folder: str,
    extract: Extract,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Return the stored price feed if it exists, otherwise build and publish it.

    For a non-default date range, the feed is always built and is not published.
    """
    if (since, until) != (REPORTS_SINCE, None):
        return build_order_line_results(extract, since, until)
    if stored_views := get_stored_views(spark, folder, _VIEW_NAME):
        return stored_views[_VIEW_NAME]
    return publish_feed(build_order_line_results(extract), _VIEW_NAME, folder)


def build_order_line_results(
    extract: Extract, since: date = REPORTS_SINCE, until: date | None = None
) -> DataFrame:
    """Return the deduplicated live lines of original orders that have a consignment active in the date range.

    A line produces multiple rows only when the line, its order or its product has conflicting live versions.
    """
    orders = _get_active_orders(extract, since, until)
    lines = filter_live(extract.lines).select(
        "oren_pk", "ord_pk", "p_product", "units_ordered", "p_totalprice"
    )
    products = extract.lookup("products").selectExpr(
        "pk AS p_product", "trim(p_code) AS sku_no", "p_catalogversion"
    )
    return (
        lines.join(prepare_for_skew_join(orders, "ord_pk"), "ord_pk")
        .distinct()
        .join(
            extract.broadcast_if_small(products.distinct(), "products"),
            "p_product",
            "left",
        )
        .select(
            "ord_pk",
            "ord_no",
            "sku_no",
            col("p_catalogversion").alias("catalog_version"),
            "oren_pk",
            col("p_product").alias("oren_p_product"),
            unit_price("p_totalprice", "units_ordered").alias("adj_item_base_price"),
            col("units_ordered").alias("oren_p_quantity"),
            col("p_totaldiscounts").alias("ord_p_total_discounts"),
            col("p_subtotal").alias("ord_p_subtotal"),
            unit_discount(
                "p_totalprice", "units_ordered", "p_totaldiscounts", "p_subtotal"
            ).alias("discount_per_item"),
        )
    )


def net_unit_price() -> Column:
    """Return the unit price of a price feed row, net of discount and tax."""
    return net_of_tax(col("adj_item_base_price") - col("discount_per_item"))


def _get_active_orders(extract: Extract, since: date, until: date | None) -> DataFrame:
    """Return distinct order numbers and amounts for original orders with a consignment active in the date range."""
    order_columns = ("ord_no", "p_totaldiscounts", "p_subtotal")
    active_consignments = filter_live(extract.consignments).filter(
        is_active(since, until)
    )
    if has_order_columns(active_consignments):
        return (
            with_orders(
                active_consignments, extract, *order_columns, only=is_original_order()
            )
            .select("ord_pk", *order_columns)
            .distinct()
        )
    orders = (
        filter_live(extract.orders)
        .filter(is_original_order())
        .select("ord_pk", *order_columns)
    )
    # Deduplicate both sides in a single shuffle, then use a window function in place of a semi-join.
    flagged_df = union_all(
        [orders, active_consignments.selectExpr("ord_pk", "true AS active")]
    ).distinct()
    flagged_df = flagged_df.withColumn(
        "has_work", expr("some(active) OVER (PARTITION BY ord_pk)")
    )
    return flagged_df.filter("has_work AND active IS NULL").select(orders.columns)

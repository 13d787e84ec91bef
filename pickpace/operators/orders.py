"""Join consignments to orders, either per report or once for reports that are built together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from pickpace.operators.joins import (
    collapse_to_weighted,
    join_weighted,
    prepare_for_skew_join,
)
from pickpace.operators.versions import filter_live
from pickpace.sources.extract import Extract

# Columns the reports use to identify, filter and price an order.
_ORDER_COLUMNS = (
    "ord_no",
    "p_fraudulent",
    "p_originalversion",
    "p_totaldiscounts",
    "p_subtotal",
)

# Consignment columns that no report uses.
_EXCLUDED_COLUMNS = ("p_replaces", "modifiedts", "cir_loadedts")


def consignments_with_orders(extract: Extract, *extra_columns: str) -> DataFrame:
    """Left join live consignments to their orders, to be materialized once and replace the reports' consignments input.

    The join fans out only when an order has conflicting live rows. ``order_weight`` is the number of order rows that
    each result row represents, or null if no order matches.
    """
    orders = collapse_to_weighted(
        filter_live(extract.orders), "ord_pk", *_ORDER_COLUMNS, *extra_columns
    )
    orders = prepare_for_skew_join(
        orders.withColumnRenamed("weight", "order_weight"), "ord_pk"
    )
    return (
        filter_live(extract.consignments)
        .drop(*_EXCLUDED_COLUMNS)
        .join(orders, "ord_pk", "left")
    )


def has_order_columns(df: DataFrame) -> bool:
    """Return whether ``df`` was already joined to orders by :func:`consignments_with_orders`."""
    return "order_weight" in df.columns


def with_orders(
    df: DataFrame, extract: Extract, *columns: str, only: Column | bool = True
) -> DataFrame:
    """Add ``columns`` from the live order rows that satisfy ``only``, using a weighted inner join.

    Input that is already joined to orders is only filtered and reweighted, which avoids another scan and shuffle.
    """
    if has_order_columns(df):
        weight = "weight * order_weight" if "weight" in df.columns else "order_weight"
        return df.filter(isnotnull("order_weight") & only).withColumn(
            "weight", expr(weight)
        )
    orders = collapse_to_weighted(
        filter_live(extract.orders).filter(lit(only)), "ord_pk", *columns
    )
    return join_weighted(df, prepare_for_skew_join(orders, "ord_pk"), "ord_pk")

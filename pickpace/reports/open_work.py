"""Reports on open consignments, meaning those that are neither completed nor cancelled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from pickpace.functions.fulfilment import is_open
from pickpace.functions.times import timestamp_ntz_literal
from pickpace.operators.joins import (
    collapse_to_weighted,
    expand_weighted,
    join_weighted,
)
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_code_versions,
    with_location,
    with_fiscal_week,
)
from pickpace.operators.versions import filter_live
from pickpace.reports.order_lines import (
    build_order_line_results,
    get_or_build_order_lines,
)
from pickpace.reports.pick_success import (
    aggregate_daily_totals,
    aggregate_consignment_totals,
    compute_consignment_totals,
)
from pickpace.rules import AS_OF, OPEN_ORDERS_SINCE_YEAR
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view


def open_orders(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    since_year: int = OPEN_ORDERS_SINCE_YEAR,
) -> DataFrame:
    """Publish open consignments with their state, delivery type and order age in days."""
    return publish_temp_view(
        build_open_orders(Extract.open(spark, folder), as_of, since_year), "open_orders"
    )


def open_order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish open consignment and unit totals per day, store and delivery type."""
    extract = Extract.open(spark, folder)
    order_lines = get_or_build_order_lines(spark, folder, extract)
    return publish_temp_view(
        build_open_order_attributes(extract, order_lines), "open_order_attributes"
    )


def build_open_orders(
    extract: Extract, as_of: datetime = AS_OF, since_year: int = OPEN_ORDERS_SINCE_YEAR
) -> DataFrame:
    """Build the open orders report for orders from accounting year ``since_year`` onward.

    Joins to historical versions of codes and stores fan out into duplicate rows.
    """
    return expand_weighted(get_weighted_open_orders(extract, as_of, since_year))


def get_weighted_open_orders(
    extract: Extract, as_of: datetime = AS_OF, since_year: int = OPEN_ORDERS_SINCE_YEAR
) -> DataFrame:
    """Return the report rows before expansion by ``weight``, keeping consignments with no store or delivery type."""
    open_consignments = get_open_consignments_by_state(
        filter_live(extract.consignments), extract, since_year
    )
    open_consignments = with_code_versions(open_consignments, extract, "ofc_type")
    age_days = datediff(timestamp_ntz_literal(as_of), "createdts")
    return open_consignments.select(
        "fy_pw",
        "state",
        "state_abv",
        "ofc_type",
        age_days.alias("order_age"),
        col("con_no").alias("conno"),
        "weight",
    )


def get_open_consignments_by_state(
    consignments: DataFrame, extract: Extract, since_year: int = OPEN_ORDERS_SINCE_YEAR
) -> DataFrame:
    """Return the open ``consignments`` as weighted rows with order ``createdts``, order week and store state."""
    open_consignments = with_code_versions(consignments, extract, "status").filter(
        is_open()
    )
    orders = collapse_to_weighted(filter_live(extract.orders), "ord_pk", "createdts")
    joined_df = with_fiscal_week(
        join_weighted(open_consignments, orders, "ord_pk"),
        extract,
        "createdts",
        "accounting_year",
    )
    joined_df = joined_df.filter(col("accounting_year") >= since_year)
    store_paths = count_store_paths(extract, "store_no", live_only=False, partial=True)
    joined_df = join_weighted(
        joined_df,
        extract.broadcast_if_small(store_paths, *STORE_PATH_TABLES),
        "p_warehouse",
        "left",
    )
    return with_location(joined_df, extract, "state", "state_abv")


def build_open_order_attributes(
    extract: Extract,
    order_lines: DataFrame | None = None,
    *,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Build daily totals from the price feed, which excludes orders with no fulfilment activity yet.

    If ``matched`` (the output of :func:`build_matched_consignments`) is given, the feed is not read.
    """
    if matched is not None:
        consignment_totals = aggregate_consignment_totals(
            _filter_open(matched, extract), extract
        )
    else:
        consignment_totals = compute_open_consignment_totals(
            extract,
            build_order_line_results(extract) if order_lines is None else order_lines,
        )
    return aggregate_daily_totals(
        consignment_totals.withColumn("consignments", lit(1)), extract
    ).drop("wk_net_sales")


def compute_open_consignment_totals(
    extract: Extract, order_lines: DataFrame
) -> DataFrame:
    """Compute totals per open consignment number, including fraud orders and stores with no store number."""
    consignments = _filter_open(filter_live(extract.consignments), extract)
    return compute_consignment_totals(extract, order_lines, consignments)


def _filter_open(consignments: DataFrame, extract: Extract) -> DataFrame:
    return with_code_versions(consignments, extract, "status", live_only=True).filter(
        is_open()
    )

"""Order splits report: average number of consignments per order, by fiscal week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import countDistinct

from pickpace.functions.columns import safe_divide
from pickpace.functions.fulfilment import is_reportable
from pickpace.operators.lookups import week_rank, with_fiscal_week
from pickpace.operators.orders import has_order_columns
from pickpace.operators.versions import filter_live
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view

WEEK_COLUMNS = ("financial_year", "financial_week_in_year", "fy_pw")


def splits(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Publish consignments per order by order week, with weeks ranked newest first."""
    return publish_temp_view(
        build_splits(Extract.open(spark, folder), since, until), "splits"
    )


def build_splits(
    extract: Extract, since: date = REPORTS_SINCE, until: date | None = None
) -> DataFrame:
    """Build the splits report from live, fraud-cleared, original orders created in the date range."""
    orders = (
        extract.consignments
        if has_order_columns(extract.consignments)
        else filter_live(extract.orders)
    )
    return with_split_rank_and_ratio(
        count_splits(
            extract,
            with_order_week(orders.filter(is_reportable(since, until)), extract),
        )
    )


def with_order_week(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add ``WEEK_COLUMNS`` for the order date. Dates missing from the date dimension share a single null week."""
    return with_fiscal_week(
        orders, extract, "createdts", "financial_year", "financial_week_in_year"
    )


def count_splits(extract: Extract, orders: DataFrame) -> DataFrame:
    """Count distinct order numbers and consignment numbers per order week, over uncancelled consignments only.

    ``orders`` may already be joined to their consignments.
    """
    if has_order_columns(orders):
        joined_df = orders.filter("cancel_ts IS NULL")
    else:
        consignments = (
            filter_live(extract.consignments)
            .filter("cancel_ts IS NULL")
            .select("ord_pk", "con_no")
        )
        joined_df = consignments.join(
            orders.select("ord_pk", "ord_no", *WEEK_COLUMNS).distinct(), "ord_pk"
        )
    return joined_df.groupBy(*WEEK_COLUMNS).agg(
        countDistinct("ord_no").alias("ordno"), countDistinct("con_no").alias("conno")
    )


def with_split_rank_and_ratio(counts: DataFrame) -> DataFrame:
    """Add the week rank and the consignments-per-order ratio to the weekly counts."""
    return counts.select(
        *WEEK_COLUMNS,
        week_rank().alias("fyp_rank"),
        "ordno",
        "conno",
        safe_divide("conno", "ordno").alias("splits"),
    )

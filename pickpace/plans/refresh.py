"""Incremental refresh of the stored splits report, recomputing only the affected weeks."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from pickpace.functions.fulfilment import is_reportable
from pickpace.functions.times import is_in_date_range
from pickpace.operators.joins import filter_by_keys
from pickpace.operators.lookups import get_fiscal_calendar
from pickpace.operators.versions import filter_live
from pickpace.plans.arrivals import (
    filter_arrived_since,
    get_latest_arrival_time,
    get_high_watermark,
)
from pickpace.reports.splits import (
    WEEK_COLUMNS,
    count_splits,
    with_split_rank_and_ratio,
    with_order_week,
)
from pickpace.rules import REPORTS_SINCE, SPLITS_FIRST_LOAD
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy


def splits_incremental_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    first_load: date = SPLITS_FIRST_LOAD,
) -> DataFrame:
    """Recompute the weeks affected by new rows since the last run, and return the report with all weeks ranked.

    If ``output`` has no report yet, an initial load is first run on the rows that arrived before ``first_load``.
    """
    extract = Extract.open(spark, folder)
    table = StoredTable(
        spark,
        f"{output or new_scratch_path(spark, 'splits')}/weekly_splits",
        key=WEEK_COLUMNS,
    )
    if not table.exists:
        initial_extract = extract.loaded_before(
            first_load, "orders_all", "consignments"
        )
        table.replace(
            count_splits(initial_extract, _get_reportable_orders(initial_extract)),
            _compute_high_watermark(initial_extract, datetime.min),
        )
    refresh_splits(table, extract)
    return with_split_rank_and_ratio(table.read())


def refresh_splits(table: StoredTable, extract: Extract) -> None:
    """Upsert the counts of the affected weeks, deleting any week that is now empty.

    Distinct counts are not additive, so each affected week is recomputed in full.
    """
    watermark = get_high_watermark(table)
    with scratch_copy(
        table.spark, touched_weeks(extract, watermark), "touched-weeks"
    ) as weeks:
        table.upsert(
            recount_weeks(extract, weeks),
            _compute_high_watermark(extract, watermark),
            clear=weeks,
        )


def recount_weeks(extract: Extract, weeks: DataFrame) -> DataFrame:
    """Recompute split counts for ``weeks``, using only the orders created in them and those orders' consignments."""
    orders = _get_reportable_orders(extract).filter(_created_in_weeks(extract, weeks))
    consignments = filter_by_keys(
        extract.table("consignments"), orders.selectExpr("ord_pk AS p_order"), "p_order"
    )
    return count_splits(extract.replace(consignments=consignments), orders)


def touched_weeks(extract: Extract, watermark: datetime) -> DataFrame:
    """Return the weeks whose counts may be affected by rows that arrived at or after ``watermark``.

    A new version also supersedes an old one, so this covers every order that a changed consignment has ever belonged
    to, and every week in which any version of such an order is dated.
    """
    parent_order_keys = filter_by_keys(
        extract.consignments,
        filter_arrived_since(extract.consignments, watermark),
        "con_pk",
    ).select("ord_pk")
    affected_order_keys = parent_order_keys.union(
        filter_arrived_since(extract.orders, watermark).select("ord_pk")
    )
    return (
        with_order_week(
            filter_by_keys(extract.orders, affected_order_keys, "ord_pk"), extract
        )
        .select(*WEEK_COLUMNS)
        .distinct()
    )


def _created_in_weeks(extract: Extract, weeks: DataFrame) -> Column:
    """Build a filter for ``weeks`` from ``createdts`` ranges, which allows predicate pushdown.

    The null week matches every date that belongs to no other week.
    """
    target_weeks = set(weeks.select(*WEEK_COLUMNS).collect())
    null_week = (None,) * len(WEEK_COLUMNS)
    calendar = (
        get_fiscal_calendar(extract)
        .select("calendar_date", struct(*WEEK_COLUMNS))
        .dropna()
        .collect()
    )
    days = sorted(
        {
            day
            for day, week in calendar
            if (week in target_weeks) != (null_week in target_weeks)
        }
    )
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(days), lambda item: item[1].toordinal() - item[0]
        )
    ]
    in_ranges = reduce(
        or_,
        (is_in_date_range("createdts", dates[0], dates[-1]) for dates in date_ranges),
        lit(False),
    )
    return ~in_ranges if null_week in target_weeks else in_ranges


def _compute_high_watermark(extract: Extract, previous_watermark: datetime) -> str:
    """Return the latest arrival time of the slower feed, so that its late-arriving rows are not skipped."""
    return min(
        get_latest_arrival_time(feed, previous_watermark)
        for feed in (extract.orders, extract.consignments)
    ).isoformat()


def _get_reportable_orders(extract: Extract) -> DataFrame:
    return with_order_week(
        filter_live(extract.orders).filter(is_reportable(REPORTS_SINCE)), extract
    )

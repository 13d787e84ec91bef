"""Nightly job that builds and publishes all reports from a single extract."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pickpace.operators.joins import union_all
from pickpace.operators.orders import consignments_with_orders
from pickpace.reports.due_times import build_faster_delivery
from pickpace.reports.holidays import build_consignment_holiday_counts
from pickpace.reports.mode_share import build_delivery_mode_share
from pickpace.reports.open_work import build_open_order_attributes, build_open_orders
from pickpace.reports.order_lines import build_order_line_results
from pickpace.reports.packing_sla import build_fulfilment_sla
from pickpace.reports.pick_success import build_psr, build_matched_consignments
from pickpace.reports.picking import build_daily_picking_results, build_picking_onepass
from pickpace.reports.pickup_sla import build_cc_sla
from pickpace.reports.splits import build_splits
from pickpace.rules import AS_OF, DUE_TIMES_SINCE, REPORTS_SINCE
from pickpace.session import run_concurrently
from pickpace.sources.extract import Extract, validate_schemas
from pickpace.sources.stored import StoredTable
from pickpace.sources.views import (
    build_edition,
    publish_temp_view,
    publish_permanent_view,
)
from pickpace.sources.workspace import new_scratch_path, scratch_copy

REPORTS = (
    "cc_sla",
    "picking_onepass",
    "order_line_results",
    "psr",
    "psr_by_delivery_mode",
    "fulfilment_sla",
    "delivery_mode_share",
    "faster_delivery",
    "open_orders",
    "open_order_attributes",
    "splits",
)

# Optional sort column for each report's view.
REPORT_SORT_COLUMNS = {"cc_sla": "stw_date"}

# Intermediate tables that are stored and published as inputs to downstream reports.
_FEED_NAMES = ("consignment_holiday_counts", "daily_picking_results")

# These reports share the same join of four feeds, so it is computed once and reused.
_MATCHED_CONSIGNMENT_REPORTS = ("psr", "psr_by_delivery_mode", "open_order_attributes")


def publish_all_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    since: date | None = None,
    until: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Validate the input schemas, then store each report in ``<output>/<report>`` and publish it as a view of that name.

    If ``namespace`` is set, permanent views are also created in the catalog. ``since`` and ``until`` bound the price
    feed and the reports that accept a date range; without ``since``, each uses its default start date.

    Reports already stored for the same input files and dates are skipped, so an interrupted run can resume.
    Returns the row count and column names of each report.
    """
    validate_schemas(spark, folder)
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    output = output or new_scratch_path(spark, "reports")
    edition = build_edition(spark, folder, as_of, since, until)
    end_dates = dict.fromkeys((*REPORTS, *_FEED_NAMES), until)
    views = {}
    for name, table in store_reports(
        spark, Extract.open(spark, folder), output, edition, as_of, since, end_dates
    ).items():
        sort_col = REPORT_SORT_COLUMNS.get(name)
        if namespace:
            publish_permanent_view(table, f"{namespace}.{name}", sort_col)
        views[name] = publish_temp_view(
            table.read().orderBy(sort_col) if sort_col else table.read(), name, edition
        )
    return union_all(_summarize_report(name, views[name]) for name in REPORTS)


def store_reports(
    spark: SparkSession,
    extract: Extract,
    output: str,
    edition: dict,
    as_of: datetime,
    since: date | None = None,
    end_dates: Mapping[str, date | None] | None = None,
    reports: Collection[str] = REPORTS,
) -> dict[str, StoredTable]:
    """Write ``reports`` and all intermediate feeds to ``<output>/<name>``, skipping tables already at this ``edition``.

    ``end_dates`` maps table names to upper date bounds. Feeds are written before the reports that depend on them, and
    no views are published. Consignments are joined to orders once, in a scratch table that is deleted afterwards.
    """
    required = {*reports, *_FEED_NAMES, "order_line_results"}
    start = since or REPORTS_SINCE
    get_end_date = (end_dates or {}).get
    tables = {
        name: StoredTable(spark, f"{output}/{name}")
        for name in (*_FEED_NAMES, *REPORTS)
        if name in required
    }
    pending = {name for name, table in tables.items() if table.position != edition}
    if not pending:
        return tables

    def write_pending(**builders: Callable[[date | None], DataFrame]) -> None:
        names = [name for name in builders if name in pending]
        run_concurrently(
            spark,
            lambda name: tables[name].replace(
                builders[name](get_end_date(name)), edition
            ),
            names,
        )

    with scratch_copy(
        spark,
        consignments_with_orders(extract, "createdts", "p_deliverymode"),
        "with-orders",
    ) as joined_df:
        joined_extract = extract.replace(consignments=joined_df)
        write_pending(
            order_line_results=lambda until: build_order_line_results(
                joined_extract, start, until
            ),
            consignment_holiday_counts=lambda _: build_consignment_holiday_counts(
                joined_extract, as_of
            ),
            faster_delivery=lambda until: build_faster_delivery(
                joined_extract, since or DUE_TIMES_SINCE, until
            ),
            cc_sla=lambda until: build_cc_sla(joined_extract, as_of, start, until),
        )
        prices = tables["order_line_results"].read()
        dependents = pending.intersection(_MATCHED_CONSIGNMENT_REPORTS)
        ctx = (
            scratch_copy(
                spark, build_matched_consignments(joined_extract, prices), "matched"
            )
            if dependents
            else nullcontext()
        )
        with ctx as matched:
            build_pick_success = partial(
                build_psr, joined_extract, prices, start, matched=matched
            )
            write_pending(
                daily_picking_results=lambda until: build_daily_picking_results(
                    joined_extract, prices, since, until
                ),
                psr=build_pick_success,
                psr_by_delivery_mode=partial(build_pick_success, by_delivery_mode=True),
                open_order_attributes=lambda _: build_open_order_attributes(
                    joined_extract, matched=matched
                ),
                fulfilment_sla=lambda _: build_fulfilment_sla(
                    joined_extract, tables["consignment_holiday_counts"].read()
                ),
            )
        write_pending(
            picking_onepass=lambda _: build_picking_onepass(
                tables["daily_picking_results"].read()
            ),
            open_orders=lambda _: build_open_orders(extract, as_of),
            delivery_mode_share=lambda until: build_delivery_mode_share(
                joined_extract, start, until
            ),
            splits=lambda until: build_splits(joined_extract, start, until),
        )
    return tables


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    return report.select(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        lit(",".join(report.columns)).alias("column_names"),
    )

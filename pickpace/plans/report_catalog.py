"""Build the reports from catalog tables and publish them as catalog views for SQL users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from pickpace.operators.joins import union_all
from pickpace.plans.publish import REPORTS, REPORT_SORT_COLUMNS, store_reports
from pickpace.rules import AS_OF, CLOSED_PICKUPS_UNTIL, CLOSED_UNTIL
from pickpace.sources.extract import (
    Extract,
    catalog_namespaces,
    validate_schemas,
    register_folder,
)
from pickpace.sources.stored import StoredTable
from pickpace.sources.views import build_edition, publish_permanent_view

_ACTIVITY_BOUNDED_REPORTS = ("order_line_results", "psr", "psr_by_delivery_mode")


def publish_report_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    namespace: str = "reporting",
    as_of: datetime = AS_OF,
    since: date | None = None,
    until: date | None = CLOSED_UNTIL,
    sent_until: datetime | None = CLOSED_PICKUPS_UNTIL,
) -> DataFrame:
    """Publish the eleven reports as permanent views, and return control totals read from a separate session.

    Tables in a folder are first registered in the catalog in place. ``until`` is the last activity date for the price
    feed and the pick success reports, and ``sent_until`` is the latest sent time for the click-and-collect report.
    """
    input_namespaces = catalog_namespaces(folder) or register_folder(spark, folder)
    return publish_to_catalog(
        spark, input_namespaces, namespace, as_of, since, until, sent_until, output
    )


def publish_to_catalog(
    spark: SparkSession,
    input_namespaces: Sequence[str],
    namespace: str,
    as_of: datetime,
    since: date | None = None,
    until: date | None = None,
    sent_until: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read each table from the first of ``input_namespaces`` that contains it, and publish ``<namespace>.<report>``.

    Data is written to ``<output>/<namespace>``, or by default to the namespace's location, which persists as long as
    the views do. Views are replaced only after all reports are written, and views in other namespaces are unaffected.
    Without ``sent_until``, ``until`` also bounds the click-and-collect report. Returns the :func:`control_totals`.
    """
    if as_of is None:
        raise ValueError("the reports need the present time")
    source = f"catalog:{','.join(input_namespaces)}"
    validate_schemas(spark, source)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    output = (
        f"{output}/{namespace}"
        if output
        else spark.catalog.getDatabase(namespace).locationUri
    )
    until_by_report = {
        **dict.fromkeys(_ACTIVITY_BOUNDED_REPORTS, until),
        "cc_sla": sent_until or until,
    }
    edition = build_edition(spark, source, as_of, since, until)
    tables = store_reports(
        spark,
        Extract.open(spark, source),
        output,
        edition,
        as_of,
        since,
        until_by_report,
    )
    for name in REPORTS:
        publish_permanent_view(
            tables[name], f"{namespace}.{name}", REPORT_SORT_COLUMNS.get(name)
        )
    totals_table = StoredTable(spark, f"{output}/control_totals")
    totals_table.replace(control_totals(spark.newSession(), namespace), edition)
    return totals_table.read()


def control_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the position, row count, non-null count and sum (if numeric) of each column in each published report."""

    def compute_report_totals(name: str) -> DataFrame:
        report_df = spark.sql(f"SELECT * FROM {namespace}.{name}")
        column_totals = array(
            *(
                _column_totals(field, position)
                for position, field in enumerate(report_df.schema, 1)
            )
        )
        return report_df.agg(column_totals.alias("columns")).select(
            lit(name).alias("report"), inline("columns")
        )

    return union_all(map(compute_report_totals, REPORTS))


def _column_totals(field: StructField, position: int) -> Column:
    """Build a struct of control totals for one column.

    Integers and decimals are summed as maximum-precision decimals to avoid rounding and overflow.
    """
    value = (
        col(field.name)
        if isinstance(field.dataType, NumericType)
        else lit(None).cast("double")
    )
    if isinstance(field.dataType, (IntegralType, DecimalType)):
        value = value.cast(DecimalType(38, getattr(field.dataType, "scale", 0)))
    return struct(
        lit(field.name).alias("column_name"),
        lit(position).alias("column_position"),
        count("*").alias("row_count"),
        count(field.name).alias("non_null"),
        F.sum(value).cast("double").alias("total"),
    )

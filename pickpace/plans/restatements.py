"""Restate stored reports from a newer extract and record every altered row in a change log.

A newer extract can clear the current flag on rows of any age, so the reports are fully rebuilt. Only the report rows
are compared, and their count is bounded by the number of stores and days.

Each log commit records the report data folder it has processed as a checkpoint. If a run is interrupted, the next one
logs the diff between that folder and the current one before writing anything, so each change is logged exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct

from pickpace.functions.columns import first_matching_label
from pickpace.functions.times import timestamp_ntz_literal
from pickpace.operators.joins import union_all
from pickpace.plans.publish import store_reports
from pickpace.rules import AS_OF
from pickpace.session import run_concurrently
from pickpace.sources.extract import Extract, validate_schemas
from pickpace.sources.stored import StoredTable
from pickpace.sources.views import build_edition
from pickpace.sources.workspace import new_scratch_path

# Key columns for each report that has a row key.
REPORT_KEYS = {
    "cc_sla": ("fy_pw", "stw_date", "location_code"),
    "picking_onepass": ("fy_pw", "store_no", "c_onepass", "ofc_type"),
    "psr": ("fy_pw", "fk_created_date", "store_no", "ofc_type"),
    "psr_by_delivery_mode": (
        "fy_pw",
        "fk_created_date",
        "store_no",
        "ofc_type",
        "delivery_mode",
    ),
    "fulfilment_sla": ("fy_pw", "store_no", "store_name"),
    "delivery_mode_share": ("fy_pw", "delivery_mode"),
    "open_order_attributes": ("fy_pw", "fk_created_date", "store_no", "ofc_type"),
    "splits": ("financial_year", "financial_week_in_year", "fy_pw"),
}

# Each new week shifts the rank of all other weeks, which does not count as a restatement.
_IGNORED_COLUMNS = ("fyp_rank",)

# Floating-point sums depend on summation order, so differences up to this tolerance are ignored.
_TOLERANCE = 0.001


def restate_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the reports in ``output`` from this extract, and log each added, changed or removed row.

    Returns the change counts of the latest restatement per report and week. A report stored for the first time has no
    baseline to compare against, so all its rows count as unchanged.
    """
    validate_schemas(spark, folder)
    edition = build_edition(spark, folder, as_of, None, None)
    return restate(
        spark,
        Extract.open(spark, folder),
        output or new_scratch_path(spark, "reports"),
        edition,
    )


def store_baseline_reports(
    spark: SparkSession, extract: Extract, output: str, edition: dict
) -> None:
    """Store the baseline reports for restatement, unless every report already has a restatement log."""
    if not all(
        get_restatement_log(spark, output, report).exists for report in REPORT_KEYS
    ):
        _store_reports_and_log_changes(spark, extract, output, edition)


def restate(
    spark: SparkSession, extract: Extract, output: str, edition: dict
) -> DataFrame:
    """Run :func:`restate_reports` on an open extract. ``edition`` identifies the extract and supplies ``as_of``."""
    _store_reports_and_log_changes(spark, extract, output, edition)
    rows_and_changes = union_all(
        _read_rows_and_latest_changes(spark, output, report) for report in REPORT_KEYS
    )
    counts = {
        change: count_if(col("change") == change)
        for change in ("added", "removed", "changed")
    }
    counts["unchanged"] = (
        count_if(isnull("change")) - counts["added"] - counts["changed"]
    )
    return rows_and_changes.groupBy("report", "fy_pw").agg(
        *(count.alias(name) for name, count in counts.items())
    )


def get_restatement_log(spark: SparkSession, output: str, report: str) -> StoredTable:
    """Return a report's change log: :func:`diff_rows` output with each row's ``revision`` (from 1) and ``as_of``."""
    return StoredTable(spark, f"{output}/{report}_restatements")


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the key columns, the ``change`` type and the ``earlier`` and ``later`` values of each row that differs.

    Keys and values are compared null-safely. ``earlier`` is null for added rows and ``later`` is null for removed rows.
    """
    value_dtypes = {
        name: dtype for name, dtype in new_df.dtypes if name not in key_columns
    }

    def to_key_value_structs(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(
            struct(*key_columns).alias("key"), struct(*value_dtypes).alias(value_alias)
        )

    def has_changed(name: str) -> Column:
        before = col("earlier")[name]
        after = col("later")[name]
        not_equal = ~before.eqNullSafe(after)
        return (
            coalesce(F.abs(after - before) > _TOLERANCE, not_equal)
            if value_dtypes[name] == "double"
            else not_equal
        )

    any_changed = reduce(
        or_,
        (has_changed(name) for name in value_dtypes if name not in _IGNORED_COLUMNS),
    )
    change_type = first_matching_label(
        added=isnull("earlier"), removed=isnull("later"), changed=any_changed
    )
    joined_df = to_key_value_structs(old_df, "earlier").join(
        to_key_value_structs(new_df, "later"), "key", "full"
    )
    return joined_df.select(
        "key.*", change_type.alias("change"), "earlier", "later"
    ).filter("change IS NOT NULL")


def _store_reports_and_log_changes(
    spark: SparkSession, extract: Extract, output: str, edition: dict
) -> None:
    def log_pending_changes(report: str) -> None:
        _log_changes(
            StoredTable(spark, f"{output}/{report}"),
            get_restatement_log(spark, output, report),
            report,
        )

    run_concurrently(spark, log_pending_changes, REPORT_KEYS)
    store_reports(
        spark,
        extract,
        output,
        edition,
        datetime.fromisoformat(edition["as_of"]),
        reports=REPORT_KEYS,
    )
    run_concurrently(spark, log_pending_changes, REPORT_KEYS)


def _log_changes(table: StoredTable, log: StoredTable, report: str) -> None:
    """Append the changes since the log's last commit. A new log starts empty, with the current table as baseline."""
    if not table.exists or (
        log.exists and log.position["rows"] == basename(table.base_folder)
    ):
        return
    if log.exists:
        new_df = table.read()
        revision = log.position["revision"] + 1
        old_df = table.spark.read.schema(new_df.schema).parquet(
            f"{table.path}/{log.position['rows']}"
        )
    else:
        old_df = table.read().limit(0)
        new_df = table.read().limit(0)
        revision = 0
    audit_columns = {
        "revision": lit(revision),
        "as_of": timestamp_ntz_literal(datetime.fromisoformat(table.position["as_of"])),
    }
    changes = diff_rows(old_df, new_df, REPORT_KEYS[report]).withColumns(audit_columns)
    log.append(changes, {"revision": revision, "rows": basename(table.base_folder)})


def _read_rows_and_latest_changes(
    spark: SparkSession, output: str, report: str
) -> DataFrame:
    """Return the week and ``change`` of the latest revision's log entries and of all stored rows (null ``change``)."""
    log = get_restatement_log(spark, output, report)
    latest_changes = (
        log.read()
        .filter(col("revision") == log.position["revision"])
        .select("fy_pw", "change")
    )
    stored_rows = StoredTable(spark, f"{output}/{report}").read().select("fy_pw")
    return union_all([latest_changes, stored_rows]).withColumn("report", lit(report))

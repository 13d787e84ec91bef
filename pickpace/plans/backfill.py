"""Backfill a date range of the stored pick-success report to account for late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from pickpace.operators.scope import scope_to_activity
from pickpace.reports.pick_success import build_psr
from pickpace.rules import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    PSR_FIRST_LOAD,
    REPORTS_SINCE,
)
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path


def psr_period_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
    first_load: date = PSR_FIRST_LOAD,
) -> DataFrame:
    """Recompute the days from ``first_day`` through ``last_day`` and return the stored report.

    If ``output`` has no report yet, it is initialized from the consignment rows loaded before ``first_load``.
    """
    if first_day > last_day:
        raise ValueError("first_day is after last_day")
    extract = Extract.open(spark, folder)
    table = StoredTable(
        spark,
        f"{output or new_scratch_path(spark, 'backfill')}/psr_by_day",
        key=["fk_created_date"],
    )
    if not table.exists:
        report = build_psr(extract.loaded_before(first_load, "consignments"))
        table.replace(report.withColumn("backfilled", lit(False)))
    backfill_days(table, extract, first_day, last_day)
    return table.read()


def backfill_days(
    table: StoredTable, extract: Extract, first_day: date, last_day: date
) -> None:
    """Overwrite the date range in one commit, clearing days that no longer have rows. Other days are not read or written."""
    since = max(first_day, REPORTS_SINCE)
    recomputed = build_psr(
        scope_to_activity(extract, since, last_day), since=since, until=last_day
    )
    backfill_dates = table.spark.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(date_add(lit(first_day), col("id").cast("int")).alias("fk_created_date"))
    table.upsert(recomputed.withColumn("backfilled", lit(True)), clear=backfill_dates)

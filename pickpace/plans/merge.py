"""Maintain a current-state consignment table by incrementally merging new versions from the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pickpace.functions.times import system_time
from pickpace.operators.joins import make_key_filter
from pickpace.operators.versions import newest
from pickpace.plans.arrivals import (
    filter_arrived_since,
    get_latest_arrival_time,
    get_high_watermark,
)
from pickpace.rules import MERGE_BOUNDARIES
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path

_OUTPUT_COLUMNS = (
    "pk",
    "version_no",
    "p_code",
    "p_order",
    "p_warehouse",
    "p_status",
    "p_packeddate",
    "p_canceldate",
    "modifiedts",
)


def merge_consignment_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    borders: Sequence[date] = MERGE_BOUNDARIES,
) -> DataFrame:
    """Merge the feed into the stored table in batches split by arrival time at ``borders``, and return non-deleted rows.

    Boundaries at or before the table's high watermark, or after the feed's latest arrival time, are skipped.
    """
    extract = Extract.open(spark, folder)
    table = StoredTable(
        spark,
        f"{output or new_scratch_path(spark, 'merge')}/current_consignments",
        key=["pk"],
    )
    feed = extract.table("consignments")
    latest_arrival = get_latest_arrival_time(feed, get_high_watermark(table))
    for boundary in sorted(map(system_time, borders)):
        if get_high_watermark(table) < boundary <= latest_arrival:
            loaded_df = extract.loaded_before(boundary, "consignments").table(
                "consignments"
            )
            merge_versions(
                table,
                filter_arrived_since(loaded_df, get_high_watermark(table)),
                boundary.isoformat(),
            )
    merge_versions(
        table,
        filter_arrived_since(feed, get_high_watermark(table)),
        latest_arrival.isoformat(),
    )
    return table.read().filter("NOT cir_isdeleted").select(*_OUTPUT_COLUMNS)


def merge_versions(
    table: StoredTable, versions: DataFrame, position: Any = None
) -> None:
    """Upsert the highest version of each ``pk`` from a batch of any replicated table, if it is newer than the stored one.

    Deletions are stored as tombstones so that a late-arriving older version cannot restore a deleted record.
    """
    updates = newest(
        versions, "pk", *(name for name in versions.columns if name != "pk")
    )
    if table.exists:
        stored_versions = table.read(make_key_filter(versions, "pk")).selectExpr(
            "pk", "version_no AS held"
        )
        updates = (
            updates.join(stored_versions, "pk", "left")
            .filter("held IS NULL OR version_no > held")
            .drop("held")
        )
    table.upsert(updates, position)

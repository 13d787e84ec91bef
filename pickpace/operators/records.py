"""Cleaned base datasets shared by analyses and models: dispatched consignments, pick entries and status intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pickpace.operators.histories import compute_state_runs
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import with_codes
from pickpace.operators.versions import get_latest_live
from pickpace.sources.extract import Extract


def get_dispatched_consignments(extract: Extract, *columns: str) -> DataFrame:
    """Return the latest live consignments sent to a warehouse, with ``p_warehouse``, ``sent_ts`` and ``columns``."""
    consignments = get_latest_live(
        extract.consignments, "con_pk", "p_warehouse", "sent_ts", *columns
    )
    return consignments.filter("p_warehouse IS NOT NULL AND sent_ts IS NOT NULL")


def get_pick_entries(extract: Extract, *consignment_columns: str) -> DataFrame:
    """Return entries with their consignment's ``p_warehouse`` and ``consignment_columns``, using latest live versions.

    ``p_product`` and ``line_order`` come from the entry's order line and are null if no line matches.
    """
    consignments = get_latest_live(
        extract.consignments, "con_pk", "p_warehouse", *consignment_columns
    )
    lines = get_latest_live(
        extract.lines, "oren_pk", "p_product", "ord_pk"
    ).withColumnRenamed("ord_pk", "line_order")
    return (
        get_latest_live(
            extract.entries,
            "entry_pk",
            "con_pk",
            "oren_pk",
            "units_assigned",
            "units_completed",
        )
        .join(prepare_for_skew_join(consignments, "con_pk"), "con_pk")
        .join(prepare_for_skew_join(lines, "oren_pk"), "oren_pk", "left")
    )


def product_picks(extract: Extract, *consignment_columns: str) -> DataFrame:
    """Return the rows of :func:`get_pick_entries` with a non-null product and warehouse."""
    return get_pick_entries(extract, *consignment_columns).filter(
        "p_warehouse IS NOT NULL AND p_product IS NOT NULL"
    )


def build_status_intervals(extract: Extract, block_size: int | None) -> DataFrame:
    """Build one row per consignment status interval. A deletion closes an interval; re-entering a status opens a new one.

    ``block_size`` is the result of :func:`~pickpace.operators.histories.choose_block_size` for the consignments.
    """
    runs = compute_state_runs(
        extract.consignments,
        "con_pk",
        ["cir_isdeleted", "p_status"],
        ["p_warehouse"],
        block_size,
    )
    return with_codes(runs.filter("NOT cir_isdeleted"), extract, "status").select(
        "con_pk",
        "first_version",
        "p_warehouse",
        "status",
        "valid_from",
        "valid_to",
        "versions",
    )

"""Filter an extract to the rows needed for a report over a short date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pickpace.functions.fulfilment import is_active
from pickpace.operators.joins import filter_by_keys
from pickpace.operators.versions import filter_live
from pickpace.sources.extract import Extract

# Maps each feed to its join keys: (feed column, consignment column).
_SCOPE_JOIN_KEYS = {
    "orders_all": ("pk", "ord_pk"),
    "orderentries": ("p_order", "ord_pk"),
    "consignmententries": ("p_consignment", "con_pk"),
}


def scope_to_consignments(extract: Extract, consignments: DataFrame) -> Extract:
    """Restrict the extract's entries, orders and order lines to those related to ``consignments``, regardless of age.

    These feeds have no timestamp a report could filter on, so they would otherwise be grouped and shuffled in full.
    """

    def read_table(table: str) -> DataFrame:
        if table not in _SCOPE_JOIN_KEYS:
            return extract.table(table)
        feed_key, consignment_key = _SCOPE_JOIN_KEYS[table]
        return filter_by_keys(
            extract.table(table),
            consignments.selectExpr(f"{consignment_key} AS {feed_key}"),
            feed_key,
        )

    return Extract(read_table, extract.broadcast_limit)


def scope_to_activity(
    extract: Extract, since: date, until: date | None = None
) -> Extract:
    """Apply :func:`scope_to_consignments` using the live consignments with activity in the date range."""
    return scope_to_consignments(
        extract, filter_live(extract.consignments).filter(is_active(since, until))
    )

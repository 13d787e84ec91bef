"""Select the live or latest versions of replicated records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def is_live() -> Column:
    """Return a predicate for rows flagged as current and not deleted."""
    return expr("cir_iscurrent AND NOT cir_isdeleted")


def filter_live(rows: DataFrame) -> DataFrame:
    """Filter to live rows. The source flags are not always correct, so a record may have zero or multiple live rows."""
    return rows.filter(is_live())


def latest_value_aggs(*columns: str) -> list[Column]:
    """Build aggregate expressions that take each column from the highest version in the group.

    Rows with the same key and version are duplicates, so ties cannot mix values from different versions.
    """
    return [expr(f"max_by({name}, version_no) AS {name}") for name in columns]


def newest(rows: DataFrame, key: str, *columns: str, **extra_aggs: Column) -> DataFrame:
    """Deduplicate by ``key``, taking ``columns`` from the highest version regardless of flags. Supports streaming.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    ``extra_aggs`` are computed over all of the key's rows.
    """
    # A join adds this null filter to one side only. Applying it here lets both sides of a self-join reuse one shuffle.
    grouped = rows.filter(f"{key} IS NOT NULL").groupBy(key)
    aliased_aggs = [agg.alias(name) for name, agg in extra_aggs.items()]
    if not any(dtype == "string" for name, dtype in rows.dtypes if name in columns):
        return grouped.agg(*latest_value_aggs(*columns), *aliased_aggs)
    # String columns force sort-based aggregation, where one max_by over a struct is cheaper than one per column.
    latest_struct = expr(f"max_by(struct({', '.join(columns)}), version_no) AS newest")
    return grouped.agg(latest_struct, *aliased_aggs).select(
        key, "newest.*", *extra_aggs
    )


def get_latest_live(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the highest live version of each key. Keys with no live row are dropped."""
    return newest(filter_live(rows), key, *columns)

"""Lookup joins for codes, fiscal weeks, stores and locations.

Each lookup is reduced separately and then broadcast if its source tables are small. This avoids shuffling the order
feeds on low-cardinality keys such as status or warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_first,
    find_in_set,
    lit,
    when,
)

from pickpace.functions.columns import ColumnOrName
from pickpace.functions.fiscal import week_label
from pickpace.functions.times import date_of
from pickpace.operators.joins import collapse_to_weighted, join_null_safe, join_weighted
from pickpace.operators.versions import get_latest_live, filter_live
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

# Maps each code name to its foreign key column.
CODE_FOREIGN_KEYS = {
    "status": "p_status",
    "ofc_type": "p_ofcorderdeliverytype",
    "reject_reason": "p_rejectreason",
    "delivery_mode": "p_deliverymode",
}

STORE_PATH_TABLES = ("warehouses", "pos2warehouserel", "pointofservice")

_STORE_COLUMNS = {
    "store_no": "p_storenumber",
    "store_name": "p_name",
    "store_address": "p_address",
}
_LOCATION_COLUMNS = {"state": "state_name", "state_abv": "store_located_state_code"}


def with_codes(df: DataFrame, extract: Extract, *code_names: str) -> DataFrame:
    """Add the latest live value of each named code, or null if unmatched. Preserves the row count."""
    codes = get_latest_live(extract.lookup("enumerationvalues"), "pk", "code")
    codes = extract.broadcast_if_small(codes, "enumerationvalues")
    for name in code_names:
        df = df.join(
            codes.toDF(CODE_FOREIGN_KEYS[name], name), CODE_FOREIGN_KEYS[name], "left"
        )
    return df


def with_code_versions(
    df: DataFrame, extract: Extract, *code_names: str, live_only: bool = False
) -> DataFrame:
    """Left join every version of the named codes. Versions with the same value are counted in the row's weight.

    Unless ``live_only``, old and deleted versions match too, which is how the reports count types, reasons and modes.
    """
    versions = extract.lookup("enumerationvalues")
    codes = collapse_to_weighted(
        filter_live(versions) if live_only else versions, "pk", "code"
    )
    codes = extract.broadcast_if_small(codes, "enumerationvalues")
    for name in code_names:
        df = join_weighted(
            df,
            codes.toDF(CODE_FOREIGN_KEYS[name], name, "weight"),
            CODE_FOREIGN_KEYS[name],
            "left",
        )
    return df


def get_fiscal_calendar(extract: Extract) -> DataFrame:
    """Return the date dimension with each day's fiscal week label as ``fy_pw``."""
    label = week_label(
        "accounting_year", "accounting_month_number", "financial_week_in_period"
    )
    return extract.lookup("dim_date").withColumn("fy_pw", label)


def with_fiscal_week(
    df: DataFrame,
    extract: Extract,
    time_col: ColumnOrName,
    *columns: str,
    label: str = "fy_pw",
) -> DataFrame:
    """Add the fiscal week label for ``time_col`` and any extra calendar ``columns``; null for dates not in the calendar."""
    calendar = get_fiscal_calendar(extract).selectExpr(
        "calendar_date", f"fy_pw AS {label}", *columns
    )
    same_day = date_of(time_col) == col("calendar_date")
    return df.join(
        extract.broadcast_if_small(calendar, "dim_date"), same_day, "left"
    ).drop("calendar_date")


def with_week_rank(df: DataFrame, extract: Extract) -> DataFrame:
    """Add ``fyp_rank`` to a DataFrame of any size. Only the distinct weeks are sorted, and the calendar bounds their count.

    The input is read twice, so it is eagerly materialized to the shared folder.
    """
    df = materialize(df, "listing")
    ranks = df.select("fy_pw").distinct().withColumn("fyp_rank", week_rank())
    return join_null_safe(
        df, extract.broadcast_if_small(ranks, "dim_date"), ["fy_pw"], "left"
    )


def week_rank() -> Column:
    """Dense-rank ``fy_pw`` descending, nulls first. The window is unpartitioned, so use only with one row per week."""
    return dense_rank().over(Window.orderBy(desc_nulls_first("fy_pw")))


def count_store_paths(
    extract: Extract, *columns: str, live_only: bool = True, partial: bool = False
) -> DataFrame:
    """Count the warehouse-link-store join paths per ``p_warehouse`` and distinct value of ``columns``.

    ``columns`` may include ``store_no``, ``store_name`` and ``store_address``; the count is returned as ``weight``.
    With ``partial``, paths with no matching link or store are also counted, with null store columns.
    """
    warehouses, links, stores = (
        filter_live(extract.lookup(table)) if live_only else extract.lookup(table)
        for table in STORE_PATH_TABLES
    )
    links = collapse_to_weighted(links, "targetpk", "sourcepk").toDF(
        "p_warehouse", "store_pk", "weight"
    )
    stores = collapse_to_weighted(
        stores, "pk", *(_STORE_COLUMNS[name] for name in columns)
    ).toDF("store_pk", *columns, "weight")
    paths = collapse_to_weighted(warehouses, "pk").toDF("p_warehouse", "weight")
    for lookup_df, join_key in ((links, "p_warehouse"), (stores, "store_pk")):
        lookup_df = extract.broadcast_if_small(lookup_df, *STORE_PATH_TABLES)
        paths = join_weighted(
            paths, lookup_df, join_key, "left" if partial else "inner"
        )
    return collapse_to_weighted(paths, "p_warehouse", *columns)


def with_stores(df: DataFrame, extract: Extract, *columns: str) -> DataFrame:
    """Add ``store_no`` and ``columns`` for each live store path of the row's warehouse. Unmatched rows are dropped."""
    paths = extract.broadcast_if_small(
        count_store_paths(extract, "store_no", *columns), *STORE_PATH_TABLES
    )
    return join_weighted(df, paths, "p_warehouse")


def with_location(df: DataFrame, extract: Extract, *columns: str) -> DataFrame:
    """Left join ``columns`` from the location dimension on ``store_no``.

    ``columns`` may also include the derived ``state``, ``state_abv`` and ``zone`` (the time zone, or null if invalid).
    """
    locations = extract.lookup("dim_location")
    if "zone" in columns:
        locations = locations.withColumn(
            "zone",
            _valid_timezone_or_null(locations.sparkSession, col("location_timezone")),
        )
    select_exprs = (
        f"{_LOCATION_COLUMNS.get(name, name)} AS {name}" for name in columns
    )
    locations = locations.selectExpr("location_code AS store_no", *select_exprs)
    return df.join(
        extract.broadcast_if_small(locations, "dim_location"), "store_no", "left"
    )


def _valid_timezone_or_null(spark: SparkSession, zone_id: Column) -> Column:
    """Return ``zone_id`` if the JVM recognizes it, else null. A single unknown time zone would otherwise fail the job."""
    java = spark._jvm.java
    valid_zone_ids = java.lang.String.join(
        ",", java.util.TreeSet(java.time.ZoneId.getAvailableZoneIds())
    )
    return when(find_in_set(zone_id, lit(valid_zone_ids)) > 0, zone_id)

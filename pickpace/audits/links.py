"""Referential integrity and join cardinality audits: whether each foreign key matches zero, one or many rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from pickpace.functions.columns import coalesce_zero
from pickpace.operators.joins import collapse_to_weighted, union_all
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_location,
)
from pickpace.operators.versions import is_live, get_latest_live, filter_live
from pickpace.sources.extract import Extract
from pickpace.sources.schemas import VERSIONED_TABLES

# Foreign keys that the reports join on, as {table: {column: referenced table}}.
_FOREIGN_KEYS = {
    "orderentries": {"p_order": "orders_all", "p_product": "products"},
    "consignments": {
        "p_order": "orders_all",
        "p_warehouse": "warehouses",
        "p_status": "enumerationvalues",
        "p_shippingaddress": "addresses",
    },
    "consignmententries": {
        "p_consignment": "consignments",
        "p_orderentry": "orderentries",
    },
}

# Lookups that at least one report joins without a version filter, as {table: {lookup name: join key}}.
_LOOKUPS = {
    "consignments": {
        "status": "p_status",
        "type": "p_ofcorderdeliverytype",
        "reason": "p_rejectreason",
        "store_path": "p_warehouse",
    },
    "orders_all": {"mode": "p_deliverymode"},
    "orderentries": {"product": "p_product"},
}


def store_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve warehouses to stores, to show how many consignments map to zero, one or multiple stores."""
    return build_store_bridge(Extract.open(spark, folder))


def lookup_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the join fan-out that each lookup causes in the reports when old versions are not filtered out."""
    return build_lookup_fanout_audit(Extract.open(spark, folder))


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the reports' foreign keys, distinguishing null keys, missing rows and rows that are no longer live."""
    return build_orphan_reference_audit(Extract.open(spark, folder))


def build_store_bridge(extract: Extract) -> DataFrame:
    """Return one row per warehouse in use and live mapped store. Unmapped warehouses get a null ``store_no``."""
    consignment_counts_df = (
        get_latest_live(extract.consignments, "con_pk", "p_warehouse")
        .groupBy("p_warehouse")
        .count()
    )
    store_paths_df = extract.broadcast_if_small(
        count_store_paths(extract, "store_no"), *STORE_PATH_TABLES
    )
    return with_location(
        consignment_counts_df.join(store_paths_df, "p_warehouse", "left"),
        extract,
        "state_abv",
        "location_timezone",
    ).select(
        "p_warehouse",
        "store_no",
        coalesce_zero("weight").alias("live_paths"),
        count("store_no")
        .over(Window.partitionBy("p_warehouse"))
        .alias("stores_of_warehouse"),
        "state_abv",
        "location_timezone",
        col("count").alias("consignments"),
    )


def build_lookup_fanout_audit(extract: Extract) -> DataFrame:
    """Compute each lookup join's output row count from per-key counts, without materializing the join."""
    source_dfs = [
        _unpivot_foreign_keys(
            collapse_to_weighted(
                filter_live(extract.table(table)), *join_keys.values()
            ),
            join_keys,
            "weight",
        )
        for table, join_keys in _LOOKUPS.items()
    ]
    store_path_exprs = ("'store_path' AS link", "p_warehouse AS key")
    target_dfs = [
        _count_rows_per_key(
            extract, "enumerationvalues", ("status", "type", "reason", "mode")
        ),
        _count_rows_per_key(extract, "products", ("product",)),
        count_store_paths(extract, live_only=False).selectExpr(
            *store_path_exprs, "weight AS any_rows"
        ),
        count_store_paths(extract).selectExpr(*store_path_exprs, "weight AS live_rows"),
    ]
    lookup_names = [name for join_keys in _LOOKUPS.values() for name in join_keys]
    return (
        _aggregate_key_counts(source_dfs + target_dfs, lookup_names)
        .groupBy(col("link").alias("lookup"))
        .agg(
            expr("sum(weight) AS base_rows"),
            expr("sum(if(any_rows = 0, weight, 0)) AS unmatched_rows"),
            expr("sum(if(any_rows > 1, weight, 0)) AS multiplied_rows"),
            expr("sum(weight * greatest(any_rows, 1)) AS rows_any_version"),
            expr("sum(weight * greatest(live_rows, 1)) AS rows_live_only"),
        )
    )


def build_orphan_reference_audit(extract: Extract) -> DataFrame:
    """Return one row per foreign key, counting its table's latest live rows by how the reference resolves."""
    count_dfs, links_by_target = [], {}
    for table, foreign_keys in _FOREIGN_KEYS.items():
        key_cols_by_link = {f"{table}.{key_col}": key_col for key_col in foreign_keys}
        latest_df = get_latest_live(extract.table(table), "pk", *foreign_keys)
        count_dfs.append(
            _unpivot_foreign_keys(latest_df, key_cols_by_link).withColumn(
                "weight", lit(1)
            )
        )
        for link, key_col in key_cols_by_link.items():
            links_by_target.setdefault(foreign_keys[key_col], []).append(link)
    count_dfs += [
        _count_rows_per_key(extract, table, links)
        for table, links in links_by_target.items()
    ]
    is_missing = "key IS NOT NULL AND any_rows = 0"
    return (
        _aggregate_key_counts(
            count_dfs, [link for links in links_by_target.values() for link in links]
        )
        .groupBy("link")
        .agg(
            expr("sum(weight) AS checked"),
            expr("sum(if(key IS NULL, weight, 0)) AS null_links"),
            expr(f"sum(if({is_missing}, weight, 0)) AS missing"),
            expr("sum(if(any_rows > 0 AND live_rows = 0, weight, 0)) AS not_live"),
            expr("sum(if(live_rows > 0, weight, 0)) AS resolved"),
            expr(f"count_if({is_missing}) AS missing_keys"),
        )
    )


def _unpivot_foreign_keys(
    df: DataFrame, key_cols_by_link: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the foreign key columns into one (``link``, ``key``) row per input row and foreign key."""
    stack_args = ", ".join(
        f"'{link}', {key_col}" for link, key_col in key_cols_by_link.items()
    )
    return df.selectExpr(
        f"stack({len(key_cols_by_link)}, {stack_args}) AS (link, key)",
        *passthrough_cols,
    )


def _count_rows_per_key(
    extract: Extract, table: str, links: Iterable[str]
) -> DataFrame:
    """Emit row counters for each row of a referenced table, once per link. All rows of unversioned tables are live."""
    is_live_row = is_live() if table in VERSIONED_TABLES else lit(True)
    return extract.table(table).select(
        explode(lit(list(links))).alias("link"),
        col("pk").alias("key"),
        lit(1).alias("any_rows"),
        is_live_row.cast("int").alias("live_rows"),
    )


def _aggregate_key_counts(count_dfs: list[DataFrame], links: list[str]) -> DataFrame:
    """Count referencing rows, referenced rows and live referenced rows per link and key.

    Both sides are unioned and aggregated instead of joined, so hot keys are partially aggregated before the shuffle.
    Every link gets a row, even if it has no data.
    """
    all_links_df = (
        count_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(explode(lit(links)).alias("link"))
    )
    agg_exprs = (
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("weight", "any_rows", "live_rows")
    )
    return union_all([*count_dfs, all_links_df]).groupBy("link", "key").agg(*agg_exprs)

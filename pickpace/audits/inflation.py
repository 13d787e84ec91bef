"""Overcounting in the published pick-success figures caused by duplicate rows, stale versions and shared warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pickpace.functions.columns import coalesce_zero
from pickpace.functions.fulfilment import is_fraud_cleared, is_original_order
from pickpace.functions.money import net_of_tax, unit_discount, unit_price
from pickpace.operators.joins import (
    collapse_to_weighted,
    prepare_for_skew_join,
    union_all,
)
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_codes,
    with_fiscal_week,
)
from pickpace.operators.versions import get_latest_live
from pickpace.reports.pick_success import (
    build_psr,
    get_started_consignments,
    apply_credit_rules,
)
from pickpace.sources.extract import Extract
from pickpace.sources.schemas import TABLE_SCHEMAS, ORDER_FEEDS, VERSIONED_TABLES
from pickpace.sources.views import get_stored_views

_MEASURES = {
    "units_assigned": "units_assigned",
    "units_completed": "units_completed",
    "net_sales": "wk_net_sales",
}
_LINE = ("p_totalprice", "units_ordered")
_ORDER = ("p_totaldiscounts", "p_subtotal")


def psr_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each week's published units and net sales with the totals from deduplicated entries."""
    return build_psr_inflation(
        Extract.open(spark, folder), get_stored_views(spark, folder, "psr").get("psr")
    )


def build_psr_inflation(extract: Extract, psr: DataFrame | None = None) -> DataFrame:
    """Return one row per packing week and delivery type. ``psr`` is the published report, built here if omitted.

    ``overstated_sales`` is published minus deduplicated net sales. ``store_path_sales`` is the portion that would
    remain after deduplicating the feeds, because a warehouse maps to several stores or to the same store twice.
    """
    variants = {
        "published": build_psr(extract) if psr is None else psr,
        "clean": _get_deduplicated_entries(extract),
    }
    combined_df = union_all(
        report_df.withColumnsRenamed(
            {source_col: f"{variant}_{name}" for name, source_col in _MEASURES.items()}
        )
        for variant, report_df in variants.items()
    )
    measure_cols = [
        *(f"{variant}_{name}" for name in _MEASURES for variant in variants),
        "store_path_sales",
    ]
    weekly_df = combined_df.groupBy("fy_pw", "ofc_type").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in measure_cols)
    )
    return weekly_df.withColumn(
        "overstated_sales", col("published_net_sales") - col("clean_net_sales")
    )


def deduplicate_extract(extract: Extract) -> Extract:
    """Return an extract with the latest live row per record and one row per product, usable by any report."""

    def load_table(name: str) -> DataFrame:
        return extract.table(name) if name in ORDER_FEEDS else extract.lookup(name)

    tables = {
        name: get_latest_live(load_table(name), *TABLE_SCHEMAS[name])
        for name in VERSIONED_TABLES
    }
    products_df = (
        extract.table("products")
        .groupBy("pk")
        .agg(F.min(struct("p_code", "p_catalogversion")).alias("one"))
    )
    return extract.replace(**tables, products=products_df.select("pk", "one.*"))


def _get_deduplicated_entries(extract: Extract) -> DataFrame:
    """Return the report's entries, deduplicated, with the extra sales that store join fan-out would add to each."""
    deduped_extract = deduplicate_extract(extract)
    lines_df = deduped_extract.lines.select("oren_pk", "ord_pk", *_LINE)
    orders_df = deduped_extract.orders.filter(
        is_fraud_cleared() & is_original_order()
    ).select("ord_pk", *_ORDER)
    net_price = net_of_tax(unit_price(*_LINE) - unit_discount(*_LINE, *_ORDER))
    entries_df = (
        deduped_extract.entries.select(
            "con_pk", "oren_pk", "units_assigned", "units_completed"
        )
        .join(prepare_for_skew_join(lines_df, "oren_pk"), "oren_pk")
        .join(prepare_for_skew_join(orders_df, "ord_pk"), "ord_pk")
        .withColumn("wk_net_sales", coalesce_zero("units_completed") * net_price)
        .join(get_started_consignments(deduped_extract), ["con_pk", "ord_pk"])
    )
    entries_df = with_fiscal_week(
        with_codes(entries_df, extract, "ofc_type", "reject_reason"),
        extract,
        "packed_ts",
    )
    store_paths_df = count_store_paths(deduped_extract, "store_no").filter(
        "store_no IS NOT NULL"
    )
    path_counts_df = collapse_to_weighted(
        store_paths_df, "p_warehouse"
    ).withColumnRenamed("weight", "paths")
    entries_df = apply_credit_rules(entries_df).join(
        extract.broadcast_if_small(path_counts_df, *STORE_PATH_TABLES), "p_warehouse"
    )
    return entries_df.selectExpr(
        "fy_pw",
        "ofc_type",
        *_MEASURES.values(),
        "wk_net_sales * (paths - 1) AS store_path_sales",
    )

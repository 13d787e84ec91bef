"""Most frequently picked and most short-picked products per warehouse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, lit, trim

from pickpace.operators.records import product_picks
from pickpace.operators.sampling import top_n_per_group
from pickpace.sources.extract import Extract

# A frequent-items sketch that tracks k items over n rows overestimates a count by less than this factor * n / k.
_SKETCH_ERROR_FACTOR = 3.5


def product_short_picks(
    spark: SparkSession, folder: str, *, top: int = 10
) -> DataFrame:
    """Return each warehouse's most short-picked products, to prioritise stock counts."""
    return build_product_short_picks(Extract.open(spark, folder), top)


def approx_frequent_products(
    spark: SparkSession, folder: str, *, support: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Return the products whose share of a warehouse's picks is at least ``support``, within ``error``."""
    return build_approx_frequent_products(Extract.open(spark, folder), support, error)


def build_product_short_picks(extract: Extract, top: int = 10) -> DataFrame:
    """Rank products by units short in picked consignments. Over-picks do not offset shortfalls on other entries."""
    shortfall = greatest(col("units_assigned") - col("units_completed"), lit(0))
    totals = (
        product_picks(extract, "picked_ts")
        .filter(
            "picked_ts IS NOT NULL AND units_assigned IS NOT NULL AND units_completed IS NOT NULL"
        )
        .groupBy("p_warehouse", "p_product")
        .agg(
            F.sum(shortfall).alias("units_short"),
            count_if(shortfall > 0).alias("short_entries"),
            F.sum("units_assigned").alias("units_assigned"),
        )
        .filter("units_short > 0")
    )
    top_shortfalls = top_n_per_group(
        totals, ["p_warehouse"], [desc("units_short"), "p_product"], top, "product_rank"
    )
    sku_lookup = (
        extract.lookup("products")
        .groupBy("pk")
        .agg(F.min(trim("p_code")))
        .toDF("p_product", "sku_no")
    )
    return top_shortfalls.join(
        extract.broadcast_if_small(sku_lookup, "products"), "p_product", "left"
    ).select(
        "p_warehouse",
        "p_product",
        "sku_no",
        "units_short",
        "short_entries",
        "units_assigned",
        "product_rank",
    )


def build_approx_frequent_products(
    extract: Extract, support: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Return every product with a pick share of at least ``support``, and none below ``support - error``.

    Each task builds one fixed-size sketch per warehouse, so neither warehouse skew nor a large catalogue increases the
    shuffle size. The sketch is sized for half the error, and the threshold is the midpoint, ``support - error / 2``.
    """
    if not 0 < error < support <= 1:
        raise ValueError("expected 0 < error < support <= 1")
    max_items_tracked = math.ceil(2 * _SKETCH_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (support - error))
    sketch = expr(f"approx_top_k(p_product, {top_k}, {max(max_items_tracked, top_k)})")
    return (
        product_picks(extract)
        .groupBy("p_warehouse")
        .agg(sketch.alias("leaders"), count("*").alias("warehouse_picks"))
        .selectExpr(
            "p_warehouse",
            "inline(leaders) AS (p_product, approx_picks)",
            "warehouse_picks",
        )
        .filter(col("approx_picks") >= col("warehouse_picks") * (support - error / 2))
    )

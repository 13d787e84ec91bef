"""Products that are ordered together but shipped from different warehouses: candidates for stocking together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    row_number,
    size,
)

from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.operators.records import product_picks
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

# Approximate number of candidate products in the first iteration of the search.
_INITIAL_CANDIDATES = 64

# Orders with more products than this are salted so that their self-join is spread over several tasks.
_PRODUCTS_PER_TASK = 256


def split_product_pairs(
    spark: SparkSession, folder: str, *, top: int = 100
) -> DataFrame:
    """Return the product pairs most often shipped from different warehouses for the same order."""
    return build_split_product_pairs(Extract.open(spark, folder), top)


def build_split_product_pairs(extract: Extract, top: int = 100) -> DataFrame:
    """Rank split pairs. A pair is split if no warehouse handles both products in an order's uncancelled consignments."""
    baskets = (
        product_picks(extract, "ord_pk", "cancel_ts")
        .filter("cancel_ts IS NULL AND ord_pk = line_order")
        .groupBy("ord_pk", "p_product")
        .agg(collect_set("p_warehouse").alias("warehouses"))
    )
    return find_top_split_pairs(baskets, top)


def find_top_split_pairs(
    baskets: DataFrame,
    top: int,
    first_candidates: int = _INITIAL_CANDIDATES,
    products_per_task: int = _PRODUCTS_PER_TASK,
) -> DataFrame:
    """Return the exact ``top`` split pairs, given one row per ``ord_pk`` and ``p_product`` with its ``warehouses``.

    Generating all pairs is quadratic in order size, so candidates are pruned. A product can only be split from another
    in orders that include a warehouse which does not ship it, so the number of such orders is an upper bound on the
    split count of any of its pairs. Candidates are added in descending order of that bound, and each iteration counts
    only pairs involving a new candidate. Once the top list is full with a minimum split count of t, products with a
    bound below t cannot be in the result.
    """
    order_stats = (
        baskets.select("ord_pk", explode("warehouses").alias("warehouse"))
        .groupBy("ord_pk")
        .agg(
            size(collect_set("warehouse")).alias("senders"),
            ceil(count("*") / products_per_task).alias("parts"),
        )
    )
    baskets = materialize(
        baskets.join(prepare_for_skew_join(order_stats, "ord_pk"), "ord_pk"), "baskets"
    )
    upper_bounds = materialize(
        baskets.filter("size(warehouses) < senders").groupBy("p_product").count(),
        "bounds",
    )

    sort_order = (
        desc("orders_split"),
        desc("orders_together"),
        "product_a",
        "product_b",
    )
    threshold = (
        upper_bounds.orderBy(desc("count"))
        .limit(first_candidates)
        .agg(F.min("count"))
        .first()[0]
        or 1
    )
    top_pairs, prev_threshold = [], math.inf
    while threshold < prev_threshold:
        candidates = upper_bounds.filter(col("count") >= threshold).withColumn(
            "is_new", col("count") < prev_threshold
        )
        new_pairs = _count_new_pairs(baskets.join(candidates, "p_product")).filter(
            "orders_split > 0"
        )
        top_pairs = [
            materialize(
                union_all([*top_pairs, new_pairs]).orderBy(*sort_order).limit(top),
                "pairs",
            )
        ]
        num_pairs, min_split_count = (
            top_pairs[0].agg(count("*"), F.min("orders_split")).first()
        )
        prev_threshold = threshold
        threshold = min_split_count if num_pairs == top else max(threshold // 4, 1)
    return top_pairs[0].withColumn(
        "pair_rank", row_number().over(Window.orderBy(*sort_order))
    )


def _count_new_pairs(baskets: DataFrame) -> DataFrame:
    """Count pairs with an ``is_new`` product, using a salted self-join that replicates it to its order's ``parts``."""
    new_products = baskets.filter("is_new").selectExpr(
        "ord_pk", "explode(sequence(0, parts - 1)) AS part", "p_product", "warehouses"
    )
    partners = baskets.selectExpr(
        "ord_pk",
        "pmod(xxhash64(p_product), parts) AS part",
        "p_product AS partner",
        "warehouses AS theirs",
        "is_new",
    )
    return (
        new_products.join(partners, ["ord_pk", "part"])
        .filter("p_product < partner OR NOT is_new")
        .groupBy(
            expr("least(p_product, partner) AS product_a"),
            expr("greatest(p_product, partner) AS product_b"),
        )
        .agg(
            count("*").alias("orders_together"),
            count_if(~arrays_overlap("warehouses", "theirs")).alias("orders_split"),
        )
    )

"""Approximate distinct orders and customers over any range of weeks.

Weekly distinct counts are not additive, so mergeable HyperLogLog sketches are stored instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from pickpace.functions.fiscal import fiscal_level_labels
from pickpace.reports.mode_share import worked_pairs
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_distinct_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    since: date = REPORTS_SINCE,
) -> DataFrame:
    """Store weekly sketches and use them to estimate distinct orders and customers per week, period and year."""
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'reach')}/weekly_sketches"
    )
    table.replace(weekly_sketches(Extract.open(spark, folder), since))
    return estimate_distinct_counts(table.read())


def weekly_sketches(extract: Extract, since: date = REPORTS_SINCE) -> DataFrame:
    """Build HyperLogLog sketches of order numbers and accounts at the grain of ``delivery_mode_share``."""
    return (
        worked_pairs(extract, since, None, "ord_no", "p_user")
        .groupBy("fy_pw", "delivery_mode")
        .agg(
            hll_sketch_agg(xxhash64("ord_no"), _REGISTER_BITS).alias("orders"),
            hll_sketch_agg("p_user", _REGISTER_BITS).alias("customers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`weekly_sketches` to estimate distinct counts at each time level, without rescanning the orders."""
    return (
        sketches.select(
            "*", explode(fiscal_level_labels("fy_pw")).alias("time_level", "time_label")
        )
        .groupBy("time_level", "time_label", "delivery_mode")
        .agg(
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )

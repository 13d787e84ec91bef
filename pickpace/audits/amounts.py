"""Reconciliation of amounts and units across orders, order lines and consignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, isnull, lit

from pickpace.functions.columns import first_matching_label, coalesce_zero
from pickpace.functions.money import MONEY_TOTAL_TYPE
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.versions import get_latest_live
from pickpace.sources.extract import Extract


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose subtotal, used to prorate discounts and net sales, does not match the sum of their lines."""
    return build_order_total_reconciliation(Extract.open(spark, folder))


def line_allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines that are under-assigned, over-assigned or over-picked across their consignments."""
    return build_line_allocation_reconciliation(Extract.open(spark, folder))


def build_order_total_reconciliation(extract: Extract) -> DataFrame:
    """Return one row per order that fails reconciliation, including orders referenced only by orphaned lines."""
    line_totals_df = (
        get_latest_live(extract.lines, "oren_pk", "ord_pk", "p_totalprice")
        .filter("ord_pk IS NOT NULL")
        .groupBy("ord_pk")
        .agg(
            count("*").alias("lines"),
            count("p_totalprice").alias("priced"),
            F.sum("p_totalprice").alias("total"),
        )
    )
    orders_df = get_latest_live(extract.orders, "ord_pk", "p_subtotal").withColumn(
        "known", lit(True)
    )
    difference = col("p_subtotal") - coalesce_zero("total")
    problem = first_matching_label(
        no_order=isnull("known"),
        no_lines=isnull("lines"),
        null_amount=isnull("p_subtotal") | (col("priced") < col("lines")),
        mismatch=difference != 0,
    )
    return (
        orders_df.join(line_totals_df, "ord_pk", "full")
        .select(
            "ord_pk",
            problem.alias("problem"),
            "p_subtotal",
            coalesce_zero("total").cast(MONEY_TOTAL_TYPE).alias("lines_total"),
            difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
            coalesce_zero("lines").alias("line_count"),
        )
        .filter("problem IS NOT NULL")
    )


def build_line_allocation_reconciliation(extract: Extract) -> DataFrame:
    """Return one row per line that fails reconciliation. Only uncancelled consignments of the same order count."""
    uncancelled_df = get_latest_live(
        extract.consignments, "con_pk", "ord_pk", "cancel_ts"
    ).filter("cancel_ts IS NULL")
    allocations_df = (
        get_latest_live(
            extract.entries,
            "entry_pk",
            "con_pk",
            "oren_pk",
            "units_assigned",
            "units_completed",
        )
        .join(prepare_for_skew_join(uncancelled_df, "con_pk"), "con_pk")
        .groupBy("oren_pk", "ord_pk")
        .agg(
            F.sum("units_assigned").alias("units_assigned"),
            F.sum("units_completed").alias("units_completed"),
            countDistinct("con_pk").alias("consignments"),
        )
    )
    measure_cols = [
        "units_ordered",
        "units_assigned",
        "units_completed",
        "consignments",
    ]
    units_assigned = col("units_assigned")
    problem = first_matching_label(
        under_assigned=units_assigned < col("units_ordered"),
        over_assigned=units_assigned > col("units_ordered"),
        over_picked=col("units_completed") > units_assigned,
    )
    return (
        get_latest_live(extract.lines, "oren_pk", "ord_pk", "units_ordered")
        .join(allocations_df, ["oren_pk", "ord_pk"], "left")
        .fillna(0, measure_cols)
        .select("oren_pk", "ord_pk", problem.alias("problem"), *measure_cols)
        .filter("problem IS NOT NULL")
    )

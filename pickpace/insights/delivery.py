"""Carrier performance, delivery lane metrics and cut-off hour sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    upper,
)

from pickpace.functions.columns import safe_divide, share_of_group_total, trim_to_null
from pickpace.functions.fulfilment import is_pickup
from pickpace.functions.times import due_time
from pickpace.reports.due_times import compute_due_time_outcomes
from pickpace.reports.holidays import build_consignment_holiday_counts
from pickpace.reports.packing_sla import compute_delivery_sla_flags
from pickpace.sources.extract import Extract

CUTOFF_HOURS = (10, 11, 12, 13, 14)
DUE_HOURS = (15, 17, 19)


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, delivery cost and missed due times per carrier and fiscal week."""
    return build_carrier_performance(
        compute_due_time_outcomes(Extract.open(spark, folder))
    )


def delivery_lane_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume and one- and two-day packing SLA passes per lane (store state to customer state)."""
    return build_delivery_lane_matrix(Extract.open(spark, folder))


def cutoff_sensitivity(
    spark: SparkSession,
    folder: str,
    *,
    cutoff_hours: Sequence[int] = CUTOFF_HOURS,
    due_hours: Sequence[int] = DUE_HOURS,
) -> DataFrame:
    """Count the consignments each state would have packed late under alternative cut-off and due hours."""
    return build_cutoff_sensitivity(
        compute_due_time_outcomes(Extract.open(spark, folder)), cutoff_hours, due_hours
    )


def build_carrier_performance(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``faster_delivery`` deliveries, deduplicated by ``con_no``. Carriers are trimmed and lowercased."""
    deliveries = (
        outcomes.filter((col("con_count") == 1) & ~is_pickup())
        .groupBy("fy_pw", lower(trim_to_null("carrier")).alias("carrier"), "con_no")
        .agg(
            F.max("con_delivery_cost").alias("cost"),
            F.max("c_failed_fulfilment_sla").alias("failed"),
        )
    )
    return (
        deliveries.groupBy("fy_pw", "carrier")
        .agg(
            count("*").alias("consignments"),
            F.sum("failed").alias("failed"),
            F.sum("cost").alias("total_cost"),
            safe_divide(F.sum("cost"), count("cost")).alias("mean_cost"),
        )
        .withColumn("volume_share", share_of_group_total("consignments", "fy_pw"))
    )


def build_delivery_lane_matrix(extract: Extract) -> DataFrame:
    """Normalise address states to state codes, then aggregate deliveries per lane, deduplicated by ``con_no``."""
    deliveries = compute_delivery_sla_flags(
        extract, build_consignment_holiday_counts(extract), described=True
    )
    lane_keys = ("from_state", "dest_state")
    return (
        _normalize_state_codes(
            deliveries.withColumnRenamed("p_district", "dest_state"),
            extract,
            *lane_keys,
        )
        .groupBy(*lane_keys, "con_no")
        .agg(
            F.max("pass_1day").alias("pass_1day"), F.max("pass_2day").alias("pass_2day")
        )
        .groupBy(*lane_keys)
        .agg(
            count("*").alias("consignments"),
            F.sum("pass_1day").alias("within_1day"),
            F.sum("pass_2day").alias("within_2day"),
        )
        .withColumn("origin_share", share_of_group_total("consignments", "from_state"))
        .withColumn("interstate", col("from_state") != col("dest_state"))
    )


def build_cutoff_sensitivity(
    outcomes: DataFrame,
    cutoff_hours: Sequence[int] = CUTOFF_HOURS,
    due_hours: Sequence[int] = DUE_HOURS,
) -> DataFrame:
    """Re-evaluate packed ``faster_delivery`` rows with ``con_count = 1`` per pair of hours. Holidays are ignored."""
    is_late = col("packed_tz_adj") > due_time(
        "stw_tz_adj", col("cutoff_hour"), col("due_hour")
    )
    return (
        outcomes.filter(
            "con_count = 1 AND stw_tz_adj IS NOT NULL AND packed_tz_adj IS NOT NULL"
        )
        .select("state", "con_no", "stw_tz_adj", "packed_tz_adj")
        .distinct()
        .withColumn("cutoff_hour", explode(lit(sorted(set(cutoff_hours)))))
        .withColumn("due_hour", explode(lit(sorted(set(due_hours)))))
        .groupBy("state", "cutoff_hour", "due_hour")
        .agg(count("*").alias("consignments"), count_if(is_late).alias("late"))
        .withColumn("late_rate", safe_divide("late", "consignments"))
    )


def _normalize_state_codes(df: DataFrame, extract: Extract, *columns: str) -> DataFrame:
    """Clean free-text state columns: trim, uppercase, convert blanks to null and map full names to state codes."""
    state_codes = (
        extract.lookup("dim_location")
        .groupBy(upper("state_name").alias("spelled_out"))
        .agg(F.min("store_located_state_code").alias("state_code"))
    )
    state_codes = extract.broadcast_if_small(state_codes, "dim_location")
    for name in columns:
        df = df.withColumn(name, upper(trim_to_null(name)))
        df = df.join(state_codes.withColumnRenamed("spelled_out", name), name, "left")
        df = df.withColumn(name, coalesce("state_code", name)).drop("state_code")
    return df

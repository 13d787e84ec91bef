"""Consignment dwell time, pack time and pickup wait metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from pickpace.functions.columns import safe_divide
from pickpace.functions.fulfilment import is_pickup
from pickpace.functions.times import hours_between, minutes_between, seconds_between
from pickpace.operators.histories import choose_block_size
from pickpace.operators.joins import collapse_to_weighted, join_null_safe
from pickpace.operators.lookups import with_codes
from pickpace.operators.records import build_status_intervals
from pickpace.operators.series import exact_quantiles
from pickpace.operators.versions import is_live, get_latest_live
from pickpace.rules import COLLECTED_STATUSES, RETURNED_STATUS
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

_DWELL_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
_PACK_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median, 90th percentile and mean time spent in each status, per warehouse."""
    extract = Extract.open(spark, folder)
    return build_status_dwell_times(
        build_status_intervals(extract, choose_block_size(extract.consignments))
    )


def approx_pack_time_quantiles(
    spark: SparkSession, folder: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Return the approximate p50, p90 and p99 minutes from sent to packed, per warehouse and delivery type."""
    return build_approx_pack_time_quantiles(Extract.open(spark, folder), rank_error)


def pickup_collection_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How long ready click-and-collect parcels wait on the shelf, and how many go back to the floor, per warehouse."""
    return build_pickup_collection_wait(Extract.open(spark, folder))


def build_status_dwell_times(intervals: DataFrame) -> DataFrame:
    """Aggregate ``consignment_status_history``. Only closed intervals with a non-negative duration are measured."""
    keys = ["p_warehouse", "status"]
    seconds = when(
        col("valid_to") >= col("valid_from"), seconds_between("valid_from", "valid_to")
    )
    durations = collapse_to_weighted(
        intervals,
        *keys,
        seconds.alias("seconds"),
        isnull("valid_to").alias("unfinished"),
    )
    durations = materialize(durations, "stay-lengths")
    measured_count = expr("sum(if(seconds IS NULL, 0, weight))")
    totals = durations.groupBy(*keys).agg(
        expr("sum(weight) AS spells"),
        expr("sum(if(unfinished, weight, 0)) AS unfinished"),
        measured_count.alias("measured"),
        safe_divide(expr("sum(double(seconds) * weight)"), measured_count).alias(
            "mean_seconds"
        ),
    )
    return join_null_safe(
        totals,
        exact_quantiles(durations, keys, "seconds", _DWELL_QUANTILES),
        keys,
        "left",
    ).select(
        *keys, "spells", "unfinished", "measured", *_DWELL_QUANTILES, "mean_seconds"
    )


def build_approx_pack_time_quantiles(
    extract: Extract, rank_error: float = 0.005
) -> DataFrame:
    """Estimate pack time quantiles, shuffling quantile sketches rather than rows.

    Each estimate is an observed duration within ``rank_error`` of the target rank.
    """
    consignments = get_latest_live(
        extract.consignments,
        "con_pk",
        "p_warehouse",
        "p_ofcorderdeliverytype",
        "sent_ts",
        "packed_ts",
        "cancel_ts",
    ).filter("cancel_ts IS NULL AND packed_ts >= sent_ts")
    # Target a tenth of the allowed error, since merging sketches from many tasks adds more.
    quantiles = percentile_approx(
        minutes_between("sent_ts", "packed_ts"),
        list(_PACK_QUANTILES.values()),
        round(10 / rank_error),
    )
    return (
        with_codes(consignments, extract, "ofc_type")
        .groupBy("p_warehouse", "ofc_type")
        .agg(count("*").alias("consignments"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(_PACK_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def build_pickup_collection_wait(extract: Extract) -> DataFrame:
    """Aggregate pickup waits. A wait ends at the consignment's first collected or returned version, live or not."""
    status = col("status")
    version = col("version_no")
    latest_columns = ("p_warehouse", "p_ofcorderdeliverytype", "ready_ts", "cancel_ts")
    consignments = (
        with_codes(extract.consignments, extract, "status")
        .withColumn("live_version", when(is_live(), version))
        .withColumn(
            "ending_version",
            when(status.isin(*COLLECTED_STATUSES, RETURNED_STATUS), version),
        )
        .filter("live_version IS NOT NULL OR ending_version IS NOT NULL")
        .groupBy("con_pk")
        .agg(
            *(max_by(name, "live_version").alias(name) for name in latest_columns),
            min_by(status != RETURNED_STATUS, "ending_version").alias("collected"),
            min_by("modifiedts", "ending_version").alias("ended_ts"),
        )
    )
    wait_hours = when(
        expr("collected AND ended_ts >= ready_ts"),
        hours_between("ready_ts", "ended_ts"),
    )
    return (
        with_codes(consignments, extract, "ofc_type")
        .filter(is_pickup() & isnotnull("ready_ts") & isnull("cancel_ts"))
        .groupBy("p_warehouse")
        .agg(
            count("*").alias("ready"),
            expr("count_if(collected) AS collected"),
            expr("count_if(NOT collected) AS returned"),
            expr("count_if(collected IS NULL) AS waiting"),
            avg(wait_hours).alias("mean_wait_hours"),
        )
    )

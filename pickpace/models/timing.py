"""Consignment lead time predictions, using only features available at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, hour, lit, month, weekday

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import is_packed_late, is_pickup
from pickpace.functions.times import minutes_between, timestamp_ntz_literal
from pickpace.models.learners import fit_median_model, fit_risk_model, log_bucket
from pickpace.operators.lookups import with_codes
from pickpace.operators.versions import get_latest_live
from pickpace.rules import TRAIN_BEFORE
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize


def late_pack_risk(
    spark: SparkSession, folder: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the risk that a delivery is not packed within a day. The output includes the actual outcome."""
    return build_late_pack_risk(Extract.open(spark, folder), train_before)


def pickup_ready_time_estimate(
    spark: SparkSession, folder: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the minutes until a pickup is ready, for setting promised times. The output includes the actual time."""
    return build_pickup_ready_time_estimate(Extract.open(spark, folder), train_before)


def build_late_pack_risk(
    extract: Extract, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on packed, uncancelled deliveries sent before ``train_before``, and score the later ones."""
    deliveries = (
        _get_dispatch_features(extract, "packed_ts")
        .filter(~is_pickup())
        .withColumn("late", to_flag(is_packed_late()))
    )
    deliveries = materialize(deliveries, "deliveries")
    is_train = col("sent_ts") < timestamp_ntz_literal(train_before)
    model = fit_risk_model(
        deliveries.filter(is_train),
        "late",
        ["p_warehouse", "ofc_type", "weekday", "month"],
        ["units", "entries"],
    )
    return model.predict(deliveries.filter(~is_train), "risk").select(
        "con_pk", "late", "risk"
    )


def build_pickup_ready_time_estimate(
    extract: Extract, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on ready, uncancelled pickups sent before ``train_before``, and predict the later ones.

    The hour effect captures the wait until stores open, the warehouse effect its processing speed, and their
    interaction each warehouse's own opening hours.
    """
    pickups = _get_dispatch_features(extract, "ready_ts").filter(
        is_pickup() & (col("ready_ts") >= col("sent_ts"))
    )
    pickups = materialize(
        pickups.withColumn("actual_minutes", minutes_between("sent_ts", "ready_ts")),
        "pickups",
    )
    is_train = col("sent_ts") < timestamp_ntz_literal(train_before)
    groupings = [["hour"], ["p_warehouse"], ["units"], ["p_warehouse", "hour"]]
    model = fit_median_model(pickups.filter(is_train), "actual_minutes", groupings)
    return model.predict(pickups.filter(~is_train), "estimate").select(
        "con_pk",
        "actual_minutes",
        greatest("estimate", lit(0.0)).alias("predicted_minutes"),
    )


def _get_dispatch_features(extract: Extract, outcome_ts_col: str) -> DataFrame:
    """Return size and dispatch time features for uncancelled consignments with a non-null ``outcome_ts_col``."""
    sizes = (
        get_latest_live(extract.entries, "entry_pk", "con_pk", "units_assigned")
        .groupBy("con_pk")
        .agg(count("*").alias("entries"), F.sum("units_assigned").alias("units"))
    )
    consignments = get_latest_live(
        extract.consignments,
        "con_pk",
        "p_warehouse",
        "p_ofcorderdeliverytype",
        "sent_ts",
        "cancel_ts",
        outcome_ts_col,
    ).filter(
        f"cancel_ts IS NULL AND sent_ts IS NOT NULL AND {outcome_ts_col} IS NOT NULL"
    )
    return with_codes(
        consignments.join(sizes, "con_pk", "left"), extract, "ofc_type"
    ).select(
        "con_pk",
        "p_warehouse",
        "ofc_type",
        "sent_ts",
        outcome_ts_col,
        hour("sent_ts").alias("hour"),
        weekday("sent_ts").alias("weekday"),
        month("sent_ts").alias("month"),
        log_bucket("entries").alias("entries"),
        log_bucket("units").alias("units"),
    )

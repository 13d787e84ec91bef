"""Fraud scoring for orders. The reports silently drop unscreened orders; this model ranks them by risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, isnotnull, isnull

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import is_fraud_cleared, is_original_order
from pickpace.functions.times import timestamp_ntz_literal
from pickpace.models.learners import fit_risk_model, log_bucket
from pickpace.operators.versions import get_latest_live
from pickpace.rules import TRAIN_BEFORE
from pickpace.sources.extract import Extract

_INPUT_COLUMNS = (
    "createdts",
    "p_user",
    "p_fraudulent",
    "p_originalversion",
    "p_deliverymode",
    "p_subtotal",
    "p_totaldiscounts",
)


def unscreened_order_fraud_score(
    spark: SparkSession, folder: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the fraud probability of recent orders and of unscreened orders of any date."""
    return build_unscreened_order_fraud_score(Extract.open(spark, folder), train_before)


def build_unscreened_order_fraud_score(
    extract: Extract, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on screened original orders created before ``train_before``, and score the other original orders."""
    categorical_features = {
        "hour": hour("createdts"),
        "mode": col("p_deliverymode"),
        "guest": isnull("p_user"),
        "discounted": col("p_totaldiscounts") > 0,
        "value_band": log_bucket("p_subtotal", steps=1),
    }
    orders = get_latest_live(extract.orders, "ord_pk", *_INPUT_COLUMNS).filter(
        is_original_order()
    )
    orders = orders.withColumns(
        {**categorical_features, "value": log_bucket("p_subtotal")}
    )
    is_train = isnotnull("p_fraudulent") & (
        col("createdts") < timestamp_ntz_literal(train_before)
    )
    train_df = orders.filter(is_train).withColumn("fraud", to_flag(~is_fraud_cleared()))
    model = fit_risk_model(train_df, "fraud", list(categorical_features), ["value"])
    return model.predict(orders.filter(~is_train), "fraud_score").select(
        "ord_pk", "p_fraudulent", "fraud_score"
    )

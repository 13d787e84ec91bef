"""Short-pick prediction: the risk that a warehouse picks fewer units of an entry than were assigned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pickpace.functions.columns import to_flag
from pickpace.functions.times import timestamp_ntz_literal
from pickpace.models.learners import fit_risk_model, log_bucket
from pickpace.operators.records import get_pick_entries
from pickpace.rules import TRAIN_BEFORE
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize


def short_pick_risk(
    spark: SparkSession, folder: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each entry's short-pick risk so that it can be rerouted. The output includes the actual outcome."""
    return build_short_pick_risk(Extract.open(spark, folder), train_before)


def build_short_pick_risk(
    extract: Extract, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on product, warehouse and quantity of picked entries sent before ``train_before``, and score the rest."""
    entries = (
        get_pick_entries(extract, "sent_ts", "picked_ts")
        .filter(
            "units_assigned > 0 AND units_completed IS NOT NULL AND sent_ts IS NOT NULL AND picked_ts IS NOT NULL"
        )
        .select(
            "entry_pk",
            "p_product",
            "p_warehouse",
            log_bucket("units_assigned", steps=4).alias("units"),
            to_flag(col("units_completed") < col("units_assigned")).alias("short_pick"),
            (col("sent_ts") < timestamp_ntz_literal(train_before)).alias("earlier"),
        )
    )
    entries = materialize(entries, "picked-entries")
    model = fit_risk_model(
        entries.filter("earlier"), "short_pick", ["p_product", "p_warehouse"], ["units"]
    )
    return model.predict(entries.filter("NOT earlier"), "risk").select(
        "entry_pk", "short_pick", "risk"
    )

"""Anomaly detection for weekly store pick success and service level KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    signum,
    sqrt,
    when,
)

from pickpace.functions.columns import safe_divide
from pickpace.insights.stores import RATES, store_week_totals
from pickpace.rules import AS_OF

# The maximum number of earlier weeks in a store's baseline, and the minimum required to score it.
_HISTORY_WEEKS = 26
_MIN_HISTORY_WEEKS = 6

# Variance floor: even for a very stable store, one outcome in twenty may differ by chance.
_MIN_VARIANCE = 0.05 * 0.95

# Rates that are true proportions of their volume. Duplicate rows and over-picking can push the others above 1.
_PROPORTION_METRICS = ("cc_sla_rate", "on_time_rate")


def store_kpi_anomalies(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, limit: float = 3.0
) -> DataFrame:
    """Flag weekly store rates that are more than ``limit`` standard errors from their expected value."""
    return build_store_kpi_anomalies(store_week_totals(spark, folder, as_of), limit)


def build_store_kpi_anomalies(totals: DataFrame, limit: float = 3.0) -> DataFrame:
    """Return ``expected``, ``z_score`` and ``is_anomaly`` for each week, store and rate of ``store_week_totals``.

    The expected rate combines a seasonal baseline (the rate of all other stores that week) with a store effect (its
    average gap to them in earlier weeks). The residual is measured in standard errors for that week's volume, so a
    chain-wide Christmas dip, a consistently slow store and a single miss in a low-volume week are not flagged. Rows
    with too little history get a null score and are not flagged.
    """
    stack_args = ", ".join(
        f"'{rate}', {numerator}, {denominator}"
        for rate, (numerator, denominator) in RATES.items()
    )
    rates = totals.selectExpr(
        "fy_pw", "store_no", f"stack({len(RATES)}, {stack_args}) AS (kpi, hits, volume)"
    )
    hits = col("hits")
    volume = col("volume")
    gap = col("gap")
    week_window = Window.partitionBy("kpi", "fy_pw")
    history_window = (
        Window.partitionBy("kpi", "store_no")
        .orderBy("fy_pw")
        .rowsBetween(-_HISTORY_WEEKS, -1)
    )
    with_baseline = (
        rates.filter("volume > 0 AND hits IS NOT NULL")
        .withColumn("actual", safe_divide(hits, volume))
        .withColumn(
            "others",
            safe_divide(
                F.sum(hits).over(week_window) - hits,
                F.sum(volume).over(week_window) - volume,
            ),
        )
        .withColumn("gap", col("actual") - col("others"))
        .withColumns(
            {
                "past_weeks": count(gap).over(history_window),
                "past_volume": F.sum(when(gap.isNotNull(), volume)).over(
                    history_window
                ),
                "past_hits": F.sum(when(gap.isNotNull(), hits)).over(history_window),
                "past_gaps": F.sum(gap * volume).over(history_window),
                "past_squares": F.sum(gap * gap * volume).over(history_window),
            }
        )
        .withColumn(
            "usual_gap",
            when(
                col("past_weeks") >= _MIN_HISTORY_WEEKS,
                safe_divide("past_gaps", "past_volume"),
            ),
        )
        .withColumn("expected", _expected_rate_expr())
    )
    expected = col("expected")
    store_variance = safe_divide(
        col("past_squares") - col("usual_gap") * col("past_gaps"), col("past_weeks") - 1
    )
    variance = greatest(store_variance, expected * (1 - expected), lit(_MIN_VARIANCE))
    standard_error = sqrt(variance * (1 / volume + 1 / col("past_volume")))
    residual = col("actual") - expected
    # Continuity correction: counts are discrete, so shrink the residual by half a count.
    z_score = (
        signum(residual)
        * greatest(F.abs(residual) - 0.5 / volume, lit(0.0))
        / standard_error
    )
    scored = with_baseline.select(
        "fy_pw",
        "store_no",
        "kpi",
        "volume",
        "actual",
        "expected",
        z_score.alias("z_score"),
    )
    return scored.withColumn("is_anomaly", (F.abs("z_score") > limit).eqNullSafe(True))


def _expected_rate_expr() -> Column:
    """Return the other stores' rate plus the average gap. Proportions use an odds ratio to stay within [0, 1]."""
    peer_rate = col("others")
    volume = col("past_volume")
    store_hits = col("past_hits")
    peer_hits = col("past_hits") - col("past_gaps")
    odds_ratio = safe_divide(
        (store_hits + 0.5) * (volume - peer_hits + 0.5),
        (peer_hits + 0.5) * (volume - store_hits + 0.5),
    )
    proportion = safe_divide(
        peer_rate * odds_ratio, peer_rate * odds_ratio + (1 - peer_rate)
    )
    return when(
        col("kpi").isin(*_PROPORTION_METRICS) & isnotnull("usual_gap"), proportion
    ).otherwise(peer_rate + col("usual_gap"))

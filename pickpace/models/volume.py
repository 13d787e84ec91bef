"""Forecasts of daily consignment volume per warehouse, for staffing."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, posexplode

from pickpace.functions.columns import coalesce_zero, safe_divide
from pickpace.functions.times import date_of
from pickpace.operators.records import get_dispatched_consignments
from pickpace.rules import FORECAST_FROM
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

_WEEKS_PER_YEAR = 52

# Half-life of the weights used to estimate the chain-wide trend and weekly seasonality.
_HALF_LIFE_WEEKS = 2 * _WEEKS_PER_YEAR

# The minimum number of weeks needed to fit a trend, and the number of trailing weeks that set the current level.
_RECENT_WEEKS = 12

# Weeks whose day-of-week fit error exceeds this multiple of the median are excluded from the weekly seasonality.
_OUTLIER_THRESHOLD = 4

# Half-life of the weights used to estimate a warehouse's share of chain-wide volume.
_SHARE_HALF_LIFE_DAYS = 120


def warehouse_volume_forecast(
    spark: SparkSession, folder: str, *, first_day: date = FORECAST_FROM, weeks: int = 4
) -> DataFrame:
    """Forecast each warehouse's daily consignments from ``first_day`` onwards. The output includes the actuals."""
    return build_warehouse_volume_forecast(
        Extract.open(spark, folder), first_day, weeks
    )


def build_warehouse_volume_forecast(
    extract: Extract, first_day: date, weeks: int = 4
) -> DataFrame:
    """Forecast chain-wide volume from the history before ``first_day``, and allocate it by recent warehouse share.

    The forecast is top-down because a single warehouse has too little daily volume to show a trend or seasonality.
    """
    day = col("day")
    daily = get_dispatched_consignments(extract).groupBy(
        "p_warehouse", datediff(date_of("sent_ts"), lit(first_day)).alias("day")
    )
    daily = materialize(daily.agg(count("*").alias("actual")), "daily-volumes")
    history = daily.filter(day < 0).withColumn(
        "recent", col("actual") * F.pow(2.0, day / _SHARE_HALF_LIFE_DAYS)
    )

    # Safe to collect: there is one row per day regardless of data volume.
    totals_by_day = dict(history.groupBy("day").agg(F.sum("actual")).collect())
    totals = np.zeros(-7 * (min(totals_by_day, default=0) // 7))
    totals[list(totals_by_day)] = list(totals_by_day.values())
    weighted_total = float(
        totals @ 2.0 ** (np.arange(-len(totals), 0) / _SHARE_HALF_LIFE_DAYS)
    )

    share = safe_divide(F.sum("recent"), lit(weighted_total))
    return (
        history.groupBy("p_warehouse")
        .agg(coalesce_zero(share).alias("share"))
        .select(
            "*",
            posexplode(lit(forecast_daily_totals(totals, weeks).tolist())).alias(
                "day", "chain"
            ),
        )
        .join(daily, ["p_warehouse", "day"], "left")
        .select(
            "p_warehouse",
            date_add(lit(first_day), day).alias("forecast_date"),
            coalesce_zero("actual").alias("actual"),
            (col("share") * col("chain")).alias("forecast"),
        )
    )


def forecast_daily_totals(daily_totals: np.ndarray, weeks: int) -> np.ndarray:
    """Extrapolate whole weeks of daily totals as the product of a linear trend and yearly and weekly seasonality.

    The trend uses the Theil-Sen estimator, which is robust to the Christmas peak. A week's seasonal factor is the
    deviation from trend of the same week last year, shrunk by the Poisson noise for a count of that size. All history
    is used, with older weeks down-weighted. Empty weeks are excluded from the trend, so a single outlying old date
    can't flatten it.
    """
    by_week = daily_totals.reshape(-1, 7)
    observed = by_week.sum(axis=1)
    has_volume = by_week.any(axis=1)
    if not has_volume.any():
        return np.zeros(weeks * 7)
    week_index = np.arange(observed.size + weeks)
    weights = has_volume * 2.0 ** (
        (week_index[: observed.size] - np.flatnonzero(has_volume)[-1]).clip(max=0)
        / _HALF_LIFE_WEEKS
    )
    slope = (
        _theil_sen_slope(observed, weights)
        if has_volume.sum() >= _RECENT_WEEKS
        else 0.0
    )
    linear_fit = (
        _weighted_median(observed - slope * week_index[: observed.size], weights)
        + slope * week_index
    )
    trend = np.maximum(linear_fit, 0.1 * np.average(observed, weights=weights))

    # An isolated week between empty ones is not evidence of seasonality or of the start of trading.
    is_trading = has_volume & (
        np.append(has_volume[1:], True) | np.append(False, has_volume[:-1])
    )
    residuals = (observed - trend[: observed.size]) * is_trading
    shrunk_residuals = np.sign(residuals) * np.maximum(
        np.abs(residuals) - 2 * np.sqrt(trend[: observed.size] + 1), 0
    )
    seasonal_factors = np.concatenate(
        [
            np.ones(_WEEKS_PER_YEAR),
            1 + shrunk_residuals / trend[: observed.size],
            np.ones(weeks),
        ]
    )
    expected = trend * seasonal_factors[: week_index.size]

    level = np.median(
        ((observed + 1) / (expected[: observed.size] + 1))[is_trading.argmax() :][
            -_RECENT_WEEKS:
        ]
    )
    return np.outer(
        level * expected[observed.size :],
        _estimate_weekly_seasonality(by_week[has_volume], weights[has_volume]),
    ).ravel()


def _theil_sen_slope(totals: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median of pairwise slopes between non-zero-weight weeks, up to 104 such weeks apart."""
    weeks = np.flatnonzero(weights)
    pairs = [(weeks[:-lag], weeks[lag:]) for lag in range(1, 2 * _WEEKS_PER_YEAR + 1)]
    earlier, later = np.concatenate(pairs, axis=1)
    return _weighted_median(
        (totals[later] - totals[earlier]) / (later - earlier),
        weights[earlier] * weights[later],
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _estimate_weekly_seasonality(
    by_week: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each day's share of weekly volume, excluding outlier weeks such as those with a one-day sale or holiday."""
    expected = np.outer(by_week.sum(axis=1), by_week.sum(axis=0) / by_week.sum())
    fit_error = ((by_week - expected) ** 2 / (expected + 1)).sum(axis=1)
    inlier_totals = (
        weights
        * (fit_error <= _OUTLIER_THRESHOLD * _weighted_median(fit_error, weights))
    ) @ by_week
    return inlier_totals / inlier_totals.sum()

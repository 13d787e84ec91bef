"""Store performance: weekly scorecard, SLA ranking, hourly workload and SLA breach streaks."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, hour, rank, some

from pickpace.functions.columns import safe_divide, share_of_group_total
from pickpace.functions.fiscal import period_label
from pickpace.operators.joins import union_all
from pickpace.operators.orders import consignments_with_orders
from pickpace.reports.due_times import compute_due_time_outcomes
from pickpace.reports.holidays import build_consignment_holiday_counts
from pickpace.reports.packing_sla import build_fulfilment_sla
from pickpace.reports.pick_success import build_psr
from pickpace.reports.pickup_sla import build_cc_sla
from pickpace.rules import AS_OF
from pickpace.sources.extract import Extract
from pickpace.sources.views import get_stored_views
from pickpace.sources.workspace import materialize

# Maps each scorecard rate to its (numerator, denominator) columns in the weekly totals.
RATES = {
    "pick_success_rate": ("units_completed", "units_assigned"),
    "cc_sla_rate": ("sla_achieved_count", "total_con_count"),
    "pass_1day_rate": ("con_pass_1day", "con_total_1day"),
    "on_time_rate": ("on_time", "judged"),
}

_SCORED_REPORTS = ("psr", "cc_sla", "fulfilment_sla", "faster_delivery")


def store_week_scorecard(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a weekly scorecard per store that combines pick success, net sales and the three SLA rates."""
    return build_store_week_scorecard(store_week_totals(spark, folder, as_of))


def store_sla_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by on-time packing rate in each fiscal period, within their state and across the chain."""
    return build_store_sla_ranking(
        compute_due_time_outcomes(Extract.open(spark, folder))
    )


def store_hourly_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return consignment volume and SLA failures per store, local weekday and hour of arrival, for rostering."""
    return build_store_hourly_workload(
        compute_due_time_outcomes(Extract.open(spark, folder))
    )


def sla_breach_streaks(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, goal: float = 0.9
) -> DataFrame:
    """Find streaks of consecutive trading days on which a store's pickup SLA rate was below ``goal``."""
    return build_sla_breach_streaks(
        build_cc_sla(Extract.open(spark, folder), as_of), goal
    )


def store_week_totals(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Sum ``wk_net_sales`` and the ``RATES`` columns per non-null week and store, using each report's own week label.

    Reports that this session has stored for the same input are reused, and the rest are computed. If more than one must
    be computed, the join of live consignments to orders is eagerly materialised in the shared folder so it runs once.
    """
    extract = Extract.open(spark, folder)
    stored = get_stored_views(spark, folder, *_SCORED_REPORTS, as_of=as_of)
    if len(_SCORED_REPORTS) - len(stored) > 1:
        extract = extract.replace(
            consignments=materialize(consignments_with_orders(extract), "with-orders")
        )
    builders = {
        "psr": lambda: build_psr(extract),
        "cc_sla": lambda: build_cc_sla(extract, as_of),
        "fulfilment_sla": lambda: build_fulfilment_sla(
            extract, build_consignment_holiday_counts(extract, as_of)
        ),
        "faster_delivery": lambda: compute_due_time_outcomes(extract),
    }
    picks, pickups, packing, due_times = (
        stored[name] if name in stored else builders[name]() for name in builders
    )
    keys = ["fy_pw", "store_no"]
    metrics = union_all(
        [
            picks.select(*keys, "wk_net_sales", *RATES["pick_success_rate"]),
            pickups.selectExpr(
                "fy_pw", "location_code AS store_no", *RATES["cc_sla_rate"]
            ),
            packing.select(*keys, *RATES["pass_1day_rate"]),
            due_times.selectExpr(
                *keys, "1 - c_failed_fulfilment_sla AS on_time", "1 AS judged"
            ),
        ]
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in metrics.columns if name not in keys
    )
    # Unlike ``dropna``, per-column predicates are pushed down into each report, ahead of its shuffles.
    return (
        metrics.filter("fy_pw IS NOT NULL AND store_no IS NOT NULL")
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def build_store_week_scorecard(totals: DataFrame) -> DataFrame:
    """Convert :func:`store_week_totals` to rates. A rate is null if its report has no data for that store and week."""
    pick_success_rate, *sla_rates = (
        safe_divide(*operands).alias(rate) for rate, operands in RATES.items()
    )
    return totals.select(
        "fy_pw",
        "store_no",
        pick_success_rate,
        col("wk_net_sales").alias("net_sales"),
        *sla_rates,
    )


def build_store_sla_ranking(outcomes: DataFrame) -> DataFrame:
    """Rank stores using ``faster_delivery`` rows with ``con_count = 1`` and a due time. Ties share a rank."""
    sort_order = desc("on_time_rate")
    return (
        outcomes.filter("con_count = 1")
        .dropna(subset=["fy_pw", "store_no", "tz_adj_due_ts"])
        .groupBy(period_label("fy_pw").alias("fiscal_period"), "store_no", "state")
        .agg(
            count("*").alias("consignments"),
            expr("count_if(c_failed_fulfilment_sla = 0) AS on_time"),
        )
        .withColumn("on_time_rate", safe_divide("on_time", "consignments"))
        .withColumn(
            "chain_rank",
            rank().over(Window.partitionBy("fiscal_period").orderBy(sort_order)),
        )
        .withColumn(
            "state_rank",
            rank().over(
                Window.partitionBy("fiscal_period", "state").orderBy(sort_order)
            ),
        )
    )


def build_store_hourly_workload(outcomes: DataFrame) -> DataFrame:
    """Count distinct consignment numbers in ``faster_delivery`` per store, local weekday and hour of arrival."""
    group_keys = ("store_no", "day_of_wk", "local_hour")
    return (
        outcomes.filter("stw_tz_adj IS NOT NULL")
        .withColumn("local_hour", hour("stw_tz_adj"))
        .groupBy(*group_keys, "con_no")
        .agg(F.max("c_failed_fulfilment_sla").alias("failed"))
        .groupBy(*group_keys)
        .agg(count("*").alias("consignments"), F.sum("failed").alias("failed"))
        .withColumn("store_share", share_of_group_total("consignments", "store_no"))
    )


def build_sla_breach_streaks(pickup_sla: DataFrame, goal: float = 0.9) -> DataFrame:
    """Find breach streaks in ``cc_sla``. Exactly meeting ``goal`` is not a breach; days without pickups are skipped."""
    goal_fraction = Fraction(str(goal))
    store_window = Window.partitionBy("location_code")
    daily_sla = (
        pickup_sla.groupBy("location_code", "stw_date")
        .agg(
            F.sum("total_con_count").alias("due"),
            F.sum("sla_achieved_count").alias("kept"),
        )
        .withColumn(
            "good",
            col("kept") * goal_fraction.denominator
            >= col("due") * goal_fraction.numerator,
        )
        .withColumn(
            "good_so_far", count_if("good").over(store_window.orderBy("stw_date"))
        )
        .withColumn("is_last", col("stw_date") == F.max("stw_date").over(store_window))
    )
    return (
        daily_sla.filter("NOT good")
        .groupBy("location_code", "good_so_far")
        .agg(
            F.min("stw_date").alias("first_day"),
            F.max("stw_date").alias("last_day"),
            count("*").alias("bad_days"),
            F.sum(col("due") - col("kept")).alias("missed"),
            some("is_last").alias("ongoing"),
        )
        .drop("good_so_far")
    )

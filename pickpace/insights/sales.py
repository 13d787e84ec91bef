"""Net sales and order mix over the fiscal calendar."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lag, row_number

from pickpace.functions.columns import coalesce_zero, safe_divide, share_of_group_total
from pickpace.functions.fiscal import fiscal_level_labels, prior_year_value, year_label
from pickpace.operators.lookups import get_fiscal_calendar
from pickpace.operators.series import fill_series_gaps
from pickpace.reports.mode_share import build_delivery_mode_share
from pickpace.reports.pick_success import build_psr
from pickpace.sources.extract import Extract


def net_sales_fiscal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up pick success and net sales by fiscal week, period and year, for each store, each state and the chain."""
    return build_net_sales_fiscal_rollup(build_psr(Extract.open(spark, folder)))


def weekly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly net sales per store with prior-week, four-week average, year-to-date and prior-year values."""
    extract = Extract.open(spark, folder)
    return build_weekly_sales_trend(build_psr(extract), extract)


def delivery_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery mode's share of weekly orders and consignments, with its prior-year order share."""
    return build_delivery_mode_mix(
        build_delivery_mode_share(Extract.open(spark, folder))
    )


def build_net_sales_fiscal_rollup(pick_success: DataFrame) -> DataFrame:
    """Aggregate ``psr`` at every combination of time and location level. Level columns distinguish nulls from totals."""
    location_levels = "explode(map('store', store_no, 'state', state_abv, 'all', NULL)) AS (place_level, place)"
    return (
        pick_success.select(
            "*", explode(fiscal_level_labels("fy_pw")).alias("time_level", "time_label")
        )
        .selectExpr("*", location_levels)
        .groupBy("time_level", "time_label", "place_level", "place")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("consignments", "units_assigned", "units_completed")
            ),
            F.sum("wk_net_sales").alias("net_sales"),
        )
        .withColumn(
            "pick_success_rate", safe_divide("units_completed", "units_assigned")
        )
    )


def build_weekly_sales_trend(pick_success: DataFrame, extract: Extract) -> DataFrame:
    """Return one row per ``psr`` store and calendar week in the report's range, filling weeks without sales with 0."""
    weeks = get_fiscal_calendar(extract).select("fy_pw").distinct()
    weeks = weeks.withColumn("week_no", row_number().over(Window.orderBy("fy_pw")))
    weeks = extract.broadcast_if_small(weeks, "dim_date")
    # The unpartitioned window is safe: it sees at most one row per store and calendar week, regardless of order volume.
    global_window = Window.partitionBy()
    sales = (
        pick_success.join(weeks, "fy_pw")
        .groupBy("store_no", "week_no")
        .agg(coalesce_zero(F.sum("wk_net_sales")).alias("net_sales"))
        .withColumns(
            {
                "first": F.min("week_no").over(global_window),
                "last": F.max("week_no").over(global_window),
            }
        )
    )
    series = fill_series_gaps(
        sales, ["store_no"], "week_no", col("first"), col("last"), ["net_sales"]
    )
    store_window = Window.partitionBy("store_no").orderBy("fy_pw")
    ytd_window = Window.partitionBy("store_no", year_label("fy_pw")).orderBy("fy_pw")
    return series.join(weeks, "week_no").select(
        "store_no",
        "fy_pw",
        "net_sales",
        lag("net_sales").over(store_window).alias("previous_week"),
        avg("net_sales").over(store_window.rowsBetween(-3, 0)).alias("average_4_weeks"),
        F.sum("net_sales").over(ytd_window).alias("year_to_date"),
        prior_year_value("net_sales", "fy_pw", "store_no").alias("last_year"),
    )


def build_delivery_mode_mix(mode_share: DataFrame) -> DataFrame:
    """Compute order and consignment shares for each row of ``delivery_mode_share``."""
    return mode_share.select(
        "fy_pw",
        "delivery_mode",
        share_of_group_total("count_ord_no", "fy_pw").alias("order_share"),
        share_of_group_total("count_con_no", "fy_pw").alias("consignment_share"),
        safe_divide("count_con_no", "count_ord_no").alias("consignments_per_order"),
    ).withColumn(
        "order_share_last_year",
        prior_year_value("order_share", "fy_pw", "delivery_mode"),
    )

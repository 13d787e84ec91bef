"""Backlog metrics: ageing of open consignments, historical backlog and queue depth."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from pickpace.functions.columns import to_flag
from pickpace.functions.fulfilment import finish_time, is_open
from pickpace.functions.times import date_of, time_bucket_index, system_time
from pickpace.operators.joins import collapse_to_weighted
from pickpace.operators.lookups import with_codes
from pickpace.operators.records import get_dispatched_consignments
from pickpace.operators.series import fill_series_gaps, running_totals
from pickpace.operators.versions import latest_value_aggs
from pickpace.reports.open_work import get_weighted_open_orders
from pickpace.rules import AS_OF, REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.workspace import materialize

_AGE_BANDS = {
    "days_0_1": "age <= 1",
    "days_2_3": "age BETWEEN 2 AND 3",
    "days_4_7": "age BETWEEN 4 AND 7",
    "days_8_30": "age BETWEEN 8 AND 30",
    "days_over_30": "age > 30",
}

# Each warehouse's queue events are partitioned into time buckets of this size, which can be processed in parallel.
_QUEUE_BUCKET_SECONDS = 6 * 3600

_ONE_DAY = timedelta(days=1)


def open_order_ageing(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ageing table of deduplicated open consignments per state and delivery type."""
    return build_open_order_ageing(
        get_weighted_open_orders(Extract.open(spark, folder), as_of)
    )


def daily_backlog(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return arrivals, completions and end-of-day backlog per warehouse for every full day up to ``as_of``."""
    return build_daily_backlog(
        Extract.open(spark, folder), since, system_time(as_of).date() - _ONE_DAY
    )


def open_consignments_point_in_time(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild start-of-week snapshots of open consignments from version history; ``open_orders`` is current only."""
    return build_open_consignments_point_in_time(
        Extract.open(spark, folder), since, system_time(as_of).date()
    )


def queue_depth_at_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse queue depth at the time each consignment was dispatched."""
    return build_queue_depth_at_dispatch(Extract.open(spark, folder))


def build_open_order_ageing(open_orders: DataFrame) -> DataFrame:
    """Count distinct ``open_orders`` consignment numbers per state, type and age band, using their maximum age."""
    return (
        open_orders.groupBy("state_abv", "ofc_type", "conno")
        .agg(F.max("order_age").alias("age"))
        .groupBy("state_abv", "ofc_type")
        .agg(
            count("*").alias("open_consignments"),
            *(
                count_if(expr(condition)).alias(band)
                for band, condition in _AGE_BANDS.items()
            ),
            F.max("age").alias("oldest_age"),
        )
    )


def build_daily_backlog(
    extract: Extract, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per warehouse and day, including days with no activity. Finish dates never precede arrival."""
    # Clamp events before the range to the day before it, and later or missing events to the day after it.
    day_before = lit(start_date - _ONE_DAY)
    day_after = lit(end_date + _ONE_DAY)
    arrival_date = least(greatest(date_of("sent_ts"), day_before), day_after)
    finish_date = greatest(least(date_of(finish_time()), day_after), arrival_date)
    daily_counts = (
        get_dispatched_consignments(extract, "packed_ts", "cancel_ts")
        .select(
            "p_warehouse",
            posexplode(array(arrival_date, finish_date)).alias(
                "is_finish", "report_date"
            ),
        )
        .groupBy("p_warehouse", "report_date")
        .agg(expr("sum(1 - is_finish) AS arrived"), expr("sum(is_finish) AS finished"))
    )
    cumulative_window = Window.partitionBy("p_warehouse").orderBy("report_date")
    return (
        fill_series_gaps(
            daily_counts,
            ["p_warehouse"],
            "report_date",
            day_before,
            day_after,
            ["arrived", "finished"],
        )
        .withColumn(
            "backlog", F.sum(col("arrived") - col("finished")).over(cumulative_window)
        )
        .filter((col("report_date") > day_before) & (col("report_date") < day_after))
    )


def build_open_consignments_point_in_time(
    extract: Extract, start_date: date, end_date: date
) -> DataFrame:
    """Count open consignments by status at 00:00 each Monday in the range, using the highest version before then.

    To avoid a cross join of versions and Mondays, each version gets a validity interval of snapshot indexes. Identical
    intervals are aggregated first, and only those counts are exploded into weekly rows.
    """
    first_monday = start_date + timedelta(days=-start_date.weekday() % 7)
    num_snapshots = (end_date - first_monday).days // 7 + 1

    def next_snapshot_index(ts_col: str) -> Column:
        return floor(datediff(date_of(ts_col), lit(first_monday)) / 7).cast("int") + 1

    # Only the latest version per consignment and week matters, which caps each window partition at one row per week.
    versions = (
        extract.consignments.withColumn(
            "seen_from", greatest(next_snapshot_index("modifiedts"), lit(0))
        )
        .filter(col("seen_from") < num_snapshots)
        .groupBy("con_pk", "seen_from")
        .agg(
            *latest_value_aggs(
                "version_no", "cir_isdeleted", "p_status", "sent_ts", "cancel_ts"
            )
        )
    )
    higher_versions = (
        Window.partitionBy("con_pk")
        .orderBy(desc("version_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = versions.withColumn(
        "seen_through",
        coalesce(F.min("seen_from").over(higher_versions), lit(num_snapshots)) - 1,
    )
    open_versions = with_codes(versions, extract, "status").filter(
        is_open() & ~col("cir_isdeleted")
    )
    open_versions = open_versions.filter("seen_from <= seen_through").withColumn(
        "old_from", next_snapshot_index("sent_ts") + 1
    )
    return (
        collapse_to_weighted(
            open_versions, "status", "seen_from", "seen_through", "old_from"
        )
        .withColumn("monday", explode(sequence("seen_from", "seen_through")))
        .groupBy(
            date_add(lit(first_monday), col("monday") * 7).alias("snapshot_date"),
            "status",
        )
        .agg(
            expr("sum(weight) AS open_consignments"),
            expr("sum(if(monday >= old_from, weight, 0)) AS older_than_7_days"),
        )
    )


def build_queue_depth_at_dispatch(extract: Extract) -> DataFrame:
    """Count unfinished consignments sent strictly before each dispatch, and all those sent in the preceding 24 hours.

    Both metrics are running totals over entry and exit events, which avoids a self-join of consignments.
    """
    queue_intervals = get_dispatched_consignments(
        extract, "packed_ts", "cancel_ts"
    ).select(
        "con_pk",
        "p_warehouse",
        "sent_ts",
        finish_time().alias("finish_ts"),
        (1 - to_flag(finish_time() <= col("sent_ts"))).alias("queues"),
    )
    queue_intervals = materialize(queue_intervals, "stays")
    events = queue_intervals.selectExpr(
        "p_warehouse",
        """stack(3,
            sent_ts,                     1, queues,  queues,  1,
            finish_ts,                   0, 0,      -queues,  0,
            sent_ts + INTERVAL 24 HOURS, 0, 0,       0,      -1
        ) AS (moment, sent, joined, queued, recent)""",
    )
    time_bucket = time_bucket_index("moment", _QUEUE_BUCKET_SECONDS)
    totals = running_totals(
        events,
        ["p_warehouse"],
        "moment",
        time_bucket,
        ["sent", "joined", "queued", "recent"],
    )
    queue_depths = totals.filter("sent > 0").selectExpr(
        "p_warehouse",
        "moment AS sent_ts",
        "running_queued - joined AS queue_depth",
        "running_recent - recent AS sent_last_24h",
    )
    return queue_intervals.join(queue_depths, ["p_warehouse", "sent_ts"]).select(
        "con_pk", *queue_depths.columns
    )

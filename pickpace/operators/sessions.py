"""Sessionize events using an inactivity gap.

Events in the same gap-sized time bucket always belong to the same session, so they are pre-aggregated to one span per
bucket. The number of spans per key is then bounded by the buckets in its lifetime, regardless of its event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from pickpace.functions.times import time_bucket_index


def aggregate_event_spans(
    events: DataFrame, key: str, time_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate to one row per key and time bucket, with ``session_start``, ``session_end`` and an ``events`` count."""
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    return (
        events.groupBy(
            key, time_bucket_index(time_col, gap_minutes * 60).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("events"),
        )
        .drop("_slot")
    )


def assign_session_numbers(spans: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Assign the same ``session_no`` to spans of a key that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    numbered = spans.withColumn("_opens", is_new_session).withColumn(
        "session_no", count_if("_opens").over(window)
    )
    return numbered.drop("_opens")

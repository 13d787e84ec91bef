"""Measure a feed's replication lag to detect when reports are based on stale data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.times import seconds_between
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path
from pickpace.streaming.feed import REPLAY_BATCHES, start_foreach_batch, replay_feed

LATENESS_THRESHOLD_SECONDS = 3600

_INPUT_COLUMNS = ("modifiedts", "cir_loadedts")


def stream_feed_lateness(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return the row count, late row count and max delay per 24-hour sliding window."""
    output = output or new_scratch_path(spark, "lateness")
    staging_dir = f"{output}/feed_lateness.replay"
    changes_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _INPUT_COLUMNS,
        batches,
        state_partitions,
    )
    start_feed_lateness_stream(changes_df, output).awaitTermination()
    return feed_lateness(spark, output).read()


def feed_lateness(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of lateness metrics, with one row per non-empty window."""
    return StoredTable(spark, f"{output}/feed_lateness", key=["window_start"])


def start_feed_lateness_stream(
    changes_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates lateness metrics for any replicated table.

    Every row is counted in the four overlapping 24-hour windows that contain its load time.
    """
    delay_seconds = greatest(seconds_between("modifiedts", "cir_loadedts"), lit(0))
    metrics_df = (
        changes_df.select("cir_loadedts", delay_seconds.alias("delay"))
        .groupBy(
            window("cir_loadedts", "24 hours", "6 hours").start.alias("window_start")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > LATENESS_THRESHOLD_SECONDS).alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    table = feed_lateness(changes_df.sparkSession, output)
    return start_foreach_batch(metrics_df, table, table.upsert, interval)

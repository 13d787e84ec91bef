"""Sessionize packing events per warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, row_number
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.times import timestamp_ntz_literal
from pickpace.operators.joins import make_key_filter
from pickpace.operators.sessions import aggregate_event_spans, assign_session_numbers
from pickpace.sources.stored import TOMBSTONE_COLUMN, StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import REPLAY_BATCHES, start_foreach_batch, replay_feed
from pickpace.streaming.state import deduplicate_stream

SESSION_GAP_MINUTES = 30

_EVENT_COLUMNS = ("con_pk", "p_warehouse", "packed_ts")


def stream_packing_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    gap_minutes: int = SESSION_GAP_MINUTES,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return packing sessions, split at inactivity gaps over ``gap_minutes``."""
    output = output or new_scratch_path(spark, "packing-sessions")
    staging_dir = f"{output}/packing_sessions.replay"
    changes_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _EVENT_COLUMNS,
        batches,
        state_partitions,
    )
    start_packing_sessions_stream(changes_df, output, gap_minutes).awaitTermination()
    return packing_sessions(spark, output).read()


def packing_sessions(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of packing sessions per warehouse."""
    return StoredTable(
        spark, f"{output}/packing_sessions", key=["p_warehouse", "session_start"]
    )


def start_packing_sessions_stream(
    changes_df: DataFrame,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges new packing events into the stored sessions.

    A late event may move a session's start or merge two sessions. Spark's session windows are not used because they
    would drop late events and process each warehouse in a single task.
    """
    table = packing_sessions(changes_df.sparkSession, output)

    def process_batch(events_df: DataFrame, position: dict) -> None:
        new_spans_df = aggregate_event_spans(
            events_df, "p_warehouse", "packed_ts", gap_minutes
        ).withColumnRenamed("events", "packed")
        with scratch_copy(
            table.spark, new_spans_df.withColumn("is_new", lit(True)), "new-spans"
        ) as spans_df:
            if table.exists:
                spans_df = spans_df.unionByName(
                    _read_candidate_sessions(table, spans_df, gap_minutes).withColumn(
                        "is_new", lit(False)
                    )
                )
            table.upsert(
                _build_session_updates(
                    assign_session_numbers(spans_df, "p_warehouse", gap_minutes)
                ),
                position,
            )

    return start_foreach_batch(
        deduplicate_stream(changes_df.select(*_EVENT_COLUMNS).dropna()),
        table,
        process_batch,
        interval,
    )


def _read_candidate_sessions(
    table: StoredTable, spans_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Read the stored sessions for the spans' warehouses that had not timed out before the earliest span started."""
    earliest_start = timestamp_ntz_literal(
        spans_df.agg(F.min("session_start")).first()[0] or datetime.max
    )
    sessions_df = table.read(make_key_filter(spans_df, "p_warehouse"))
    return sessions_df.filter(
        col("session_end") >= earliest_start - make_dt_interval(mins=lit(gap_minutes))
    )


def _build_session_updates(spans_df: DataFrame) -> DataFrame:
    """For each session with a new span, merge all its spans into the first and emit tombstones for the rest."""
    session_window = Window.partitionBy("p_warehouse", "session_no")
    merged_df = spans_df.select(
        "p_warehouse",
        "session_start",
        F.max("session_end").over(session_window).alias("session_end"),
        F.sum("packed").over(session_window).alias("packed"),
        (row_number().over(session_window.orderBy("session_start")) > 1).alias(
            TOMBSTONE_COLUMN
        ),
        F.max("is_new").over(session_window).alias("changed"),
    )
    return merged_df.filter("changed").drop("changed")

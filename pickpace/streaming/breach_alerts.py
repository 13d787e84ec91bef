"""Alerts for click-and-collect promises that pass without the parcel being ready."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, least, when
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.columns import first_matching_label
from pickpace.functions.fulfilment import is_pickup
from pickpace.functions.times import minutes_between, timestamp_ntz_literal
from pickpace.operators.joins import union_all
from pickpace.operators.lookups import with_codes
from pickpace.sources.extract import Extract
from pickpace.sources.stored import TOMBSTONE_COLUMN, StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import REPLAY_BATCHES, start_foreach_batch, replay_feed
from pickpace.streaming.state import track_consignment_states

_PROMISE_COLUMNS = ("con_no", "p_warehouse", "promise_ts", "ready_ts", "cancel_ts")
_STATE_COLUMNS = (*_PROMISE_COLUMNS, "p_ofcorderdeliverytype", "cir_isdeleted")
_INPUT_COLUMNS = ("con_pk", "version_no", "modifiedts", *_STATE_COLUMNS)


def stream_pickup_breach_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return the pickups that missed their promised time, with minutes overdue."""
    output = output or new_scratch_path(spark, "breach-alerts")
    staging_dir = f"{output}/unmet_promises.replay"
    changes_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _INPUT_COLUMNS,
        batches,
        state_partitions,
    )
    start_pickup_breach_stream(
        changes_df, Extract.open(spark, folder), output
    ).awaitTermination()
    return read_pickup_alerts(spark, output)


def unmet_promises(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of pickups not ready or cancelled by their promised time. Rows with an ``outcome`` are alerts."""
    return StoredTable(spark, f"{output}/unmet_promises", key=["con_pk"])


def read_pickup_alerts(spark: SparkSession, output: str) -> DataFrame:
    alerts_df = unmet_promises(spark, output).read().filter("outcome IS NOT NULL")
    return alerts_df.select(
        "con_pk", "con_no", "p_warehouse", "promise_ts", "outcome", "minutes_overdue"
    )


def start_pickup_breach_stream(
    changes_df: DataFrame, extract: Extract, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that raises, updates and retracts breach alerts.

    The current time is the feed's maximum event time, which is stored with each commit. As it advances, stored
    promises are re-evaluated, so an alert is raised even if its consignment receives no further updates.
    """
    spark = changes_df.sparkSession
    table = unmet_promises(spark, output)

    def process_batch(batch_df: DataFrame, position: dict) -> None:
        with scratch_copy(spark, batch_df, "changed-consignments") as states_df:
            max_event_time = (
                states_df.agg(F.max("last_change")).first()[0] or datetime.min
            )
            promises_df = _build_promise_updates(states_df, extract)
            if table.exists:
                max_event_time = max(
                    max_event_time, datetime.fromisoformat(table.position["clock"])
                )
                pending_df = table.read().filter(
                    "outcome IS NULL OR outcome = 'waiting'"
                )
                unchanged_overdue_df = pending_df.filter(
                    col("promise_ts") < timestamp_ntz_literal(max_event_time)
                ).join(states_df, "con_pk", "left_anti")
                promises_df = union_all(
                    [
                        promises_df,
                        unchanged_overdue_df.select("con_pk", *_PROMISE_COLUMNS),
                    ]
                )
            table.upsert(
                _with_breach_outcome(promises_df, max_event_time),
                {**position, "clock": max_event_time.isoformat()},
            )

    return start_foreach_batch(
        track_consignment_states(
            changes_df, *_STATE_COLUMNS, last_change=F.max("modifiedts")
        ),
        table,
        process_batch,
        interval,
    )


def _build_promise_updates(states_df: DataFrame, extract: Extract) -> DataFrame:
    """Return upserts for changed pickups with an unmet promise, and tombstones for all other changed consignments."""
    is_met = (least("ready_ts", "cancel_ts") <= col("promise_ts")).eqNullSafe(True)
    is_unmet = (
        is_pickup() & isnotnull("promise_ts") & ~is_met & ~col("cir_isdeleted")
    ).eqNullSafe(True)
    return with_codes(states_df, extract, "ofc_type").select(
        "con_pk", *_PROMISE_COLUMNS, (~is_unmet).alias(TOMBSTONE_COLUMN)
    )


def _with_breach_outcome(promises_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``outcome`` and ``minutes_overdue``, which are null unless the promised time is before ``as_of``."""
    now = timestamp_ntz_literal(as_of)
    is_overdue = col("promise_ts") < now
    outcome = first_matching_label(
        ready_late=isnotnull("ready_ts"), cancelled_late=isnotnull("cancel_ts")
    )
    return promises_df.withColumns(
        {
            "outcome": when(is_overdue, outcome.otherwise("waiting")),
            "minutes_overdue": when(
                is_overdue,
                minutes_between("promise_ts", coalesce("ready_ts", "cancel_ts", now)),
            ),
        }
    )

"""Match orders to consignments to detect orders that are not sent to a warehouse in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.fulfilment import is_original_order
from pickpace.operators.joins import make_key_filter, prepare_for_skew_join, union_all
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import (
    REPLAY_BATCHES,
    start_foreach_batch,
    is_batch_committed,
    replay_feed,
)
from pickpace.streaming.state import deduplicate_stream

MATCH_WINDOW_MINUTES = 60

_ORDER_CREATED_COLUMNS = ("ord_pk", "createdts")
_ORDER_COLUMNS = (*_ORDER_CREATED_COLUMNS, "p_originalversion")
_DISPATCH_COLUMNS = ("ord_pk", "con_pk", "sent_ts")


def stream_order_dispatch_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    within_minutes: int = MATCH_WINDOW_MINUTES,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay both feeds and return each order with a count of consignments sent within ``within_minutes`` of it."""
    output = output or new_scratch_path(spark, "dispatch-match")
    staging_dir = f"{output}/order_dispatches.replay"
    orders_df = replay_feed(
        spark,
        folder,
        "orders_all",
        staging_dir,
        _ORDER_COLUMNS,
        batches,
        state_partitions,
    )
    consignments_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _DISPATCH_COLUMNS,
        batches,
        state_partitions,
    )
    start_order_dispatch_stream(
        orders_df, consignments_df, output, within_minutes
    ).awaitTermination()
    return order_dispatches(spark, output).read()


def order_dispatches(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of matched and stalled orders."""
    return StoredTable(spark, f"{output}/order_dispatches", key=["ord_pk", "createdts"])


def start_order_dispatch_stream(
    orders_df: DataFrame,
    consignments_df: DataFrame,
    output: str,
    within_minutes: int = MATCH_WINDOW_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that logs events from both streams and recomputes the match for each order with new events.

    A stream-stream outer join would emit an unmatched order only once it stopped accepting late consignments. Here an
    order is stored as stalled immediately and updated when its consignment arrives. Row versions repeat the same
    creation and dispatch timestamps, so events are deduplicated before they are stored or trigger a match.
    """
    spark = consignments_df.sparkSession
    matches_table = order_dispatches(spark, output)
    events_table = StoredTable(spark, f"{output}/order_dispatch_events")

    def process_batch(batch_df: DataFrame, position: dict) -> None:
        with scratch_copy(spark, batch_df, "dispatch-events") as new_events_df:
            if not is_batch_committed(events_table, position):
                events_table.append(
                    new_events_df.sortWithinPartitions("ord_pk"), position
                )
            matches_table.upsert(
                _match_orders_to_dispatches(
                    events_table.read(make_key_filter(new_events_df, "ord_pk")),
                    within_minutes,
                ),
                position,
            )

    events_df = union_all(
        [
            consignments_df.select(*_DISPATCH_COLUMNS).dropna(),
            orders_df.filter(is_original_order()).select(*_ORDER_CREATED_COLUMNS),
        ]
    )
    return start_foreach_batch(
        deduplicate_stream(events_df), matches_table, process_batch, interval
    )


def _match_orders_to_dispatches(events_df: DataFrame, within_minutes: int) -> DataFrame:
    """Join each order to its events and aggregate the dispatches within the match window.

    Every order matches its own creation event, so the inner join retains orders without consignments.
    """
    orders_df = (
        events_df.filter("createdts IS NOT NULL")
        .select("ord_pk", "createdts")
        .distinct()
    )
    created_ts = col("createdts")
    is_within_window = col("sent_ts").between(
        created_ts, created_ts + make_dt_interval(mins=lit(within_minutes))
    )
    return (
        events_df.drop("createdts")
        .join(prepare_for_skew_join(orders_df, "ord_pk"), "ord_pk")
        .groupBy("ord_pk", "createdts")
        .agg(
            countDistinct(when(is_within_window, col("con_pk"))).alias("consignments"),
            F.min(when(is_within_window, col("sent_ts"))).alias("first_sent"),
        )
        .withColumn("stalled", col("consignments") == 0)
    )

"""Consignments sent, packed and cancelled per warehouse and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.times import hour_start
from pickpace.operators.joins import join_null_safe, make_key_filter
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import REPLAY_BATCHES, start_foreach_batch, replay_feed
from pickpace.streaming.state import deduplicate_stream

_EVENT_TIME_COLUMNS = {
    "sent": "sent_ts",
    "packed": "packed_ts",
    "cancelled": "cancel_ts",
}
_INPUT_COLUMNS = ("con_pk", "p_warehouse", *_EVENT_TIME_COLUMNS.values())


def stream_hourly_throughput(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return the hourly counts of consignments sent, packed and cancelled."""
    output = output or new_scratch_path(spark, "throughput")
    workspace = f"{output}/hourly_throughput.replay"
    changes = replay_feed(
        spark,
        folder,
        "consignments",
        workspace,
        _INPUT_COLUMNS,
        batches,
        state_partitions,
    )
    start_hourly_throughput_stream(changes, output).awaitTermination()
    return hourly_throughput(spark, output).read()


def hourly_throughput(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of counts, which has one row per warehouse and hour with at least one event."""
    return StoredTable(
        spark, f"{output}/hourly_throughput", key=["p_warehouse", "hour_start"]
    )


def start_hourly_throughput_stream(
    changes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that upserts hourly counts. Events are deduplicated because later versions repeat them."""
    table = hourly_throughput(changes.sparkSession, output)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in _EVENT_TIME_COLUMNS)
        )

    def process_batch(batch_df: DataFrame, position: dict) -> None:
        indicator_exprs = (
            f"bigint(kind = {kind}) AS {name}"
            for kind, name in enumerate(_EVENT_TIME_COLUMNS)
        )
        with scratch_copy(
            table.spark,
            sum_counts(batch_df.selectExpr(*table.key, *indicator_exprs)),
            "new-events",
        ) as hourly_counts:
            if table.exists:
                existing_counts = join_null_safe(
                    table.read(make_key_filter(hourly_counts, "hour_start")),
                    hourly_counts,
                    table.key,
                    "left_semi",
                )
                hourly_counts = sum_counts(hourly_counts.unionByName(existing_counts))
            table.upsert(hourly_counts, position)

    events = (
        changes.select(
            "con_pk",
            "p_warehouse",
            posexplode(array(*_EVENT_TIME_COLUMNS.values())).alias("kind", "time"),
        )
        .filter("time IS NOT NULL")
        .select("con_pk", "p_warehouse", "kind", hour_start("time").alias("hour_start"))
    )
    return start_foreach_batch(
        deduplicate_stream(events), table, process_batch, interval
    )

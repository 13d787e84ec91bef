"""Maintain a live table of open consignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.fulfilment import is_open
from pickpace.operators.lookups import with_codes
from pickpace.sources.extract import Extract
from pickpace.sources.stored import TOMBSTONE_COLUMN, StoredTable
from pickpace.sources.workspace import new_scratch_path
from pickpace.streaming.feed import REPLAY_BATCHES, start_foreach_batch, replay_feed
from pickpace.streaming.state import track_consignment_states

_STATE_COLUMNS = (
    "con_no",
    "p_warehouse",
    "p_status",
    "p_ofcorderdeliverytype",
    "sent_ts",
    "cancel_ts",
    "modifiedts",
)
_INPUT_COLUMNS = ("con_pk", "version_no", "cir_isdeleted", *_STATE_COLUMNS)


def stream_open_consignments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return the consignments that are not completed, cancelled or deleted."""
    output = output or new_scratch_path(spark, "open-board")
    staging_dir = f"{output}/open_board.replay"
    changes_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _INPUT_COLUMNS,
        batches,
        state_partitions,
    )
    start_open_consignments_stream(
        changes_df, Extract.open(spark, folder), output
    ).awaitTermination()
    return open_board(spark, output).read()


def open_board(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table, with one row per open consignment."""
    return StoredTable(spark, f"{output}/open_board", key=["con_pk"])


def start_open_consignments_stream(
    changes_df: DataFrame, extract: Extract, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts open consignments and deletes the rest.

    The streaming state holds each consignment's highest version, so a late-arriving older version never reopens it.
    """
    table = open_board(changes_df.sparkSession, output)

    def process_batch(states_df: DataFrame, position: dict) -> None:
        is_active = (is_open() & ~col("cir_isdeleted")).eqNullSafe(True)
        enriched_df = with_codes(states_df, extract, "status", "ofc_type")
        output_columns = (
            "con_pk",
            "con_no",
            "p_warehouse",
            "status",
            "ofc_type",
            "sent_ts",
            "modifiedts AS last_change",
        )
        table.upsert(
            enriched_df.withColumn(TOMBSTONE_COLUMN, ~is_active).selectExpr(
                *output_columns, TOMBSTONE_COLUMN
            ),
            position,
        )

    return start_foreach_batch(
        track_consignment_states(changes_df, "cir_isdeleted", *_STATE_COLUMNS),
        table,
        process_batch,
        interval,
    )

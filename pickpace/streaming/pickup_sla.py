"""The click-and-collect service report, kept current from consignment changes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, when
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.fulfilment import is_pickup_outcome_known
from pickpace.functions.times import date_of, system_time, is_in_date_range
from pickpace.operators.scope import scope_to_consignments
from pickpace.reports.pickup_sla import (
    count_promises,
    with_store_details,
    get_eligible_promises,
)
from pickpace.rules import AS_OF, REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import (
    REPLAY_BATCHES,
    start_foreach_batch,
    is_batch_committed,
    replay_feed,
)
from pickpace.streaming.state import track_consignment_states

_STATE_COLUMNS = (
    "con_no",
    "ord_pk",
    "p_warehouse",
    "p_ofcorderdeliverytype",
    "cir_isdeleted",
)
_TIME_COLUMNS = ("sent_ts", "promise_ts", "packed_ts", "ready_ts", "cancel_ts")
_INPUT_COLUMNS = ("con_pk", "version_no", *_STATE_COLUMNS, *_TIME_COLUMNS)


def stream_cc_sla(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay the consignment feed and return the click-and-collect report over each consignment's highest version."""
    output = output or new_scratch_path(spark, "pickup-sla")
    staging_dir = f"{output}/live_cc_sla.replay"
    changes_df = replay_feed(
        spark,
        folder,
        "consignments",
        staging_dir,
        _INPUT_COLUMNS,
        batches,
        state_partitions,
    )
    start_cc_sla_stream(
        changes_df, Extract.open(spark, folder), output, as_of
    ).awaitTermination()
    return live_cc_sla(spark, output).read()


def live_cc_sla(spark: SparkSession, output: str) -> StoredTable:
    """Return the SLA report table, in which an upsert replaces all rows for a sent date."""
    return StoredTable(spark, f"{output}/live_cc_sla", key=["stw_date"])


def start_cc_sla_stream(
    changes_df: DataFrame,
    extract: Extract,
    output: str,
    as_of: datetime | Callable[[], datetime] = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each consignment's promises and recomputes the dates affected by each batch.

    The streaming state tracks every sent date a consignment has had, so when its date changes, the previous one is
    recomputed too. Promises are stored sorted by date, and only those for affected dates are read. Orders and lookup
    tables are reloaded for each batch.

    ``as_of`` is a fixed timestamp or a callable evaluated once per batch. When it changes, the batch also recomputes
    the dates of promises that fell due between the two values, even if their consignments received no updates.
    """
    spark = changes_df.sparkSession
    report_table = live_cc_sla(changes_df.sparkSession, output)
    promises_table = StoredTable(
        spark, f"{output}/pickup_promises", key=["stw_date", "con_pk"]
    )

    def get_affected_dates(
        changed_keys_df: DataFrame, batch_as_of: datetime
    ) -> DataFrame:
        dates_df = changed_keys_df.select("stw_date")
        previous_as_of = (
            datetime.fromisoformat(report_table.position["as_of"])
            if report_table.exists
            else batch_as_of
        )
        if previous_as_of != batch_as_of:
            earlier, later = sorted((previous_as_of, batch_as_of))
            dates_df = dates_df.union(
                promises_table.read()
                .filter(
                    is_pickup_outcome_known(later) & ~is_pickup_outcome_known(earlier)
                )
                .select("stw_date")
            )
        return dates_df.distinct()

    def process_batch(batch_df: DataFrame, position: dict) -> None:
        batch_as_of = system_time(as_of() if callable(as_of) else as_of)
        with scratch_copy(spark, batch_df, "changed-consignments") as states_df:
            scoped_extract = scope_to_consignments(extract.reopened(), states_df)
            changed_keys_df = states_df.select(
                explode("sent_days").alias("stw_date"), "con_pk"
            )
            if not is_batch_committed(promises_table, position):
                promises_df = get_eligible_promises(
                    states_df.filter("NOT cir_isdeleted"), scoped_extract
                )
                promises_table.upsert(
                    promises_df.sortWithinPartitions("stw_date"),
                    position,
                    clear=changed_keys_df,
                )
            affected_dates_df = get_affected_dates(changed_keys_df, batch_as_of)
            is_affected_date = col("stw_date").isin(
                [day for (day,) in affected_dates_df.collect()]
            )
            counts_df = count_promises(
                promises_table.read(lambda df: df.filter(is_affected_date)), batch_as_of
            )
            report_table.upsert(
                with_store_details(counts_df, scoped_extract),
                {**position, "as_of": batch_as_of.isoformat()},
                clear=affected_dates_df,
            )

    sent_days = collect_set(
        when(is_in_date_range("sent_ts", REPORTS_SINCE), date_of("sent_ts"))
    )
    return start_foreach_batch(
        track_consignment_states(
            changes_df, *_STATE_COLUMNS, *_TIME_COLUMNS, sent_days=sent_days
        ),
        report_table,
        process_batch,
        interval,
    )

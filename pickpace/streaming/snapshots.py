"""Point-in-time snapshots of pickup service and open work per state, one for each as-of time the caller requests.

Snapshot requests (``presents``) form a second stream that is unioned with the consignment feed, so a request triggers
a micro-batch even when the feed is idle, and one checkpoint covers both. The contribution of each consignment version
is computed once, on arrival.

All measures are additive over consignment numbers, so snapshots are computed incrementally: take the previous (base)
snapshot, subtract the old contributions of the changed numbers and add their new ones. Only the history of those
numbers is shuffled. Late-arriving rows correct the affected snapshots in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from pickpace.functions.columns import to_flag, coalesce_zero, safe_divide
from pickpace.functions.fulfilment import is_pickup_outcome_known, is_ready_in_time
from pickpace.functions.times import date_of, system_time, timestamp_ntz_literal
from pickpace.operators.joins import filter_by_keys, union_all
from pickpace.operators.lookups import with_location
from pickpace.operators.scope import scope_to_consignments
from pickpace.reports.open_work import get_open_consignments_by_state
from pickpace.reports.pickup_sla import PROMISE_COLUMNS, get_eligible_promises
from pickpace.rules import SNAPSHOT_TIMES
from pickpace.sources.extract import Extract
from pickpace.sources.files import Folder
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy
from pickpace.streaming.feed import (
    REPLAY_BATCHES,
    start_foreach_batch,
    is_batch_committed,
    replay_feed,
)

_VERSION_KEY = ("con_pk", "version_no")
_FOREIGN_KEYS = ("ord_pk", "p_warehouse", "p_status", "p_ofcorderdeliverytype")
_TIME_COLUMNS = (
    "sent_ts",
    "promise_ts",
    "packed_ts",
    "ready_ts",
    "cancel_ts",
    "cir_loadedts",
)
_INPUT_COLUMNS = (
    *_VERSION_KEY,
    "con_no",
    "cir_isdeleted",
    *_FOREIGN_KEYS,
    *_TIME_COLUMNS,
)

# ``order_days`` is the sum of the open consignments' order dates, in days since the epoch.
_MEASURE_COLUMNS = ("pickups_due", "pickups_on_time", "open_consignments", "order_days")

# Predicates for the row types in the history table. Each type is written to separate files, so these filters skip the
# other types' files. A filter on a timestamp_ntz column would not, because Spark doesn't push it down to Parquet.
_IS_LOAD_ROW = "stw_date IS NULL AND order_day IS NULL"
_IS_PROMISE_ROW = "stw_date IS NOT NULL"
_IS_OPEN_ROW = "order_day IS NOT NULL"


def stream_service_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    presents: Sequence[datetime] = SNAPSHOT_TIMES,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the consignment feed and return pickups and open work per state as of each time in ``presents``."""
    if not presents:
        raise ValueError("name at least one present")
    output = output or new_scratch_path(spark, "service-snapshots")
    changes = replay_feed(
        spark,
        folder,
        "consignments",
        f"{output}/service_snapshots.replay",
        _INPUT_COLUMNS,
        batches,
    )
    query = start_service_snapshots_stream(
        changes, Extract.open(spark, folder), output, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for as_of in presents:
            request_snapshot(spark, output, as_of, wait_for=query)
    finally:
        query.stop()
    return service_snapshots(spark, output)


def service_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored snapshots: one row per as-of time and state with a pickup due or an open consignment."""
    return _get_snapshot_table(spark, output).read().drop("order_days")


def request_snapshot(
    spark: SparkSession,
    output: str,
    present: datetime,
    wait_for: StreamingQuery | None = None,
) -> None:
    """Request a snapshot from the stream that writes to ``output``. Idempotent, and callable from any process.

    If the running query is passed as ``wait_for``, block until the snapshot is stored.
    """
    present = system_time(present)
    request_dir = Folder(spark, f"{output}/presents")
    file_name = f"{present:%Y%m%dT%H%M%S%f}.txt"
    if file_name not in request_dir.names():
        request_dir.create_text(file_name, present.isoformat())
    while wait_for and present not in _get_completed_snapshot_times(
        _get_snapshot_table(spark, output)
    ):
        if not wait_for.isActive:
            raise wait_for.exception() or RuntimeError(
                "the stream was stopped before it took the snapshot"
            )
        wait_for.processAllAvailable()


def start_service_snapshots_stream(
    changes: DataFrame, extract: Extract, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a snapshot for each time passed to :func:`request_snapshot`.

    Requests and rows may arrive in any order. A snapshot uses the highest version of each consignment loaded by its
    as-of time, regardless of the current flag. Orders and lookups are read as they are when that version arrives.
    """
    spark = changes.sparkSession
    table = _get_snapshot_table(spark, output)
    history = StoredTable(spark, f"{output}/service_contributions")

    def process_batch(batch: DataFrame, position: dict) -> None:
        batch_id = position["batch"]
        completed_times = _get_completed_snapshot_times(table)
        with scratch_copy(spark, batch, "arrivals") as batch_df:
            requested_times, min_loaded_ts = batch_df.agg(
                collect_set("present"), F.min("cir_loadedts")
            ).first()
            if not is_batch_committed(history, position) and (
                min_loaded_ts or not history.exists
            ):
                contributions = _build_contributions(
                    batch_df.filter("cir_loadedts IS NOT NULL"), extract.reopened()
                )
                history.append(
                    contributions.withColumn("batch", lit(batch_id).cast("long")),
                    position,
                )
        bases = {
            as_of: max(
                (ts for ts in completed_times if ts < as_of), default=datetime.min
            )
            for as_of in {*requested_times} - completed_times
        }
        bases |= {
            as_of: as_of
            for as_of in completed_times
            if min_loaded_ts and min_loaded_ts <= as_of
        }
        if bases:
            snapshot_times = sorted(
                as_of.isoformat() for as_of in {*completed_times, *bases}
            )
            history_df = history.read()
            # The first snapshot is a full computation, so it only needs filtering to exclude rows with a null con_no.
            use_full_history = (
                not completed_times and history_df.filter("con_no IS NULL").isEmpty()
            )
            with (
                nullcontext(history_df)
                if use_full_history
                else _affected_history(history_df, bases, batch_id)
            ) as affected_df:
                partials = [
                    _compute_deltas(affected_df, bases, batch_id),
                    *(
                        [_carry_forward_base_totals(table, bases)]
                        if completed_times
                        else []
                    ),
                ]
                replaced_keys = spark.range(1).select(_explode_base_pairs(bases))
                table.upsert(
                    _aggregate_snapshots(union_all(partials)),
                    {**position, "presents": snapshot_times},
                    clear=replaced_keys,
                )

    request_stream = spark.readStream.text(f"{output}/presents/*.txt").selectExpr(
        "CAST(value AS timestamp_ntz) AS present"
    )
    return start_foreach_batch(
        union_all([changes.select(*_INPUT_COLUMNS), request_stream]),
        table,
        process_batch,
        interval,
    )


def _get_snapshot_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/service_snapshots", key=["as_of"])


def _get_completed_snapshot_times(table: StoredTable) -> set[datetime]:
    return (
        set(map(datetime.fromisoformat, table.position["presents"]))
        if table.exists
        else set()
    )


def _build_contributions(versions: DataFrame, extract: Extract) -> DataFrame:
    """Build three row types per version: its load time, its pickup promises, and the states in which it is open."""
    extract = scope_to_consignments(extract, versions)
    non_deleted = versions.filter("NOT cir_isdeleted")
    promise_rows = with_location(
        get_eligible_promises(non_deleted, extract, key=_VERSION_KEY), extract, "state"
    )
    order_day = unix_date(date_of("createdts")).cast("long").alias("order_day")
    open_rows = get_open_consignments_by_state(non_deleted, extract).select(
        *_VERSION_KEY, "con_no", "state", order_day
    )
    load_rows = versions.select(*_VERSION_KEY, "con_no", "cir_loadedts")
    # Load rows are not deduplicated: duplicates affect no measure, and keeping feed order allows skipping by key range.
    return union_all([load_rows, promise_rows.distinct(), open_rows.distinct()])


@contextmanager
def _affected_history(
    history: DataFrame, bases: dict[datetime, datetime], batch: int
) -> Iterator[DataFrame]:
    """Yield the history of consignments that may have changed since a base snapshot, and of any sharing their numbers.

    Each intermediate result is materialized for the duration of the ``with`` block. The next step reads it twice, and
    would otherwise repeat all upstream scans of the history.
    """
    loaded_ts = col("cir_loadedts")
    is_changed = (col("batch") == batch) & (
        loaded_ts <= timestamp_ntz_literal(max(bases))
    )
    if new_snapshot_bases := {
        as_of: base for as_of, base in bases.items() if base != as_of
    }:
        time_range = timestamp_ntz_literal(
            min(new_snapshot_bases.values())
        ), timestamp_ntz_literal(max(new_snapshot_bases))
        is_changed |= loaded_ts.between(*time_range) | (
            isnull("ready_ts") & col("promise_ts").between(*time_range)
        )
    key_mapping = history.filter(_IS_LOAD_ROW).select("con_pk", "con_no")
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(
                scratch_copy(history.sparkSession, df, "changed-history")
            )

        changed_pks = materialize(
            history.filter(is_changed & ~expr(_IS_OPEN_ROW)).select("con_pk").distinct()
        )
        changed_numbers = materialize(
            filter_by_keys(key_mapping, changed_pks, "con_pk")
            .select("con_no")
            .distinct()
        )
        affected_pks = materialize(
            filter_by_keys(key_mapping, changed_numbers, "con_no")
            .select("con_pk")
            .distinct()
        )
        yield materialize(filter_by_keys(history, affected_pks, "con_pk"))


def _compute_deltas(
    history: DataFrame, bases: dict[datetime, datetime], batch: int
) -> DataFrame:
    """Return signed deltas that add the history's contribution at each as-of time and retract it from the base."""
    signed_cutoffs = (
        struct(
            timestamp_ntz_literal(as_of).alias("as_of"),
            timestamp_ntz_literal(cutoff).alias("moment"),
            lit(sign).alias("sign"),
        )
        for as_of, base in bases.items()
        for cutoff, sign in ((as_of, 1), (base, -1))
    )
    sign = col("sign")
    is_visible = (sign > 0) | (col("batch") < batch)
    latest_versions = (
        history.filter(_IS_LOAD_ROW)
        .select(*_VERSION_KEY, "cir_loadedts", "batch", inline(array(*signed_cutoffs)))
        .filter(is_visible & (col("cir_loadedts") <= col("moment")))
        .groupBy("as_of", "moment", "sign", "con_pk")
        .agg(F.max("version_no").alias("version_no"))
    )
    contributions = history.join(latest_versions, list(_VERSION_KEY)).filter(is_visible)
    pickup_deltas = (
        contributions.filter(_IS_PROMISE_ROW)
        .filter(is_pickup_outcome_known(col("moment")))
        .select("as_of", "sign", "state", *PROMISE_COLUMNS)
        .distinct()
        .select(
            "as_of",
            "state",
            sign.alias("pickups_due"),
            (sign * to_flag(is_ready_in_time())).alias("pickups_on_time"),
        )
    )
    open_deltas = (
        contributions.filter(_IS_OPEN_ROW)
        .groupBy("as_of", "sign", "state", "con_no")
        .agg(F.min("order_day").alias("order_day"))
        .selectExpr(
            "as_of",
            "state",
            "sign AS open_consignments",
            "sign * order_day AS order_days",
        )
    )
    return union_all([pickup_deltas, open_deltas])


def _carry_forward_base_totals(
    table: StoredTable, bases: dict[datetime, datetime]
) -> DataFrame:
    """Return the stored totals of each base snapshot, keyed by the as-of times that build on it."""
    snapshots = table.read(
        lambda df: df.filter(col("as_of") >= timestamp_ntz_literal(min(bases.values())))
    )
    paired = snapshots.select(
        col("as_of").alias("taken"),
        "state",
        *_MEASURE_COLUMNS,
        _explode_base_pairs(bases),
    )
    return paired.filter("taken = base").select("as_of", "state", *_MEASURE_COLUMNS)


def _explode_base_pairs(bases: dict[datetime, datetime]) -> Column:
    pairs = (
        struct(
            timestamp_ntz_literal(as_of).alias("as_of"),
            timestamp_ntz_literal(base).alias("base"),
        )
        for as_of, base in bases.items()
    )
    return inline(array(*pairs))


def _aggregate_snapshots(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("as_of", "state").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in _MEASURE_COLUMNS)
    )
    total_age_days = unix_date(date_of("as_of")) * col("open_consignments") - col(
        "order_days"
    )
    nonzero_totals = totals.filter("pickups_due > 0 OR open_consignments > 0")
    return nonzero_totals.withColumn(
        "mean_order_age", safe_divide(total_age_days, "open_consignments")
    )

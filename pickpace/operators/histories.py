"""Skew-safe window operations over each record's version history.

Most records have a handful of versions, so one window partition per record is enough. A record stuck in an update loop
may have millions. In that case versions are processed in blocks, and only the first and last row of each block are
shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lag, lead, lit, struct

_VERSIONS_PER_BLOCK = 20_000


def choose_block_size(versions: DataFrame) -> int | None:
    """Return the block size, or ``None`` if the version range is too small for any record to need blocks."""
    min_version, max_version = versions.agg(
        F.min("version_no"), F.max("version_no")
    ).first()
    return (
        _VERSIONS_PER_BLOCK
        if min_version is not None and max_version - min_version >= _VERSIONS_PER_BLOCK
        else None
    )


def compute_state_runs(
    versions: DataFrame,
    key: str,
    state_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    block_size: int | None,
) -> DataFrame:
    """Return one row per maximal run of a record's consecutive versions with equal ``state_cols`` (null-safe).

    ``first_version``, ``valid_from`` and ``passthrough_cols`` come from the run's first version. ``valid_to`` is the
    timestamp of the version after the run, or null. ``versions`` counts the run's versions; duplicate rows count once.
    """

    def merge_runs(partial_runs: DataFrame, window: WindowSpec) -> DataFrame:
        state = struct(*state_cols)
        annotated = partial_runs.withColumns(
            {
                "_same": lag(state).over(window).eqNullSafe(state),
                "_previous_end": lag("valid_to").over(window),
                "_before": F.sum("versions").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_all": F.sum("versions").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        run_starts = annotated.filter("NOT _same OR _previous_end IS NOT NULL")
        return run_starts.withColumns(
            {
                "valid_to": lead(coalesce("_previous_end", "valid_from")).over(window),
                "versions": coalesce(lead("_before").over(window), "_all")
                - coalesce("_before", lit(0)),
            }
        ).select(*partial_runs.columns)

    partial_runs = versions.selectExpr(
        key,
        "version_no AS first_version",
        "modifiedts AS valid_from",
        *state_cols,
        *passthrough_cols,
    )
    partial_runs = partial_runs.distinct().selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS valid_to", "1L AS versions"
    )
    return _apply_over_versions(partial_runs, key, merge_runs, block_size)


def with_next_value(
    runs: DataFrame, key: str, value_col: str, block_size: int | None
) -> DataFrame:
    """Add ``next_<value_col>``: the non-null value of the record's next row by ``first_version``; null on the last."""
    next_col = f"next_{value_col}"

    def fill_next_value(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(next_col, coalesce(next_col, lead(value_col).over(window)))

    return _apply_over_versions(
        runs.withColumn(next_col, lit(None)), key, fill_next_value, block_size
    )


def _apply_over_versions(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    block_size: int | None,
) -> DataFrame:
    """Apply ``transform`` per record, either in one pass or per block and then again to the block boundary rows."""
    record_window = Window.partitionBy(key).orderBy("first_version")
    if block_size is None:
        return transform(df, record_window)
    block_window = Window.partitionBy(key, "_block").orderBy("first_version")
    is_boundary = isnull(lag("first_version").over(block_window)) | isnull(
        lead("first_version").over(block_window)
    )
    per_block = transform(
        df.withColumn("_block", expr(f"first_version div {block_size}")), block_window
    ).withColumn("_at_end", is_boundary)
    return (
        per_block.filter("NOT _at_end")
        .unionByName(transform(per_block.filter("_at_end"), record_window))
        .drop("_block", "_at_end")
    )

"""Operations on ordered series: gap filling, running totals and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lead,
    row_number,
    sequence,
    when,
)

from pickpace.operators.joins import join_null_safe, union_all

# Number of consecutive integer values ranked per window partition in ``exact_quantiles``.
_VALUES_PER_SLICE = 65_536


def fill_series_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    start: Column,
    end: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per key for every date or integer ``step_col`` value from ``start`` to ``end`` inclusive.

    ``df`` must have at most one row per key and step, all within that range. Added rows have ``measures`` set to 0.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    filled = df.withColumns(
        {
            "_from": when(row_number().over(window) == 1, start).otherwise(
                col(step_col)
            ),
            "_through": coalesce(lead(step_col).over(window) - 1, end),
        }
    ).withColumn("_step", explode(sequence("_from", "_through")))
    return filled.selectExpr(
        *keys,
        f"_step AS {step_col}",
        *(f"if(_step = {step_col}, {m}, 0) AS {m}" for m in measures),
    )


def running_totals(
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_number: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Sum each measure per key and non-null ``order_col`` value, and add its cumulative sum as ``running_<measure>``.

    To avoid processing a whole key in one task, each slice is summed separately and offset by the total of the
    preceding slices. Only the slice totals are windowed per key. ``slice_number`` must be non-decreasing in
    ``order_col``. ``events`` is read twice.
    """
    events = events.filter(isnotnull(order_col)).withColumn("_slice", slice_number)
    sums = [F.sum(name).alias(name) for name in measures]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        events.groupBy(*keys, "_slice")
        .agg(*sums)
        .select(
            *keys,
            "_slice",
            *(F.sum(name).over(preceding_slices).alias(name) for name in measures),
        )
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_first(order_col)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_all(
            [events.groupBy(*keys, "_slice", order_col).agg(*sums), slice_offsets]
        )
        .withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in measures}
        )
        .filter(isnotnull(order_col))
        .drop("_slice")
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    values_per_slice: int = _VALUES_PER_SLICE,
) -> DataFrame:
    """Compute nearest-rank quantiles per key: the value at rank ceil(q * n) of n non-null values, without interpolation.

    ``histogram`` holds integer values with their ``weight``. It is read several times, so it should be materialized.
    """
    cumulative = running_totals(
        histogram,
        keys,
        value_col,
        expr(f"{value_col} div {values_per_slice}"),
        ["weight"],
    )
    group_sizes = (
        histogram.filter(isnotnull(value_col))
        .groupBy(*keys)
        .agg(F.sum("weight").alias("_size"))
    )
    quantile_aggs = (
        expr(
            f"min({value_col}) FILTER (WHERE running_weight * {q.denominator} >= _size * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    )
    return (
        join_null_safe(cumulative, group_sizes, keys).groupBy(*keys).agg(*quantile_aggs)
    )

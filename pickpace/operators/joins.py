"""Join helpers that scale linearly with duplicate rows and skewed keys.

The reports count every combination of matching rows, including duplicates. Joining duplicates directly would cause a
row explosion, so one side is first collapsed to distinct rows with a ``weight``, and the weights are multiplied instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from pickpace.functions.columns import ColumnOrName

# Maximum copies of a row per explode in ``expand_weighted``, and the minimum partition count for larger expansions.
_EXPANSION_CHUNK_SIZE = 10_000
_MIN_EXPANSION_TASKS = 8

# Maximum number of keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def collapse_to_weighted(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Group by ``columns`` and store the row count, or the sum of existing weights, in ``weight``."""
    weight = F.sum("weight") if "weight" in df.columns else F.count("*")
    return df.groupBy(*columns).agg(weight.alias("weight"))


def join_weighted(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a weighted DataFrame and multiply the weights. A missing weight or match counts as 1."""
    right_weight = "coalesce(_matches, 1)"
    weight = f"weight * {right_weight}" if "weight" in left.columns else right_weight
    joined = left.join(right.withColumnRenamed("weight", "_matches"), on, how)
    return joined.withColumn("weight", expr(weight)).drop("_matches")


def expand_weighted(df: DataFrame, chunk: int = _EXPANSION_CHUNK_SIZE) -> DataFrame:
    """Repeat each row ``weight`` times, reversing :func:`collapse_to_weighted`.

    Only rows with a weight above ``chunk`` are split and shuffled across tasks. The partition count is explicit
    because adaptive query execution (AQE) would size the partitions from the small, unexpanded rows.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, _MIN_EXPANSION_TASKS
    )
    num_splits = f"least((weight - 1) div {chunk} + 1, {num_partitions})"
    split_df = (
        df.filter(col("weight") > chunk)
        .withColumn("_share", expr(f"explode(sequence(0, {num_splits} - 1))"))
        .withColumn("weight", expr(f"(weight + _share) div {num_splits}"))
        .repartition(num_partitions)
        .withColumn("_done", expr(f"explode(sequence(0, weight - 1, {chunk}))"))
        .withColumn("weight", expr(f"least({chunk}, weight - _done)"))
    )
    chunked_df = df.filter(col("weight") <= chunk).unionByName(
        split_df.drop("_share", "_done")
    )
    return chunked_df.withColumn("_copy", expr("explode(sequence(1, weight))")).drop(
        "weight", "_copy"
    )


def prepare_for_skew_join(grouped_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame that was just grouped by ``key`` for a join in which that key may be skewed.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. A grouped side is already
    partitioned, so Spark would skip its shuffle and process the hot key in one task. Recomputing the key hides that
    partitioning, at the cost of reshuffling the aggregated side. A side that turns out to be small is still broadcast.
    """
    return grouped_df.withColumn(key, greatest(key, key))


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join a large ``df`` to the much smaller ``keys_df`` on ``key``. ``keys_df`` is read twice."""
    return make_key_filter(keys_df, key, max_broadcast_rows)(df)


def make_key_filter(
    keys_df: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that applies :func:`filter_by_keys` to a DataFrame.

    The keys are counted eagerly. Up to ``max_broadcast_rows`` they are broadcast; above that a shuffle join is used.
    In both cases the key range is pushed down to the scan, which enables file skipping if keys increase over time.
    """
    count, min_key, max_key = keys_df.agg(
        F.count(key), F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    in_range = col(key).between(
        *(lit(bound).cast(keys_df.schema[key].dataType) for bound in (min_key, max_key))
    )
    keys = keys_df.select(key)
    keys = (
        broadcast(keys.dropna())
        if count <= max_broadcast_rows
        else prepare_for_skew_join(keys.distinct(), key)
    )
    return lambda df: df.filter(in_range).join(keys, key, "left_semi").select(df["*"])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

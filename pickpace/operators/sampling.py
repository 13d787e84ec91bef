"""Top-N selection per group and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, pmod, row_number, xxhash64

from pickpace.functions.columns import ColumnOrName, safe_divide
from pickpace.operators.joins import join_null_safe


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Skewed groups are pruned before the final ranking. Spark applies a small limit within each partition before the
    shuffle; a larger limit is first applied to salted subgroups.
    """

    def take_top_n(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col(rank_col) <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df,
            *group_cols,
            pmod(xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))),
        )
    return take_top_n(df, *group_cols)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``id_col`` values per stratum, adding ``stratum_size`` and ``weight``.

    The IDs with the lowest seeded hash are selected, so each is equally likely within its stratum. The sample is
    deterministic regardless of row order, duplicates and task retries.
    """
    population = df.select(*strata, id_col).distinct()
    stratum_sizes = population.groupBy(*strata).agg(count("*").alias("stratum_size"))
    sample = top_n_per_group(
        population,
        strata,
        [xxhash64(lit(seed), *strata, id_col), id_col],
        sample_size,
        "_draw",
    )
    weight = safe_divide("stratum_size", least("stratum_size", lit(sample_size)))
    return join_null_safe(sample, stratum_sizes, strata).select(
        *strata, id_col, "stratum_size", weight.alias("weight")
    )

"""Store attribution drift caused by joining historical consignments to the current warehouse-to-store mapping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    struct,
)

from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_fiscal_week,
)
from pickpace.operators.records import get_dispatched_consignments
from pickpace.sources.extract import Extract


def store_attribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's weekly consignment counts under the point-in-time and current warehouse mappings."""
    return build_store_attribution_drift(Extract.open(spark, folder))


def build_store_attribution_drift(extract: Extract) -> DataFrame:
    """Return one row per dispatch week and store number, with counts ``gained`` and ``lost`` under the current mapping.

    The mapping history is pre-aggregated to one row per warehouse and store, so consignments need no deduplication
    after the join. Cancelled consignments are included.
    """
    periods_df = extract.broadcast_if_small(
        prepare_for_skew_join(_build_warehouse_store_periods(extract), "p_warehouse"),
        *STORE_PATH_TABLES
    )
    valid_at_dispatch = "exists(periods, period -> period.start <= sent_ts AND (period.end IS NULL OR sent_ts < period.end))"
    attributed_df = (
        get_dispatched_consignments(extract)
        .join(periods_df, "p_warehouse")
        .withColumn("served_then", expr(valid_at_dispatch))
    )
    was_mapped = col("served_then")
    is_mapped = col("served_now")
    count_conditions = {
        "consignments_then": was_mapped,
        "consignments_now": is_mapped,
        "gained": is_mapped & ~was_mapped,
        "lost": was_mapped & ~is_mapped,
    }
    return (
        with_fiscal_week(
            attributed_df.filter(was_mapped | is_mapped), extract, "sent_ts"
        )
        .groupBy("fy_pw", "store_no")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def _build_warehouse_store_periods(extract: Extract) -> DataFrame:
    """Return the validity ``periods`` of each ``p_warehouse`` to ``store_no`` mapping, and whether it is still live."""
    warehouses_df = _with_validity_period(
        extract.lookup("warehouses"), "warehouse", p_warehouse="pk"
    )
    links_df = _with_validity_period(
        extract.lookup("pos2warehouserel"),
        "link",
        p_warehouse="targetpk",
        store_pk="sourcepk",
    )
    stores_df = _with_validity_period(
        extract.lookup("pointofservice"),
        "store",
        store_pk="pk",
        store_no="p_storenumber",
    )
    overlap = struct(
        greatest("warehouse.start", "link.start", "store.start").alias("start"),
        least("warehouse.end", "link.end", "store.end").alias("end"),
    )
    history_df = (
        warehouses_df.join(links_df, "p_warehouse")
        .join(stores_df, "store_pk")
        .select("p_warehouse", "store_no", overlap.alias("period"))
        .filter("period.end IS NULL OR period.start < period.end")
    )
    return (
        union_all([history_df, count_store_paths(extract, "store_no")])
        .filter("store_no IS NOT NULL")
        .groupBy("p_warehouse", "store_no")
        .agg(
            collect_set("period").alias("periods"),
            (count("weight") > 0).alias("served_now"),
        )
    )


def _with_validity_period(
    versions_df: DataFrame, period_col: str, **aliases: str
) -> DataFrame:
    """Select the columns in ``aliases`` from each non-deleted version, with its validity period as ``period_col``.

    A period ends at the earliest ``modifiedts`` of any higher version, which is not necessarily the next version.
    A null end means the period is open-ended.
    """
    higher_versions_window = (
        Window.partitionBy("pk")
        .orderBy(desc("version_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    validity = struct(
        col("modifiedts").alias("start"),
        F.min("modifiedts").over(higher_versions_window).alias("end"),
    )
    periods_df = (
        versions_df.filter("modifiedts IS NOT NULL")
        .distinct()
        .withColumn(period_col, validity)
    )
    return periods_df.filter("NOT cir_isdeleted").select(
        period_col, *(col(source).alias(alias) for alias, source in aliases.items())
    )

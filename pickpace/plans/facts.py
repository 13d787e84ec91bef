"""Denormalized fact table with one row per consignment, so reports need no joins or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_list, sort_array, trunc

from pickpace.functions.columns import coalesce_zero
from pickpace.functions.fulfilment import ACTIVITY_TIME_COLUMNS, activity_time
from pickpace.functions.times import date_of
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import (
    CODE_FOREIGN_KEYS,
    STORE_PATH_TABLES,
    count_store_paths,
    with_codes,
    with_fiscal_week,
)
from pickpace.operators.versions import get_latest_live
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path

_CONSIGNMENT_CODES = ("status", "ofc_type", "reject_reason")


def consignment_fact_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fact table, partitioned by ``activity_month`` to allow partition pruning, and return its rows.

    Consignments without activity have a null month. Rerunning overwrites the table.
    """
    facts = build_consignment_facts(Extract.open(spark, folder))
    # Rebalance to avoid small files in low-volume months and to split high-volume months across tasks.
    by_month = facts.withColumn("activity_month", trunc("activity_date", "month")).hint(
        "rebalance", "activity_month"
    )
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'facts')}/consignment_fact_table"
    )
    table.replace(by_month, partition_by=["activity_month"])
    return table.read().drop("activity_month")


def build_consignment_facts(extract: Extract) -> DataFrame:
    """Enrich each latest live consignment with its order, codes, week, stores and units. Joins preserve the row count."""
    foreign_keys = (
        "ord_pk",
        "p_warehouse",
        *(CODE_FOREIGN_KEYS[name] for name in _CONSIGNMENT_CODES),
    )
    consignments = get_latest_live(
        extract.consignments, "con_pk", "con_no", *foreign_keys, *ACTIVITY_TIME_COLUMNS
    )
    units = (
        get_latest_live(
            extract.entries, "entry_pk", "con_pk", "units_assigned", "units_completed"
        )
        .groupBy("con_pk")
        .agg(
            F.sum("units_assigned").alias("assigned"),
            F.sum("units_completed").alias("completed"),
        )
    )
    orders = get_latest_live(extract.orders, "ord_pk", "ord_no", "p_deliverymode")
    stores = (
        count_store_paths(extract, "store_no")
        .filter("store_no IS NOT NULL")
        .groupBy("p_warehouse")
        .agg(array_join(sort_array(collect_list("store_no")), ",").alias("store_nos"))
    )
    joined = (
        consignments.join(units, "con_pk", "left")
        .join(prepare_for_skew_join(orders, "ord_pk"), "ord_pk", "left")
        .join(
            extract.broadcast_if_small(stores, *STORE_PATH_TABLES),
            "p_warehouse",
            "left",
        )
        .withColumn("activity_date", date_of(activity_time()))
    )
    return with_fiscal_week(
        with_codes(joined, extract, *_CONSIGNMENT_CODES, "delivery_mode"),
        extract,
        "activity_date",
    ).select(
        "con_pk",
        "con_no",
        "ord_no",
        "p_warehouse",
        "store_nos",
        *_CONSIGNMENT_CODES,
        "delivery_mode",
        "activity_date",
        "fy_pw",
        coalesce_zero("assigned").alias("units_assigned"),
        coalesce_zero("completed").alias("units_completed"),
    )

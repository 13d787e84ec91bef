"""Public holiday counts per consignment lifetime, which the packing SLA report deducts from elapsed time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, countDistinct, expr

from pickpace.functions.times import date_of, timestamp_ntz_literal
from pickpace.operators.lookups import (
    STORE_PATH_TABLES,
    count_store_paths,
    with_location,
)
from pickpace.operators.versions import filter_live
from pickpace.rules import AS_OF
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view


def consignment_holiday_counts(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the number of public holidays in the lifetime of each consignment number."""
    counts = build_consignment_holiday_counts(Extract.open(spark, folder), as_of)
    return publish_temp_view(counts, "consignment_holiday_counts")


def build_consignment_holiday_counts(
    extract: Extract, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the distinct holidays at each consignment's stores from its sent date through its end date.

    The end date is the cancellation date, falling back to the packing date and then to ``as_of``.
    """
    lifetimes = filter_live(extract.consignments).select(
        "con_no",
        "p_warehouse",
        date_of("sent_ts").alias("first_day"),
        date_of(coalesce("cancel_ts", "packed_ts", timestamp_ntz_literal(as_of))).alias(
            "last_day"
        ),
    )
    holidays = _get_warehouse_holidays(extract).withColumnRenamed(
        "p_warehouse", "closed_warehouse"
    )
    holidays = extract.broadcast_if_small(
        holidays, *STORE_PATH_TABLES, "dim_location", "dim_date"
    )
    join_condition = expr(
        "p_warehouse = closed_warehouse AND holiday BETWEEN first_day AND last_day"
    )
    return (
        lifetimes.join(holidays, join_condition, "left")
        .groupBy("con_no")
        .agg(countDistinct("holiday").cast("int").alias("lifetime_count_ph"))
    )


def _get_warehouse_holidays(extract: Extract) -> DataFrame:
    """Return distinct (warehouse, holiday) pairs, based on the states of each warehouse's stores."""
    warehouse_states = with_location(
        count_store_paths(extract, "store_no"), extract, "state_abv"
    )
    state_holidays = extract.lookup("dim_date").selectExpr(
        "calendar_date AS holiday", "explode(holiday_states) AS state_abv"
    )
    return (
        warehouse_states.join(state_holidays, "state_abv")
        .select("p_warehouse", "holiday")
        .distinct()
    )

"""The click-and-collect service level: was the parcel ready by the time promised to the customer?"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from pickpace.functions.fulfilment import (
    is_fraud_cleared,
    is_pickup_outcome_known,
    is_pickup,
    is_ready_in_time,
)
from pickpace.functions.times import date_of, minutes_between, is_in_date_range
from pickpace.operators.lookups import (
    with_code_versions,
    with_location,
    with_stores,
    with_fiscal_week,
)
from pickpace.operators.orders import with_orders
from pickpace.operators.versions import filter_live
from pickpace.rules import AS_OF, MIN_PROMISE_MINUTES, REPORTS_SINCE
from pickpace.sources.extract import Extract
from pickpace.sources.views import publish_temp_view

STORE_DAY_KEYS = ("fy_pw", "stw_date", "store_no")

# Deduplication key for pickup promises, which the feeds may repeat.
PROMISE_COLUMNS = (
    *STORE_DAY_KEYS,
    "ord_no",
    "con_no",
    "sent_ts",
    "ready_ts",
    "promise_ts",
)


def cc_sla(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    since: date = REPORTS_SINCE,
    until: date | None = None,
    min_minutes: int = MIN_PROMISE_MINUTES,
) -> DataFrame:
    """Publish counts of due and on-time pickups per store and sent date, in ascending date order."""
    return publish_temp_view(
        build_cc_sla(Extract.open(spark, folder), as_of, since, until, min_minutes),
        "cc_sla",
    )


def build_cc_sla(
    extract: Extract,
    as_of: datetime = AS_OF,
    since: date = REPORTS_SINCE,
    until: date | None = None,
    min_minutes: int = MIN_PROMISE_MINUTES,
) -> DataFrame:
    """Build the SLA report from live consignments sent in the date range."""
    promises = get_eligible_promises(
        filter_live(extract.consignments), extract, since, until, min_minutes
    )
    return with_store_details(count_promises(promises, as_of), extract).orderBy(
        "stw_date"
    )


def get_eligible_promises(
    consignments: DataFrame,
    extract: Extract,
    since: date = REPORTS_SINCE,
    until: date | None = None,
    min_minutes: int = MIN_PROMISE_MINUTES,
    key: Sequence[str] = ("con_pk",),
) -> DataFrame:
    """Return ``key`` and ``PROMISE_COLUMNS`` for uncancelled pickups of fraud-cleared orders, per matching store.

    A promise is eligible if it gives the store at least ``min_minutes`` of lead time. The fiscal week is derived from
    the packing time. Stores without a state are excluded.
    """
    has_min_lead_time = minutes_between("sent_ts", "promise_ts") >= min_minutes
    pickups = with_code_versions(consignments, extract, "ofc_type", live_only=True)
    pickups = pickups.filter(
        is_pickup()
        & isnull("cancel_ts")
        & is_in_date_range("sent_ts", since, until)
        & has_min_lead_time
    )
    pickups = with_orders(pickups, extract, "ord_no", only=is_fraud_cleared())
    store_pickups = with_location(with_stores(pickups, extract), extract, "state")
    enriched_df = with_fiscal_week(
        store_pickups.filter("state IS NOT NULL"), extract, "packed_ts"
    )
    return enriched_df.withColumn("stw_date", date_of("sent_ts")).select(
        *key, *PROMISE_COLUMNS
    )


def count_promises(promises: DataFrame, as_of: datetime) -> DataFrame:
    """Count distinct promises that are ready or past due at ``as_of``, and those on time, per ``STORE_DAY_KEYS``."""
    return (
        promises.filter(is_pickup_outcome_known(as_of))
        .select(*PROMISE_COLUMNS)
        .distinct()
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            count("*").alias("total_con_count"),
            count_if(is_ready_in_time()).alias("sla_achieved_count"),
        )
    )


def with_store_details(counts: DataFrame, extract: Extract) -> DataFrame:
    """Add the store's code, name and state, and select the report columns in output order."""
    return with_location(
        counts, extract, "state_name", "location_code", "location_name"
    ).select(
        "fy_pw",
        "stw_date",
        "total_con_count",
        "state_name",
        "location_code",
        "location_name",
        "sla_achieved_count",
    )

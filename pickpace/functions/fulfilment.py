"""Business-rule predicates and measures for orders and consignments. All expect the internal column names."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, when

from pickpace.functions.times import (
    MINUTES_PER_DAY,
    is_coalesced_in_date_range,
    minutes_between,
    timestamp_ntz_literal,
    is_in_date_range,
)
from pickpace.rules import (
    CANCELLED,
    FINISHED_STATUSES,
    NOT_STARTED_STATUSES,
    PICKED,
    PICKUP_TYPE,
)

ACTIVITY_TIME_COLUMNS = ("cancel_ts", "packed_ts", "picked_ts")


def is_fraud_cleared() -> Column:
    """True if the order passed fraud screening. Null for unscreened orders, so filters exclude them."""
    return col("p_fraudulent") != 1


def is_original_order() -> Column:
    """True if the order is not an archived copy of another order."""
    return isnull("p_originalversion")


def is_reportable(since: date, until: date | None = None) -> Column:
    """True if the order is fraud-cleared, original and created within the date range."""
    return (
        is_fraud_cleared()
        & is_original_order()
        & is_in_date_range("createdts", since, until)
    )


def activity_time() -> Column:
    """Return the first non-null of the consignment's cancelled, packed and picked timestamps."""
    return coalesce(*ACTIVITY_TIME_COLUMNS)


def is_active(since: date, until: date | None = None) -> Column:
    """True if the consignment's activity time is within the date range."""
    return is_coalesced_in_date_range(ACTIVITY_TIME_COLUMNS, since, until)


def finish_time() -> Column:
    """Return the earlier of the packed and cancelled timestamps, or null while the consignment is still queued."""
    return least("packed_ts", "cancel_ts")


def is_started() -> Column:
    """True if the status is non-null and the consignment is no longer waiting for a picker."""
    return ~col("status").isin(*NOT_STARTED_STATUSES)


def is_open() -> Column:
    """True if the consignment has no cancellation timestamp and a non-null, unfinished status."""
    return isnull("cancel_ts") & ~col("status").isin(*FINISHED_STATUSES)


def is_pickup() -> Column:
    """The type is click-and-collect. Null without a type, so ``~is_pickup()`` keeps known deliveries only."""
    return col("ofc_type") == PICKUP_TYPE


def is_pickup_outcome_known(as_of: datetime | Column) -> Column:
    """True if the pickup is ready or its promised time has passed, so it can be classified as on time or late."""
    as_of_ts = as_of if isinstance(as_of, Column) else timestamp_ntz_literal(as_of)
    return isnotnull("ready_ts") | (col("promise_ts") < as_of_ts)


def is_ready_in_time() -> Column:
    return col("ready_ts") <= col("promise_ts")


def is_packed_late() -> Column:
    """True if the consignment was packed more than a day after ``sent_ts``."""
    return minutes_between("sent_ts", "packed_ts") > MINUTES_PER_DAY


def credited_work_measures(chargeable: Column | bool = True) -> dict[str, Column]:
    """Return per-row ``consignments``, ``units_assigned`` and ``units_completed``, zeroed where no credit applies.

    A row is eligible if it is ``chargeable`` to the store and is either a pickup or a delivery not in PICKED status;
    all measures are 0 for other rows. Cancelled rows keep their assigned units but do not count as completed
    consignments, and cancelled deliveries also get no completed units.
    """
    pickup, status = is_pickup(), col("status")
    is_eligible = isnotnull("ofc_type") & (pickup | (status != PICKED)) & chargeable
    not_cancelled = status != CANCELLED
    return {
        "consignments": when(is_eligible & not_cancelled, 1).otherwise(0).cast("long"),
        "units_assigned": when(is_eligible, col("units_assigned")).otherwise(0),
        "units_completed": when(
            is_eligible & (pickup | not_cancelled), col("units_completed")
        ).otherwise(0),
    }

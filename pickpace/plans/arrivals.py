"""Incremental feed reads that use a stored table's position as an arrival-time high watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pickpace.functions.times import timestamp_ntz_literal
from pickpace.sources.stored import StoredTable


def get_high_watermark(table: StoredTable) -> datetime:
    """Return the arrival time before which all rows have been applied to the table."""
    return datetime.fromisoformat(table.position) if table.exists else datetime.min


def filter_arrived_since(feed: DataFrame, start: datetime) -> DataFrame:
    """Filter to rows that arrived since ``start``, inclusive because that batch may have been incomplete when last read."""
    return feed.filter(col("cir_loadedts") >= timestamp_ntz_literal(start))


def get_latest_arrival_time(feed: DataFrame, start: datetime) -> datetime:
    """Return the latest arrival time in the feed, or ``start`` if no rows have arrived since."""
    return (
        filter_arrived_since(feed, start).agg(F.max("cir_loadedts")).first()[0] or start
    )

"""Arithmetic on timezone-naive (wall-clock) timestamps.

Source timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` would interpret them in
the session time zone and shift values near a DST transition, so everything here stays in ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_add,
    dayofweek,
    expr,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from pickpace.functions.columns import ColumnOrName, to_column
from pickpace.rules import CUTOFF_HOUR, DUE_HOUR, SYSTEM_TIMEZONE

MINUTES_PER_DAY = 1440
_FRIDAY = 4


def system_time(moment: date) -> datetime:
    """Convert to a naive datetime in the order system's time zone. Dates become midnight; naive input is unchanged."""
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day)
    return (
        moment.astimezone(ZoneInfo(SYSTEM_TIMEZONE)).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_ntz_literal(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal that can be compared with source timestamps."""
    return expr(f"TIMESTAMP_NTZ '{system_time(moment).isoformat(' ')}'")


def date_of(ts: ColumnOrName) -> Column:
    return to_column(ts).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to a whole number."""
    return (to_column(end) - to_column(start)).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 3600


def time_bucket_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing the timestamp. Bucket 0 starts at 0001-01-01."""
    return call_function(
        "div", seconds_between(timestamp_ntz_literal(date.min), ts), lit(seconds)
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, truncating both to the minute: 10:00:59 to 10:01:00 is 1."""
    return time_bucket_index(end, 60) - time_bucket_index(start, 60)


def at_hour(day: Column, hour: Column) -> Column:
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(ts: ColumnOrName) -> Column:
    return at_hour(date_of(ts), F.hour(ts))


def is_in_date_range(
    ts: ColumnOrName, since: date, until: date | None = None
) -> Column:
    """True if the timestamp is between ``since`` and ``until``, inclusive. Without ``until`` the range is open-ended.

    A date ``until`` includes that whole day; a datetime ``until`` is the last instant of the range.
    """
    ts = to_column(ts)
    meets_lower_bound = ts >= timestamp_ntz_literal(since)
    if isinstance(until, datetime):
        return meets_lower_bound & (ts <= timestamp_ntz_literal(until))
    return (
        meets_lower_bound
        if until is None
        else meets_lower_bound & (ts < timestamp_ntz_literal(until + timedelta(days=1)))
    )


def is_coalesced_in_date_range(
    ts_cols: Sequence[str], since: date, until: date | None = None
) -> Column:
    """Apply :func:`is_in_date_range` to the first non-null of several timestamp columns.

    The predicate is expanded per column so it can be pushed down to the Parquet reader and skip row groups, which a
    predicate on ``coalesce`` cannot.
    """
    first_col, *remaining_cols = ts_cols
    in_range = is_in_date_range(first_col, since, until)
    return (
        in_range
        | (isnull(first_col) & is_coalesced_in_date_range(remaining_cols, since, until))
        if remaining_cols
        else in_range
    )


def to_store_local_time(ts: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert a timestamp from the order system's time zone to ``timezone``.

    At a DST transition, ambiguous times resolve to the earlier instant and nonexistent times are read as standard time.
    """
    return convert_timezone(lit(SYSTEM_TIMEZONE), to_column(timezone), ts)


def day_of_week(ts: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(ts) - 1


def due_time(
    sent_ts: ColumnOrName,
    cutoff_hour: Column | int = CUTOFF_HOUR,
    due_hour: Column | int = DUE_HOUR,
) -> Column:
    """Return ``due_hour`` on the same day if sent Monday to Friday before the cut-off, else on the next weekday."""
    weekday = F.weekday(sent_ts)
    days_until_due = (
        when((weekday <= _FRIDAY) & (F.hour(sent_ts) < cutoff_hour), 0)
        .when(weekday < _FRIDAY, 1)
        .otherwise(7 - weekday)
    )
    return at_hour(date_add(date_of(sent_ts), days_until_due), lit(due_hour))

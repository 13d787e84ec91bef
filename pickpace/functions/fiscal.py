"""Fiscal week labels such as ``FY2024P03W1``. Sorting them lexicographically gives chronological order."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    create_map,
    isnotnull,
    lit,
    lpad,
    substring_index,
    when,
)

from pickpace.functions.columns import ColumnOrName, to_column


def week_label(year: ColumnOrName, period: ColumnOrName, week: ColumnOrName) -> Column:
    """Build a week label from the fiscal year, period and week. Returns null if any of them is null."""
    year, period, week = (
        to_column(part).cast("string") for part in (year, period, week)
    )
    return concat(lit("FY"), year, lit("P"), lpad(period, 2, "0"), lit("W"), week)


def period_label(week: ColumnOrName) -> Column:
    """Extract the period label from a week label, e.g. ``FY2024P03`` from ``FY2024P03W1``."""
    return substring_index(week, "W", 1)


def year_label(week: ColumnOrName) -> Column:
    """Extract the year label from a week label, e.g. ``FY2024`` from ``FY2024P03W1``."""
    return substring_index(week, "P", 1)


def prior_year_value(
    value: ColumnOrName, week: ColumnOrName, *group_cols: str
) -> Column:
    """Return the group's ``value`` for the same period and week of the prior fiscal year, or null if there is none."""
    year = substring_index(year_label(week), "Y", -1).cast("int")
    prior_year_window = (
        Window.partitionBy(*group_cols, substring_index(week, "P", -1))
        .orderBy(year)
        .rangeBetween(-1, -1)
    )
    return when(isnotnull(week), F.max(value).over(prior_year_window))


def fiscal_level_labels(week: ColumnOrName) -> Column:
    """Return a map from each rollup level (week, period, year, all) to the week's label at that level."""
    labels = {
        "week": to_column(week),
        "period": period_label(week),
        "year": year_label(week),
        "all": lit(None),
    }
    return create_map(
        *(expr for level, label in labels.items() for expr in (lit(level), label))
    )

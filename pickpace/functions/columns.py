"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, trim, try_divide, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if either is null or the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def share_of_group_total(amount: ColumnOrName, *group_cols: str) -> Column:
    """Return the row's share of its group's total. Use on aggregated rows, as each group is one window partition."""
    return safe_divide(amount, F.sum(amount).over(Window.partitionBy(*group_cols)))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is. Chain ``.otherwise(...)`` to set a default."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr

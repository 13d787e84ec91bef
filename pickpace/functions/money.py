"""Unit price expressions. Stored amounts are exact decimals; prorated amounts are unrounded doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from pickpace.functions.columns import ColumnOrName, to_column, safe_divide
from pickpace.rules import TAX_PERCENT

# Decimal type for exact sums of stored amounts.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def unit_price(line_total: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return the line's price per unit, or 0 unless the quantity is positive."""
    return when(to_column(quantity) > 0, safe_divide(line_total, quantity)).otherwise(
        0.0
    )


def unit_discount(
    line_total: ColumnOrName,
    quantity: ColumnOrName,
    discounts: ColumnOrName,
    subtotal: ColumnOrName,
) -> Column:
    """Return the order discount per unit, prorated by price, or 0 unless quantity and subtotal are positive."""
    can_prorate = (to_column(quantity) > 0) & (to_column(subtotal) > 0)
    return when(
        can_prorate,
        safe_divide(discounts, subtotal) * safe_divide(line_total, quantity),
    ).otherwise(0.0)


def net_of_tax(amount: ColumnOrName) -> Column:
    return to_column(amount) * 100 / (100 + TAX_PERCENT)

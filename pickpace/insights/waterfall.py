"""Revenue waterfall from ordered value to net sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from pickpace.functions.columns import coalesce_zero, safe_divide
from pickpace.functions.fulfilment import is_reportable
from pickpace.functions.money import net_of_tax, unit_price
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.operators.lookups import with_codes, with_fiscal_week
from pickpace.operators.versions import get_latest_live
from pickpace.rules import REPORTS_SINCE
from pickpace.sources.extract import Extract

# Units that a consignment entry contributes to each category of its order line, in allocation priority order.
_UNIT_ALLOCATION_EXPRS = {
    "found": "if(active, units_completed, 0)",
    "pending": "if(active AND units_completed IS NULL, units_assigned, 0)",
    "short": "if(active, units_assigned - units_completed, 0)",
    "cancelled": "if(active, 0, units_assigned)",
}
_UNSOLD_CATEGORIES = ("pending", "short", "cancelled", "unassigned")
_ORDER_COLUMNS = (
    "createdts",
    "p_originalversion",
    "p_fraudulent",
    "p_deliverymode",
    "p_subtotal",
    "p_totaldiscounts",
)


def order_value_waterfall(
    spark: SparkSession,
    folder: str,
    *,
    since: date = REPORTS_SINCE,
    until: date | None = None,
) -> DataFrame:
    """Break down ordered value into unsold categories, discount, tax and net sales, per week and delivery mode."""
    return build_order_value_waterfall(Extract.open(spark, folder), since, until)


def build_order_value_waterfall(
    extract: Extract, since: date = REPORTS_SINCE, until: date | None = None
) -> DataFrame:
    """Build the waterfall for fraud-cleared original orders created in the date range, by fiscal week of creation.

    Pending, short, cancelled and unassigned units are valued at their line's unit price. The value of found units is
    split into discount, tax and net sales, so these seven amounts sum to ``ordered_value``.
    """
    price = unit_price("p_totalprice", "units_ordered")
    order_values = (
        _allocate_line_units(extract)
        .groupBy("ord_pk")
        .agg(
            F.sum("p_totalprice").alias("ordered"),
            *(
                F.sum(col(category) * price).alias(category)
                for category in ("found", *_UNSOLD_CATEGORIES)
            ),
        )
    )
    orders = get_latest_live(extract.orders, "ord_pk", *_ORDER_COLUMNS).filter(
        is_reportable(since, until)
    )
    enriched = with_fiscal_week(
        with_codes(order_values.join(orders, "ord_pk"), extract, "delivery_mode"),
        extract,
        "createdts",
    )
    discount_rate = when(
        col("p_subtotal") > 0,
        safe_divide(coalesce_zero("p_totaldiscounts"), "p_subtotal"),
    ).otherwise(0.0)
    paid_value = F.sum(col("found") * (1 - discount_rate))
    return enriched.groupBy("fy_pw", "delivery_mode").agg(
        *(
            F.sum(category).cast("double").alias(f"{category}_value")
            for category in ("ordered", *_UNSOLD_CATEGORIES)
        ),
        F.sum(col("found") * discount_rate).alias("discount"),
        (paid_value - net_of_tax(paid_value)).alias("tax"),
        net_of_tax(paid_value).alias("net_sales"),
    )


def _allocate_line_units(extract: Extract) -> DataFrame:
    """Allocate each priced line's units to categories, clamping each between zero and the remaining units."""
    consignments = get_latest_live(
        extract.consignments, "con_pk", "ord_pk", "cancel_ts"
    )
    category_units = (
        get_latest_live(
            extract.entries,
            "entry_pk",
            "con_pk",
            "oren_pk",
            "units_assigned",
            "units_completed",
        )
        .join(
            prepare_for_skew_join(
                consignments.selectExpr(
                    "con_pk", "ord_pk", "cancel_ts IS NULL AS active"
                ),
                "con_pk",
            ),
            "con_pk",
        )
        .groupBy("oren_pk", "ord_pk")
        .agg(
            *(
                expr(f"sum({units_expr})").alias(category)
                for category, units_expr in _UNIT_ALLOCATION_EXPRS.items()
            )
        )
    )
    lines = (
        get_latest_live(
            extract.lines, "oren_pk", "ord_pk", "units_ordered", "p_totalprice"
        )
        .filter("units_ordered > 0 AND p_totalprice IS NOT NULL")
        .join(category_units, ["oren_pk", "ord_pk"], "left")
        .withColumn("unassigned", col("units_ordered"))
    )
    for category in _UNIT_ALLOCATION_EXPRS:
        lines = lines.withColumn(
            category, least(greatest(category, lit(0)), "unassigned")
        )
        lines = lines.withColumn("unassigned", col("unassigned") - col(category))
    return lines

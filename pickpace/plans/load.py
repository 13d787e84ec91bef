"""Load the order feeds, routing every row to either an accepted table or a quarantine table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from pickpace.functions.columns import first_matching_label
from pickpace.operators.joins import collapse_to_weighted, expand_weighted, union_all
from pickpace.session import run_concurrently
from pickpace.sources.extract import Extract, validate_schemas, compute_fingerprint
from pickpace.sources.schemas import TABLE_SCHEMAS, MONEY_TYPE, ORDER_FEEDS
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path, scratch_copy

ACCEPTED = "accepted"

_FOREIGN_KEYS = ("p_order", "p_consignment", "p_orderentry")
_QUANTITY_COLUMNS = ("p_quantity", "p_shippedquantity")
_POST_DISPATCH_TIME_COLUMNS = (
    "p_pickconfirmdate",
    "p_packeddate",
    "p_readyforpickupdate",
    "p_canceldate",
)


def load_order_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate and store the four order feeds of an extract, and return row counts by feed and outcome.

    Valid rows are written unchanged to ``<output>/<feed>``, and the rest to ``<output>/<feed>_quarantine`` with their
    outcome. An extract contains the feeds' full history, so a new one overwrites the previous load. Tables already
    loaded from this extract are skipped, which also lets a run resume if it stopped between the two writes.
    """
    validate_schemas(spark, folder, ORDER_FEEDS)
    output = output or new_scratch_path(spark, "feeds")
    extract = Extract.open(spark, folder)

    def load_feed(feed: str) -> DataFrame:
        fingerprint = compute_fingerprint(spark, folder, [feed])
        accepted, quarantine = (
            StoredTable(spark, f"{output}/{name}")
            for name in (feed, f"{feed}_quarantine")
        )
        if (accepted.position, quarantine.position) != (fingerprint, fingerprint):
            with scratch_copy(
                spark, _validate_rows(extract.table(feed), feed), "judged-rows"
            ) as validated_df:
                for table, row_filter in (
                    (quarantine, _filter_quarantined),
                    (accepted, _filter_accepted),
                ):
                    if table.position != fingerprint:
                        table.replace(row_filter(validated_df), fingerprint)
        outcomes = (
            accepted.read()
            .select(lit(ACCEPTED).alias("outcome"))
            .union(quarantine.read().select("outcome"))
        )
        return outcomes.withColumn("table_name", lit(feed))

    outcomes = union_all(run_concurrently(spark, load_feed, ORDER_FEEDS))
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))


def read_accepted_rows(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """Read the valid rows of a loaded feed, with the source columns."""
    return StoredTable(spark, f"{output}/{feed}").read()


def read_quarantined_rows(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """Read the quarantined rows of a loaded feed, with the rejection reason in ``outcome``."""
    return StoredTable(spark, f"{output}/{feed}_quarantine").read()


def _validate_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return each distinct row with its ``weight`` and ``outcome``: the first failed rule, or ``ACCEPTED``.

    Duplicates are counted and later re-expanded. Numbering them in a window would send all copies of a row to one task.
    """
    return collapse_to_weighted(df, *df.columns).withColumn(
        "outcome", _first_failed_rule(feed).otherwise(ACCEPTED)
    )


def _filter_accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(col("outcome") == ACCEPTED).drop("outcome", "weight")


def _filter_quarantined(judged: DataFrame) -> DataFrame:
    duplicates = judged.filter("weight > 1").withColumns(
        {"outcome": lit("repeat"), "weight": col("weight") - 1}
    )
    return (
        judged.filter(col("outcome") != ACCEPTED)
        .drop("weight")
        .unionByName(expand_weighted(duplicates))
    )


def _first_failed_rule(feed: str) -> Column:
    """Return the name of the first validation rule a row fails. Null amounts and timestamps pass validation."""
    schema = TABLE_SCHEMAS[feed]
    violations = {
        "missing_link": [isnull(name) for name in _FOREIGN_KEYS if name in schema],
        "negative_amount": [
            col(name) < 0
            for name, dtype in schema.items()
            if dtype == MONEY_TYPE or name in _QUANTITY_COLUMNS
        ],
        "time_order": [
            col(name) < col("p_senttowarehousedate")
            for name in _POST_DISPATCH_TIME_COLUMNS
            if name in schema
        ],
    }
    return first_matching_label(
        **{
            rule: reduce(or_, conditions)
            for rule, conditions in violations.items()
            if conditions
        }
    )

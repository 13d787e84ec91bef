"""Build and store the consignment status history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickpace.operators.histories import choose_block_size
from pickpace.operators.records import build_status_intervals
from pickpace.sources.extract import Extract
from pickpace.sources.stored import StoredTable
from pickpace.sources.workspace import new_scratch_path


def consignment_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the history table with one row per consignment status interval (SCD Type 2) and return it."""
    extract = Extract.open(spark, folder)
    table = StoredTable(
        spark,
        f"{output or new_scratch_path(spark, 'history')}/consignment_status_history",
    )
    table.replace(
        build_status_intervals(extract, choose_block_size(extract.consignments))
    )
    return table.read()

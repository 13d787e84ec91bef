"""Audit of inconsistent current-version flags in the versioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pickpace.functions.columns import first_matching_label
from pickpace.operators.joins import union_all
from pickpace.sources.extract import Extract
from pickpace.sources.schemas import VERSIONED_TABLES


def version_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose version flags would cause missing, duplicate or stale rows in the reports."""
    return build_version_flag_audit(Extract.open(spark, folder))


def build_version_flag_audit(extract: Extract) -> DataFrame:
    """Return one row per versioned record that does not have exactly one current row, on its latest version."""
    problem = first_matching_label(
        no_current=col("current_rows") == 0,
        several_current=col("current_versions") > 1,
        stale_current=col("newest_current") < col("newest_version"),
        repeated_current=col("current_rows") > 1,
    )
    return (
        union_all(
            _aggregate_version_flags(extract, table) for table in VERSIONED_TABLES
        )
        .select(
            "table_name",
            "pk",
            problem.alias("problem"),
            "current_rows",
            "current_versions",
            "newest_version",
        )
        .filter("problem IS NOT NULL")
    )


def _aggregate_version_flags(extract: Extract, table: str) -> DataFrame:
    return (
        extract.table(table)
        .selectExpr(
            "pk", "version_no", "if(cir_iscurrent, version_no, NULL) AS current_version"
        )
        .groupBy("pk")
        .agg(
            expr("count(current_version) AS current_rows"),
            expr("count(DISTINCT current_version) AS current_versions"),
            expr("max(current_version) AS newest_current"),
            expr("max(version_no) AS newest_version"),
        )
        .withColumn("table_name", lit(table))
    )

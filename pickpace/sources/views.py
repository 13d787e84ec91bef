"""Publish reports as temporary or permanent SQL views."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pickpace.functions.times import system_time
from pickpace.sources.extract import compute_fingerprint
from pickpace.sources.files import resolve_hadoop_path
from pickpace.sources.stored import StoredTable

# Session config keys with this prefix record which views are backed by stored tables, and the inputs that built them.
_EDITION_CONF_PREFIX = "pickpace.edition."


def publish_temp_view(
    report_df: DataFrame, name: str, edition: dict | None = None
) -> DataFrame:
    """Create or replace the temporary view ``name`` for a report and return it.

    Passing ``edition`` metadata marks the view as backed by stored data that other jobs may reuse.
    """
    report_df.createOrReplaceTempView(name)
    report_df.sparkSession.conf.set(_EDITION_CONF_PREFIX + name, json.dumps(edition))
    return report_df.sparkSession.table(name)


def publish_permanent_view(
    table: StoredTable, name: str, order_by: str | None = None
) -> None:
    """Create or replace the catalog view ``name`` over the table's base folder, visible to all sessions."""
    fs, base_path = resolve_hadoop_path(table.spark, table.base_folder)
    escaped_uri = fs.makeQualified(base_path).toString().replace("`", "``")
    columns = ", ".join(table.read().columns)
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{escaped_uri}`{order_clause}"
    )


def build_edition(
    spark: SparkSession,
    folder: str,
    as_of: datetime,
    since: date | None,
    until: date | None,
) -> dict:
    """Return the metadata that determines the stored reports' contents: input, as-of time and date range."""
    return {
        "folder": str(folder),
        "input": compute_fingerprint(spark, folder),
        "as_of": system_time(as_of).isoformat(),
        "dates": [day and day.isoformat() for day in (since, until)],
    }


def get_stored_views(
    spark: SparkSession, folder: str, *names: str, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the stored views that match the input's current fingerprint, the default dates and ``as_of``, if given."""
    editions = {
        name: edition
        for name in names
        if (edition := _get_stored_edition(spark, folder, name))
        and not any(edition["dates"])
        and (as_of is None or edition["as_of"] == system_time(as_of).isoformat())
    }
    fingerprint = editions and compute_fingerprint(spark, folder)
    return {
        name: spark.table(name)
        for name, edition in editions.items()
        if edition["input"] == fingerprint
    }


def publish_feed(feed_df: DataFrame, name: str, folder: str) -> DataFrame:
    """Publish a feed computed by a report, unless that would replace a stored view of the same input folder."""
    return (
        feed_df
        if _get_stored_edition(feed_df.sparkSession, folder, name)
        else publish_temp_view(feed_df, name)
    )


def _get_stored_edition(spark: SparkSession, folder: str, name: str) -> dict | None:
    edition = json.loads(spark.conf.get(_EDITION_CONF_PREFIX + name, "null"))
    return (
        edition
        if edition
        and edition["folder"] == str(folder)
        and spark.catalog.tableExists(name)
        else None
    )

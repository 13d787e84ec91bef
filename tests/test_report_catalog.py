"""Test reports published as persistent views: date bounds, control totals, reruns and failed runs."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from pickpace.definitions import load_sql_definition
from pickpace.plans.publish import REPORTS
from pickpace.plans.report_catalog import (
    control_totals,
    publish_report_catalog,
    publish_to_catalog,
)
from pickpace.sources.extract import register_folder
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.extracts import at, pickup

NUMERIC_TYPES = ("int", "bigint", "double", "decimal(18,2)")


def bounded_definition(report):
    """Return the report's SQL with upper bounds added to its date filters where applicable."""
    activity_filter = "activity_ts >= DATE '2023-01-01'"
    sent_filter = "sent_ts >= DATE '2023-01-01'"
    if report in ("delivery_mode_share", "faster_delivery"):
        return load_sql_definition(report)
    sql = load_sql_definition(report).replace(
        activity_filter, f"{activity_filter} AND activity_ts < DATE '2024-04-29'"
    )
    return sql.replace(
        sent_filter, f"{sent_filter} AND sent_ts <= TIMESTAMP '2024-04-27'"
    )


def test_views_and_control_totals_match_bounded_definitions(spark, sample):
    totals_df = publish_report_catalog(spark, sample, namespace="bounded")
    expected = []
    for report in REPORTS:
        columns, rows = run_sql(sample, bounded_definition(report))
        assert_same_rows(
            collect_rows(spark.newSession().sql(f"SELECT * FROM bounded.{report}")),
            rows,
        )
        for position, (name, dtype) in enumerate(columns):
            values = [row[position] for row in rows if row[position] is not None]
            total = float(sum(values)) if values and dtype in NUMERIC_TYPES else None
            expected.append((report, name, position + 1, len(rows), len(values), total))
    assert_same_rows(collect_rows(totals_df), expected)
    assert [dtype for _, dtype in totals_df.dtypes] == [
        "string",
        "string",
        "int",
        "bigint",
        "bigint",
        "double",
    ]
    days = [row.stw_date for row in spark.table("bounded.cc_sla").collect()]
    assert days == sorted(days)


def test_rerun_replaces_only_views_in_target_namespace(spark, extract, tmp_path):
    sent_times = ("2024-03-04 09:00", "2024-03-04 09:00:00.000001")
    folder = extract(
        consignments=[pickup(pk, sent_ts=time) for pk, time in enumerate(sent_times, 1)]
    )
    spark.range(7).createOrReplaceTempView("cc_sla")
    reader_session = spark.newSession()

    def read_sla_counts(namespace):
        return collect_rows(
            reader_session.sql(
                f"SELECT stw_date, total_con_count FROM {namespace}.cc_sla"
            )
        )

    for namespace in ("kept", "rerun"):
        publish_report_catalog(spark, folder, tmp_path, namespace=namespace)
        assert read_sla_counts(namespace) == [(date(2024, 3, 4), 2)]
    totals_df = publish_report_catalog(
        spark, folder, tmp_path, namespace="rerun", sent_until=at(sent_times[0])
    )
    assert read_sla_counts("rerun") == [(date(2024, 3, 4), 1)] and read_sla_counts(
        "kept"
    ) == [(date(2024, 3, 4), 2)]
    assert spark.table("cc_sla").count() == 7
    assert collect_rows(
        totals_df.filter("column_name = 'order_age'"), "row_count", "non_null", "total"
    ) == [(0, 0, None)]


def test_nothing_is_published_if_as_of_time_or_source_table_is_missing(spark, extract):
    replica, dimensions = register_folder(spark, extract())
    with pytest.raises(ValueError, match="present"):
        publish_to_catalog(spark, [replica, dimensions], "unpublished", None)
    with pytest.raises(AnalysisException, match="dim_date"):
        publish_to_catalog(spark, [replica], "unpublished", at("2024-05-13"))
    assert not spark.catalog.databaseExists("unpublished")


def test_control_totals_do_not_overflow_bigint(spark):
    spark.sql("CREATE NAMESPACE huge")
    for report in REPORTS:
        spark.sql(
            f"CREATE VIEW huge.{report} AS SELECT explode(array({2**62}, {2**62}, {2**62}, NULL)) AS units"
        )
    assert set(
        collect_rows(control_totals(spark, "huge"), "row_count", "non_null", "total")
    ) == {(4, 3, 3.0 * 2**62)}

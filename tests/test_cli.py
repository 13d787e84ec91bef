import pytest

from pickpace import StoredTable
from pickpace.catalog import discover_jobs
from pickpace.cli import main
from pickpace.sources.schemas import TABLE_SCHEMAS
from tests.compare import collect_rows
from tests.extracts import consignment, entry


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_written_using_cli_options(spark, extract, tmp_path):
    input_dir = extract(consignments=[consignment(p_status="WAVED")])
    main(
        [
            "open_orders",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "2024-03-09T14:00+00:00",
        ]
    )
    assert collect_rows(
        StoredTable(spark, tmp_path / "open_orders").read(), "conno", "order_age"
    ) == [("C1", 6)]


def test_writer_job_receives_output_directory(spark, extract, tmp_path, capsys):
    main(
        [
            "merge_consignment_changes",
            "--input",
            extract(),
            "--output",
            str(tmp_path),
            "--borders",
        ]
    )
    assert (
        StoredTable(spark, tmp_path / "current_consignments").position
        == "2024-03-04T09:15:00"
    )
    assert "C1" in capsys.readouterr().out


def test_as_of_option_is_required(extract, capsys):
    with pytest.raises(SystemExit):
        main(["open_orders", "--input", extract()])
    assert "required: --as-of" in capsys.readouterr().err


def test_upper_bound_options_are_required(extract, capsys):
    with pytest.raises(SystemExit):
        main(["publish_report_catalog", "--input", extract(), "--as-of", "2025-01-06"])
    assert "required: --until, --sent-until" in capsys.readouterr().err


def test_nightly_run_reads_two_namespaces_and_publishes_views_visible_to_other_sessions(
    spark, extract, tmp_path
):
    rows = [consignment(pk, packed_ts=f"2024-03-0{pk}") for pk in (4, 5, 6)]
    input_dir = extract(
        consignments=rows, consignmententries=[entry(pk) for pk in (4, 5, 6)]
    )
    for table in TABLE_SCHEMAS:
        namespace = "dimensions" if table.startswith("dim_") else "replica"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        spark.catalog.createTable(
            f"{namespace}.{table}", f"{input_dir}/{table}.parquet", "parquet"
        )

    reader_session = spark.newSession()
    base_args = [
        "publish_all_reports",
        "--input",
        "catalog:replica,dimensions",
        "--output",
        str(tmp_path),
    ]
    for bound_option, expected_days in (("--until", [4, 5]), ("--since", [5, 6])):
        main(
            [
                *base_args,
                "--namespace",
                "reports",
                "--as-of",
                "2024-05-13",
                bound_option,
                "2024-03-05",
            ]
        )
        assert (
            sorted(
                day
                for (day,) in reader_session.sql(
                    "SELECT day(fk_created_date) FROM reports.psr"
                ).collect()
            )
            == expected_days
        )
    assert (
        reader_session.table("reports.splits").isEmpty()
        and reader_session.table("reports.fulfilment_sla").count() == 1
    )

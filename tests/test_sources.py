from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickpace import Extract, StoredTable
from pickpace.reports.splits import build_splits
from pickpace.sources.extract import validate_schemas
from pickpace.sources.schemas import SchemaError
from pickpace.sources.stored import TOMBSTONE_COLUMN
from pickpace.sources.workspace import (
    clears_working_tables,
    materialize,
    new_scratch_path,
    scratch_copy,
)
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows


def test_sample_matches_declared_schemas(spark, sample):
    validate_schemas(spark, sample)


def test_schema_validation_reports_all_errors(spark, extract):
    folder = extract()
    pq.write_table(
        pa.table({"PK": ["1"], "P_CODE": ["SKU1"], "extra": [0]}),
        f"{folder}/products.parquet",
    )
    with pytest.raises(SchemaError) as exc_info:
        validate_schemas(spark, folder)
    expected_errors = [
        "products.pk is string, expected bigint",
        "products.p_catalogversion is missing, expected string",
    ]
    assert str(exc_info.value).split("; ") == expected_errors


def test_reports_run_on_catalog_tables(spark, messy):
    for table in ("orders_all", "consignments", "dim_date"):
        spark.read.parquet(f"{messy}/{table}.parquet").createOrReplaceGlobalTempView(
            table
        )
    assert_matches_definition(
        build_splits(Extract.from_catalog(spark, "global_temp")), "splits", messy
    )


def test_scratch_path_uses_and_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "walks"
    ).startswith("hdfs:///shared/walks-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "walks")


def get_source_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_scratch_copy_deletes_only_its_own_folder(spark):
    with scratch_copy(spark, spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        folder = get_source_folder(numbers_df)
    assert folder.parent.exists() and not folder.exists()


def test_nested_steps_keep_only_input_and_final_result(spark):
    @clears_working_tables
    def double_ids(df):
        return materialize(
            materialize(df, "copy").selectExpr("2 * id AS id"), "doubled"
        )

    @clears_working_tables
    def _make_odd_ids(df):
        return double_ids(double_ids(df)).selectExpr("id + 1")

    input_df = materialize(spark.range(3), "given")
    scratch_root = get_source_folder(input_df).parent
    folders_before = set(scratch_root.iterdir())
    result_df = _make_odd_ids(input_df)
    assert set(scratch_root.iterdir()) == folders_before | {
        get_source_folder(result_df)
    }
    assert_same_rows(collect_rows(result_df), [(1,), (5,), (9,)])


def test_failed_step_cleans_up_working_tables(spark):
    folders = []

    @clears_working_tables
    def failing_step():
        folders.append(get_source_folder(materialize(spark.range(3), "numbers")))
        raise InterruptedError("stopped by the test")

    with pytest.raises(InterruptedError):
        failing_step()
    assert (
        not folders[0].exists()
        and get_source_folder(materialize(spark.range(3), "numbers")).exists()
    )


@pytest.mark.parametrize("compact_after", [2, 99])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, compact_after):
    def make_df(*rows):
        return spark.createDataFrame(
            rows, f"key int, value string, {TOMBSTONE_COLUMN} boolean"
        )

    table = StoredTable(spark, tmp_path, key=["key"], compact_after=compact_after)
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")]
    table.upsert(make_df(*((*row, None) for row in initial_rows), (9, "", True)))
    initial_df = table.read()
    table.upsert(
        make_df((1, "f", False), (None, "g", False), (3, "h", False), (4, "i", False))
    )
    table.upsert(
        make_df((3, "", True), (4, None, False)),
        position=[3],
        clear=make_df((2, "", False), (4, "", False)),
    )

    reopened = StoredTable(spark, tmp_path)
    assert reopened.position == [3]
    assert_same_rows(
        collect_rows(reopened.read()), [(1, "f"), (None, "g"), (4, None), (5, "e")]
    )
    assert_same_rows(collect_rows(initial_df), initial_rows)
    assert len(reopened.unused_folders()) == (3 if compact_after == 2 else 0)


@pytest.mark.parametrize("key", [["id"], []])
def test_compaction_merges_small_deltas_without_rewriting_large_base(
    spark, tmp_path, key
):
    table = StoredTable(spark, tmp_path, key, compact_after=3)
    table.replace(spark.range(100_000).selectExpr("id", "0 AS step"))
    base_folder = table.base_folder
    for step in range(1, 6):
        delta_df = spark.range(1, numPartitions=1).selectExpr("id", f"{step} AS step")
        if key:
            table.upsert(delta_df, step, clear=spark.range(step, step + 1))
        else:
            table.append(delta_df, step)
    assert (table.base_folder, table.position) == (
        base_folder,
        5,
    ) and table.unused_folders()
    assert collect_rows(table.read().selectExpr("count(*)", "sum(step)")) == [
        (99_995, 5) if key else (100_005, 15)
    ]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, stop_at_commit):
    table = StoredTable(spark, tmp_path / "numbers")
    table.append(spark.range(2), "first")
    stop_at_commit("numbers", 2)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5), "second")
    reopened = StoredTable(spark, tmp_path / "numbers")
    assert (reopened.position, reopened.read().count()) == ("first", 2)
    reopened.append(spark.range(5), "second")
    assert reopened.read().count() == 7


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = StoredTable(spark, tmp_path)
    stale_writer = StoredTable(spark, tmp_path)
    writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))
    assert StoredTable(spark, tmp_path).read().count() == 1


def test_stored_table_rejects_schema_or_key_mismatch(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["id"])
    table.upsert(spark.range(1).selectExpr("id", "'a' AS note"))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(spark.range(1).selectExpr("id", "1 AS note"))
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, tmp_path, key=["note"])

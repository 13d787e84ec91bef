"""Working folders on storage that every executor shares."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pickpace.sources.files import resolve_hadoop_path

Arguments = ParamSpec("Arguments")

# The tables written so far by the innermost running step that clears up after itself, each with its folder.
_working_tables: ContextVar[dict[DataFrame, str]] = ContextVar("working_tables")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset: on a cluster, a temporary folder would exist on one machine alone.
    It then gets one that is removed when the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back: computed once, and safe from the loss of an executor."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _working_tables.get({})[table] = path
    return table


def clears_working_tables(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step so that, of all the tables that it materializes, only its result stays in the shared folder.

    A result that is not such a table is written first, since it may read the others. Tables from before the call
    are left alone. A step that fails clears up too.
    """

    @wraps(step)
    def run(*arguments: Arguments.args, **options: Arguments.kwargs) -> DataFrame:
        written: dict[DataFrame, str] = {}
        outer = _working_tables.set(written)
        try:
            result = step(*arguments, **options)
            if result not in written:
                result = materialize(result, step.__name__.strip("_"))
            result_path = written.pop(result)
        finally:
            _working_tables.reset(outer)
            for table, path in written.items():
                _delete_folder(table.sparkSession, path)
        _working_tables.get({})[result] = result_path
        return result

    return run


@contextmanager
def scratch_copy(
    spark: SparkSession, rows: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Rows of any session, written once and readable in ``spark`` for the length of a ``with`` block.

    The folder that is made for them is removed at the end, so a stream leaves nothing behind for each batch.
    """
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    """Only for a folder that this module has itself named and written."""
    files, made = resolve_hadoop_path(spark, path)
    files.delete(made, True)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pickpace-", ignore_cleanup_errors=True)

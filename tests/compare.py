"""Helpers for comparing Spark results with each other and with their SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pickpace.definitions import load_sql_definition
from pickpace.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over an extract. Return the schema, using Spark type names, and the rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql_definition(folder: str, name: str, query: str = "FROM {}") -> list[tuple]:
    """Return the rows of the named SQL definition, or of a ``query`` with ``{}`` as a placeholder for it."""
    return run_sql(folder, query.format(f"({load_sql_definition(name)})"))[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles get a tolerance for summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> int:
    """Assert that the result has the schema and rows of the named SQL definition. Return the row count."""
    expected_dtypes, expected_rows = run_sql(folder, load_sql_definition(name))
    assert (
        result.dtypes == expected_dtypes
    ), f"found {result.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_rows(result), expected_rows)
    return len(expected_rows)


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = tuple(0.0 if isinstance(value, float) else value for value in row)
    return repr(exact_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

"""Helpers for running NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.types import StructType

from pickpace.llm.texts import iter_batch_slices
from pickpace.session import RUNTIME_DEFAULTS, apply_defaults
from pickpace.sources.files import resolve_hadoop_path
from pickpace.sources.workspace import new_scratch_path

# Texts are large, so Arrow batches are capped by byte size well before they reach Spark's row limit.
CORPUS_DEFAULTS = {
    **RUNTIME_DEFAULTS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_initialized_contexts: set[SparkContext] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the corpus config defaults and ship this library to the executors, so they don't need it installed."""
    if spark.sparkContext not in _initialized_contexts:
        fs, archive_path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'library')}/pickpace-{uuid4().hex}.zip"
        )
        stream = fs.create(archive_path, False)
        try:
            stream.write(_build_library_archive())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(archive_path).toString())
        # Use the system allocator: with separate allocators, Arrow and NumPy would each retain their peak memory.
        spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
        _initialized_contexts.add(spark.sparkContext)
    return apply_defaults(spark, CORPUS_DEFAULTS)


def unique_column_name(prefix: str) -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def sanitize_utf8(col_name: str) -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD. Spark can store such bytes, but Python can't decode them."""
    return make_valid_utf8(col(col_name).cast("string"))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute_fn: Callable[[pa.Array], list],
    **batch_limits: int,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute_fn`` to ``input_col``.

    Texts are passed to ``compute_fn`` in slices bounded by ``batch_limits``, and each result is yielded immediately to
    keep worker memory low. The new columns replace existing columns with the same names. Only ``input_col`` is sent to
    Python, and only once regardless of downstream use, because Spark does not push filters through ``inline``.
    """
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    field_names = output_schema.fieldNames()
    struct_col = unique_column_name("computed")

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in (
                [slice(None)]
                if pa.types.is_nested(batch.type)
                else iter_batch_slices(batch, **batch_limits)
            ):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch[batch_slice]), field_names
                )
            pa.default_memory_pool().release_unused()

    computed_df = df.withColumn(
        struct_col, arrow_udf(compute_structs, output_schema)(input_col)
    ).drop(*field_names)
    return computed_df.select("*", inline(array(struct_col))).drop(struct_col)


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()

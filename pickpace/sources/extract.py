"""Access to a consistent set of source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache, cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, count, xxhash64

from pickpace.functions.times import timestamp_ntz_literal
from pickpace.session import apply_defaults, run_concurrently
from pickpace.sources.schemas import (
    TABLE_SCHEMAS,
    SchemaError,
    get_schema_ddl,
    find_schema_mismatches,
    with_column_aliases,
)

# Maximum stored size, in bytes, of a lookup table that will be broadcast.
BROADCAST_THRESHOLD_BYTES = 8 * 1024 * 1024


class Extract:
    """A set of source tables, each loaded lazily on first access.

    ``table(name)`` returns a table with its source column names. ``orders``, ``lines``, ``consignments`` and
    ``entries`` return the four order feeds with their column aliases applied.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        broadcast_limit: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._open_table = open_table
        self.table = cache(open_table)
        self.broadcast_limit = broadcast_limit
        self._sizes: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Extract:
        """Read tables from ``folder``, or from the catalog if it has the form ``catalog:<namespace>,<namespace>,...``."""
        namespaces = catalog_namespaces(folder)
        return (
            cls.from_catalog(spark, *namespaces)
            if namespaces
            else cls.from_folder(spark, folder)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Extract:
        """Read ``<folder>/<table>.parquet`` (a file or a directory) with the declared schema."""
        apply_defaults(spark)
        return cls(
            lambda table: spark.read.schema(get_schema_ddl(table)).parquet(
                table_path(folder, table)
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, *namespaces: str) -> Extract:
        """Read each table or view from the first namespace that contains it."""
        apply_defaults(spark)
        return cls(
            lambda table: _read_catalog_table(spark, namespaces, table).select(
                *TABLE_SCHEMAS[table]
            )
        )

    def reopened(self) -> Extract:
        """Return a new extract that reloads the same tables to pick up newly arrived files."""
        return Extract(self._open_table, self.broadcast_limit)

    def replace(self, **overrides: DataFrame) -> Extract:
        """Return a copy of the extract with the given tables replaced."""
        return Extract(
            lambda table: overrides[table] if table in overrides else self.table(table),
            self.broadcast_limit,
        )

    def loaded_before(self, cutoff: date, *tables: str) -> Extract:
        """Return a copy of the extract with the given tables filtered to rows loaded before ``cutoff``."""
        is_before_cutoff = col("cir_loadedts") < timestamp_ntz_literal(cutoff)
        return self.replace(
            **{table: self.table(table).filter(is_before_cutoff) for table in tables}
        )

    @cached_property
    def orders(self) -> DataFrame:
        return with_column_aliases(self.table("orders_all"), "orders_all")

    @cached_property
    def lines(self) -> DataFrame:
        return with_column_aliases(self.table("orderentries"), "orderentries")

    @cached_property
    def consignments(self) -> DataFrame:
        return with_column_aliases(self.table("consignments"), "consignments")

    @cached_property
    def entries(self) -> DataFrame:
        return with_column_aliases(
            self.table("consignmententries"), "consignmententries"
        )

    def is_small(self, *tables: str) -> bool:
        """Return whether the tables' combined size is within the broadcast limit. Unknown sizes count as too large."""
        for table in tables:
            if table not in self._sizes:
                self._sizes[table] = estimate_size_bytes(self.table(table))
        return sum(self._sizes[table] for table in tables) <= self.broadcast_limit

    def lookup(self, table: str) -> DataFrame:
        """Return a lookup table, coalesced to one partition if small so that aggregating it avoids a shuffle."""
        return (
            self.table(table).coalesce(1) if self.is_small(table) else self.table(table)
        )

    def broadcast_if_small(self, df: DataFrame, *source_tables: str) -> DataFrame:
        """Add a broadcast hint to ``df`` if ``source_tables``, which bound its row count, are small."""
        return broadcast(df) if self.is_small(*source_tables) else df


def catalog_namespaces(folder: str) -> list[str]:
    """Parse the namespaces from a ``catalog:`` location. Return an empty list for a file system path."""
    scheme, _, namespaces = str(folder).partition(":")
    return namespaces.split(",") if scheme == "catalog" and namespaces else []


def register_folder(spark: SparkSession, folder: str) -> list[str]:
    """Register a folder's tables as external catalog tables and return their two namespaces.

    One namespace holds the order system tables and the other the dimensions. Both names include a hash of the folder
    path to avoid collisions between extracts.
    """
    suffix = sha256(str(folder).rstrip("/").encode()).hexdigest()[:12]
    replica_namespace = f"replica_{suffix}"
    dim_namespace = f"dimensions_{suffix}"
    for namespace in (replica_namespace, dim_namespace):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for table in TABLE_SCHEMAS:
        qualified_name = f"{dim_namespace if table.startswith('dim_') else replica_namespace}.{table}"
        if not spark.catalog.tableExists(qualified_name):
            spark.catalog.createTable(
                qualified_name, table_path(folder, table), "parquet"
            )
    return [replica_namespace, dim_namespace]


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes or catalog statistics, without scanning the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def validate_schemas(
    spark: SparkSession, folder: str, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> None:
    """Raise one :class:`SchemaError` that lists every missing or mistyped column. Only file footers are read."""

    def check_table(table: str) -> list[str]:
        if namespaces := catalog_namespaces(folder):
            return find_schema_mismatches(
                table, _read_catalog_table(spark, namespaces, table)
            )
        return find_schema_mismatches(
            table, spark.read.parquet(table_path(folder, table), mergeSchema=True)
        )

    mismatches = run_concurrently(spark, check_table, tables)
    if any(mismatches):
        raise SchemaError(
            "; ".join(
                mismatch
                for table_mismatches in mismatches
                for mismatch in table_mismatches
            )
        )


def compute_fingerprint(
    spark: SparkSession, folder: str, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten. No rows are read.

    Changes to catalog tables cannot be detected, so they get a new random fingerprint on every call.
    """
    if catalog_namespaces(folder):
        return uuid4().hex
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load([table_path(folder, table) for table in tables])
    file_count, digest = files.agg(
        count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{file_count}-{digest}"


def _read_catalog_table(
    spark: SparkSession, namespaces: Sequence[str], table: str
) -> DataFrame:
    *candidates, fallback = (f"{namespace}.{table}" for namespace in namespaces)
    qualified_name = next(filter(spark.catalog.tableExists, candidates), fallback)
    # Refresh so the session doesn't reuse the file listing it cached on the first read.
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)

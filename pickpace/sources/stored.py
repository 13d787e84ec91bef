"""Parquet tables with atomic overwrites, appends and upserts, so readers never see a partial write."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from pickpace.operators.joins import join_null_safe, union_all
from pickpace.sources.extract import estimate_size_bytes
from pickpace.sources.files import Folder

TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Commit:
    """Table snapshot metadata: the base folder and the change folders written after it."""

    number: int = 0
    schema: dict | None = None
    base: str | None = None
    changes: list[str] = field(default_factory=list)
    position: Any = None
    key: list[str] = field(default_factory=list)


class StoredTable:
    """A single-writer, merge-on-read Parquet table backed by a commit log.

    Each write goes to a new subfolder and becomes visible only once a commit file references it, so an interrupted
    write leaves the table unchanged. The commit also stores the writer's ``position``, any JSON value that records
    its input offset, which keeps data and offset consistent after a failure.

    An upsert writes only the changed keys; readers need not supply the ``key``. Once there are ``compact_after`` change
    folders, the newer ones are compacted. Files are never overwritten or deleted; :meth:`unused_folders` lists the
    folders that a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 24,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._compact_after = compact_after
        self._log = Folder(spark, f"{self.path}/_commits")
        commit_files = [name for name in self._log.names() if name.endswith(".json")]
        self._last = (
            Commit(**json.loads(self._log.read_text(commit_files[-1])))
            if commit_files
            else Commit(key=list(key))
        )
        self.key = self._last.key
        if key and list(key) != self.key:
            raise ValueError(f"{self.path} is stored with the key {self.key}")

    @property
    def exists(self) -> bool:
        return self._last.number > 0

    @property
    def position(self) -> Any:
        """The input position stored with the latest commit, or ``None`` before the first write."""
        return self._last.position

    @property
    def base_folder(self) -> str:
        """The plain Parquet folder written by the latest :meth:`replace` or :meth:`compact`."""
        return f"{self.path}/{self._last.base}"

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return a snapshot as of the latest commit known to this instance. Later writes don't affect the DataFrame.

        ``key_filter`` may filter on key columns. It is applied to the file scans, so only matching rows are merged.
        """
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        base_df = key_filter(self._scan([self._last.base]))
        if not self._last.changes:
            return base_df
        changes_df = key_filter(self._scan(self._last.changes, marked=bool(self.key)))
        if not self.key:
            return base_df.unionByName(changes_df)
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            self._merged(changes_df)
            .filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
            .select(*base_df.columns)
        )

    def replace(
        self,
        rows: DataFrame,
        position: Any = None,
        partition_by: Sequence[str] = (),
        **options: Any,
    ) -> None:
        """Overwrite the table with ``rows``. ``options`` are passed to the Parquet writer."""
        self._commit(
            rows.schema.jsonValue(),
            self._write(rows, partition_by, options),
            [],
            position,
        )

    def append(self, rows: DataFrame, position: Any = None) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        if self.exists:
            self._add_changes(rows, position)
        else:
            self.replace(rows, position)

    def upsert(
        self, rows: DataFrame, position: Any = None, clear: DataFrame | None = None
    ) -> None:
        """Replace all stored rows whose key appears in ``rows`` or ``clear``, using null-safe key comparison.

        A row whose optional ``TOMBSTONE_COLUMN`` is true deletes the existing rows for its key and is not inserted.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        if not self.exists:
            self.replace(
                rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN),
                position,
            )
            return
        if clear is not None:
            rows = union_all(
                [rows, clear.select(*self.key, lit(True).alias(TOMBSTONE_COLUMN))]
            )
        self._add_changes(
            rows.withColumn("_commit", lit(self._last.number + 1).cast("long")),
            position,
        )

    def compact(self) -> None:
        """Merge all changes into a new base, sorted by key to enable file skipping."""
        self.replace(
            self.read().orderBy(*self.key) if self.key else self.read(), self.position
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which are safe to delete once no writer or older reader is active."""
        referenced = {"_commits", self._last.base, *self._last.changes}
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]

    def _scan(self, folders: Sequence[str], *, marked: bool = False) -> DataFrame:
        schema = StructType.fromJson(self._last.schema)
        if marked:
            schema.add(TOMBSTONE_COLUMN, "boolean").add("_commit", "long")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        """Return each key's rows or tombstone from the latest commit containing that key."""
        if not self.key:
            return changes_df
        commit_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_commit"))
        )
        return (
            changes_df.withColumn("_rank", commit_rank)
            .filter("_rank = 1")
            .drop("_rank")
        )

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str], options: dict[str, Any]
    ) -> str:
        folder = f"rows-{self._last.number + 1:08d}-{uuid4().hex[:8]}"
        rows.write.options(**options).parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _add_changes(self, rows: DataFrame, position: Any) -> None:
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(self._last.schema)
        }
        if {
            name: dtype
            for name, dtype in rows.dtypes
            if name not in (TOMBSTONE_COLUMN, "_commit")
        } != expected_dtypes:
            raise ValueError(
                f"{self.path} is stored with the columns {expected_dtypes}"
            )
        self._commit(
            self._last.schema,
            self._last.base,
            [*self._last.changes, self._write(rows, (), {})],
            position,
        )
        if len(self._last.changes) >= self._compact_after:
            self._merge_newer_folders()

    def _merge_newer_folders(self) -> None:
        """Run size-tiered compaction, so that small batches don't trigger a rewrite of the base.

        Merging starts at the oldest folder no larger than all later ones combined, or else covers the last two.
        """
        last_commit = self._last
        sizes = [
            estimate_size_bytes(self._scan([folder]))
            for folder in (last_commit.base, *last_commit.changes)
        ]
        merge_start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        if merge_start == 0:
            self.compact()
        else:
            retained_folders = last_commit.changes[: merge_start - 1]
            folders_to_merge = last_commit.changes[merge_start - 1 :]
            merged_df = self._merged(
                self._scan(folders_to_merge, marked=bool(self.key))
            )
            self._commit(
                last_commit.schema,
                last_commit.base,
                [*retained_folders, self._write(merged_df, (), {})],
                last_commit.position,
            )

    def _commit(
        self, schema: dict, base: str, changes: list[str], position: Any
    ) -> None:
        commit = Commit(
            self._last.number + 1, schema, base, changes, position, self.key
        )
        self._log.create_text(f"{commit.number:012d}.json", json.dumps(asdict(commit)))
        self._last = commit

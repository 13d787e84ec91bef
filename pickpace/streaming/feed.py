"""Read feeds as streams and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from pickpace.session import STREAMING_DEFAULTS, apply_defaults, clone_session
from pickpace.sources.extract import Extract, catalog_namespaces, table_path
from pickpace.sources.files import Folder
from pickpace.sources.schemas import get_schema_ddl, with_column_aliases
from pickpace.sources.stored import StoredTable

REPLAY_BATCHES = 3

_MAX_FILES_PER_BATCH = 10_000
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_feed_stream(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] = (),
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream an order feed from the Parquet files that land in ``path``, optionally reading only ``columns``.

    The files are read with the declared schema, and the feed's column aliases are applied.
    """
    reader = spark.readStream.schema(get_schema_ddl(table, columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return with_column_aliases(reader.parquet(path), table)


def replay_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    staging_dir: str,
    columns: Sequence[str] = (),
    batches: int = REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay an extract's feed as a stream of about ``batches`` micro-batches, or more if it is very large.

    A feed with enough files on the first run is read in place. Otherwise its ``columns`` are split into more files
    under ``staging_dir``. Either way, later calls resume with the files added since.

    The stream runs in a cloned session, so the caller's configuration is unchanged. ``state_partitions`` defaults to
    the session's shuffle partitions if set, or else its default parallelism. The checkpoint fixes this number on the
    first run, so size it for the feed's expected growth.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    if catalog_namespaces(folder):
        raise ValueError(
            "only a folder can be replayed; give spark.readStream.table(...) to the job's follow function"
        )
    feed_df = Extract.from_folder(spark, folder).table(table)
    path = table_path(folder, table)
    num_files = len(feed_df.inputFiles())
    staging_dir = f"{staging_dir}/{table}"
    staging_folder = Folder(spark, staging_dir)
    if "start.json" not in staging_folder.names():
        staging_folder.create_text(
            "start.json",
            json.dumps({"feed": path, "in_place": num_files >= max(batches, 2)}),
        )
    replay_metadata = json.loads(staging_folder.read_text("start.json"))
    if replay_metadata["feed"] != path:
        raise ValueError(
            f"{staging_dir} holds the replay of another extract: {replay_metadata['feed']}"
        )
    if not replay_metadata["in_place"]:
        path = f"{staging_dir}/pieces-*"
        num_files = _stage_new_files(
            feed_df, get_schema_ddl(table, columns), staging_dir, 2 * batches
        )
    num_partitions = (
        state_partitions
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    stream_session = clone_session(
        spark, {_SHUFFLE_PARTITIONS_CONF: str(num_partitions)}
    )
    return read_feed_stream(
        stream_session,
        path,
        table,
        columns,
        min(math.ceil(num_files / batches) or 1, _MAX_FILES_PER_BATCH),
    )


def is_batch_committed(table: StoredTable, position: dict) -> bool:
    """Return whether this batch is already committed to the table. Spark only ever retries the latest batch."""
    last_batch_id = table.position["batch"] if table.exists else -1
    if last_batch_id > position["batch"]:
        raise ValueError(
            f"{table.path} is ahead of its stream's checkpoint; start again with a new output folder"
        )
    return last_batch_id == position["batch"]


def start_foreach_batch(
    changes_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, dict], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, position)`` with each micro-batch's new and updated rows.

    If ``process_batch`` writes to ``table``, it must do so last, in a single commit with that position. This makes
    retries idempotent: a batch that is already committed is skipped after a restart. With a trigger ``interval`` such
    as ``"5 minutes"`` the query runs until stopped; without one it processes the available data and terminates.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        position = {"batch": batch_id}
        if is_batch_committed(table, position):
            # Force evaluation: Spark's state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, position)

    apply_defaults(changes_df.sparkSession, STREAMING_DEFAULTS)
    writer = changes_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}.checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch_once).start()


def _stage_new_files(
    feed_df: DataFrame, schema: str, staging_dir: str, target_file_count: int
) -> int:
    """Rewrite the feed's unstaged files into about ``target_file_count`` files and return the number written.

    A single rename makes the staged files visible to the stream, together with the manifest of their source files.
    """
    spark = feed_df.sparkSession
    staging_folder = Folder(feed_df.sparkSession, staging_dir)
    files_df = spark.read.format("binaryFile").load(
        [unquote(file) for file in feed_df.inputFiles()]
    )
    current_files = dict(
        files_df.select("path", xxhash64("length", "modificationTime")).collect()
    )
    staged_dirs = [
        name for name in staging_folder.names() if name.startswith("pieces-")
    ]
    processed_files = {}
    for staged_dir in staged_dirs:
        processed_files.update(
            json.loads(staging_folder.read_text(f"{staged_dir}/_sources.json"))
        )
    if not processed_files.items() <= current_files.items():
        raise ValueError(
            f"{staging_dir} holds the replay of another extract: files that it has read have changed"
        )
    if not (new_files := dict(current_files.items() - processed_files.items())):
        return 0
    temp_dir = f"draft-{uuid4().hex}"
    new_rows_df = spark.read.schema(schema).parquet(*new_files)
    new_rows_df.write.option(
        "maxRecordsPerFile", math.ceil(new_rows_df.count() / target_file_count)
    ).parquet(f"{staging_dir}/{temp_dir}")
    num_files_written = len(
        spark.read.schema(schema).parquet(f"{staging_dir}/{temp_dir}").inputFiles()
    )
    staging_folder.create_text(f"{temp_dir}/_sources.json", json.dumps(new_files))
    staging_folder.rename(temp_dir, f"pieces-{len(staged_dirs)}")
    return num_files_written

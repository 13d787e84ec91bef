"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from pickpace.functions.columns import ColumnOrName
from pickpace.llm.arrays import lengths_to_offsets
from pickpace.operators.graphs import connected_components
from pickpace.operators.joins import prepare_for_skew_join
from pickpace.sources.workspace import clears_working_tables, materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's index within its partition.
ROW_BITS = 33

# Maximum number of edges to process in a single task (8 MB of keys).
_EDGES_PER_TASK = 1 << 19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files as soon as each action ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_stable_row_ids(df: DataFrame, col_name: str) -> tuple[DataFrame, np.ndarray]:
    """Assign row IDs and materialize them to shared storage so that retries cannot change them.

    Returns the DataFrame, with partition ID and row index packed into ``col_name``, and the size of each partition.
    """
    indexed_df = materialize(
        df.withColumn(col_name, monotonically_increasing_id()), "placed"
    )
    counts = dict(indexed_df.groupBy(shiftright(col_name, ROW_BITS)).count().collect())
    return indexed_df, np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )


def with_global_row_number(
    df: DataFrame, col_name: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add a zero-based global row number using a distributed sort. Only partition sizes are collected to the driver."""
    indexed_df, partition_sizes = with_stable_row_ids(df.orderBy(*order_by), col_name)
    partition_offset = lit(lengths_to_offsets(partition_sizes))[
        shiftright(col_name, ROW_BITS).cast("int")
    ]
    return indexed_df.withColumn(
        col_name, partition_offset + col(col_name) % (1 << ROW_BITS)
    )


@clears_working_tables
def smallest_reachable(
    links: DataFrame, task_links: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the two-column edge list ``links`` with the smallest node in its connected ``component``.

    Self-loops are ignored. Graphs with more than ``task_links`` edges use distributed contraction; smaller graphs run
    in a single task to avoid the shuffle overhead.
    """

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ]
        )
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        roots, (src, dst) = np.arange(nodes.size), np.split(node_indices, 2)
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    links = materialize(links.toDF("node", "other").filter("node != other"), "links")
    if links.count() <= task_links:
        return links.coalesce(1).mapInArrow(
            find_components, "node bigint, component bigint"
        )
    components_df = connected_components(links)
    min_nodes_df = components_df.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    labeled_df = components_df.join(
        prepare_for_skew_join(min_nodes_df, "component"), "component"
    )
    return labeled_df.selectExpr("node", "smallest AS component")

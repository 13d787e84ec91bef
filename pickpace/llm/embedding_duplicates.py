"""Group near-duplicate embeddings using an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors whose cosine similarity meets the threshold are at most ``epsilon`` apart, and projecting them onto
principal axes cannot increase that distance. Vectors are sorted by their cell in a grid of width ``epsilon`` on the top
axes. Two intervals of the sorted sequence are joined by recursively joining their subintervals, and are pruned if their
bounding boxes are more than ``epsilon`` apart. Spark runs the recursion down to block pairs, and a task continues it
within each pair. Tasks emit neighbor counts and a spanning forest, never the matching pairs themselves.

Pruning depends on the data: with isotropic vectors, every pair of blocks has to be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pickpace.llm.arrays import to_list_array, flatten_lists
from pickpace.llm.frames import (
    releasing_shuffles,
    get_shuffle_partitions,
    smallest_reachable,
    with_global_row_number,
)
from pickpace.llm.tasks import with_computed_columns
from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.sources.workspace import clears_working_tables, materialize

# Fan-out when Spark splits an interval of blocks, and the vector count at which a task stops bisecting an interval.
_PARTS, _LEAF_ROWS = 16, 256

# Maximum block size in bytes at double precision, and the target block pairs per core for load balancing.
_BLOCK_BYTES, _PAIRS_PER_CORE = 16 << 20, 2

# Added to squared distance bounds so that rounding error never prunes a matching pair.
_FLOAT_TOLERANCE = 1e-9

_IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)


@clears_working_tables
def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    axes: int = 16,
    sample_rows: int = 4096,
    block_rows: int | None = None,
) -> DataFrame:
    """Group rows by cosine similarity, returning each row's integer key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are neighbors if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` is a
    row's neighbor count, ``component_id`` is the smallest key in its connected component, and ``kept`` flags the row
    with that key. Principal axes are estimated from at most ``sample_rows`` vectors, and ``block_rows`` defaults to a
    value based on cluster size and vector dimension; both affect performance only.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no neighbors. Rows with a
    null key also have none, and are kept. Vectors of different dimensions never match. Duplicate rows are all returned
    and are neighbors of each other; rows with the same key belong to the same component. Other columns are not read.
    """
    nodes_df = vectors.select(
        col(key).cast("bigint").alias("node"), col(vector).alias("vector")
    )
    nodes_df = nodes_df.withColumn(
        "vector", expr(f"if(node IS NOT NULL AND {_IS_VALID_VECTOR}, vector, NULL)")
    )
    # Identify each vector by a 128-bit fingerprint wherever its values are not needed.
    fingerprint = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    nodes_df = nodes_df.withColumn(
        "point", when(col("vector").isNotNull(), fingerprint)
    )

    with releasing_shuffles(vectors.sparkSession):
        by_vector = nodes_df.filter("point IS NOT NULL").groupBy("point", "vector")
        points_df = materialize(
            by_vector.agg(F.min("node").alias("first"), count("*").alias("copies")),
            "points",
        )
        max_sq_distance = 2 - 2 * threshold + _FLOAT_TOLERANCE
        top_axes = _compute_principal_axes(points_df, axes, sample_rows)
        ordered = _with_grid_order(points_df, top_axes, math.sqrt(max_sq_distance))
        ordered = ordered.withColumn(
            "block",
            expr(f"place div {block_rows or _choose_block_size(points_df, axes)}"),
        )
        neighbors_df = materialize(
            _join_blocks(
                ordered,
                _find_candidate_block_pairs(ordered, axes, max_sq_distance),
                top_axes,
                threshold,
            ),
            "neighbours",
        )

        neighbor_counts_df = neighbors_df.groupBy("place").agg(
            F.sum("links").alias("links")
        )
        point_degrees_df = ordered.join(neighbor_counts_df, "place", "left").selectExpr(
            "point", "first", "coalesce(links, 0) + copies - 1 AS n_links"
        )
        node_degrees_df = materialize(
            nodes_df.select("node", "point")
            .join(point_degrees_df, "point", "left")
            .drop("point"),
            "links",
        )
        edge_dfs = [
            node_degrees_df.select("node", "first"),
            neighbors_df.selectExpr("root AS node", "first"),
        ]
        components_df = smallest_reachable(union_all(edge_dfs))

    component = coalesce("component", "node")
    return node_degrees_df.join(components_df, "node", "left").select(
        col("node").alias(key),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _compute_principal_axes(
    points_df: DataFrame, axes: int, sample_rows: int
) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in order of decreasing variance.

    Uses the sampled vectors of the most common dimension, and pads with zero columns if they yield fewer than ``axes``.
    """
    sample = (
        points_df.orderBy("point")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    unit_vectors = max(
        (matrix for _, matrix in _normalize_vectors(sample)),
        key=len,
        default=np.ones((1, 1)),
    )
    top_axes = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    )[2][:axes].T
    return np.pad(top_axes, ((0, 0), (0, axes - top_axes.shape[1])))


def _choose_block_size(points_df: DataFrame, axes: int) -> int:
    """Return the largest block size that memory and parallelism allow, as a vector is shuffled once per nearby block."""
    num_points, max_dim = points_df.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = math.ceil(
        math.sqrt(
            2 * _PAIRS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism
        )
    )
    return max(
        min(
            -(-num_points // num_blocks), _BLOCK_BYTES // (8 * max(max_dim or 0, axes))
        ),
        _LEAF_ROWS,
    )


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]


def _with_grid_order(
    points_df: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each point's projected ``coordinates`` and its row number in grid cell order (``place``)."""

    def project(vectors: pa.Array) -> list[pa.Array]:
        coordinates = np.zeros((len(vectors), axes.shape[1]))
        for indices, unit_vectors in _normalize_vectors(vectors):
            coordinates[indices] = _project_onto_axes(unit_vectors, axes)
        offsets = np.arange(len(vectors) + 1) * axes.shape[1]
        cells = np.floor(coordinates / epsilon).astype(np.int32)
        return [
            to_list_array(offsets, coordinates.ravel()),
            to_list_array(offsets, cells.ravel()),
        ]

    projected_df = with_computed_columns(
        points_df, col("vector"), "coordinates array<double>, cell array<int>", project
    )
    return with_global_row_number(
        projected_df, "place", "cell", col("coordinates")[0], "point"
    ).drop("cell")


def _find_candidate_block_pairs(
    ordered: DataFrame, axes: int, max_sq_distance: float
) -> DataFrame:
    """Return the block pairs, with ``one <= other``, that remain after recursive bounding box pruning."""

    def compute_bounding_boxes(
        df: DataFrame, interval: str, low_col: str, high_col: str
    ) -> DataFrame:
        bound_aggs = (F.min, low_col), (F.max, high_col)
        corners = (
            array(*(agg_fn(col(name)[axis]) for axis in range(axes)))
            for agg_fn, name in bound_aggs
        )
        boxes_df = df.groupBy(interval).agg(*corners).toDF("part", "low", "high")
        return boxes_df.withColumn("whole", expr(f"part div {_PARTS}"))

    levels = [
        materialize(
            compute_bounding_boxes(ordered, "block", "coordinates", "coordinates"),
            "boxes",
        )
    ]
    num_blocks = levels[0].count()
    while _PARTS ** len(levels) < num_blocks:
        levels.append(compute_bounding_boxes(levels[-1], "whole", "low", "high"))

    gaps = (
        f"greatest(low[{axis}] - other_high[{axis}], other_low[{axis}] - high[{axis}], 0)"
        for axis in range(axes)
    )
    is_near = sum(expr(gap) ** 2 for gap in gaps) <= max_sq_distance
    pairs = ordered.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for boxes_df in reversed(levels):
        left_children_df = pairs.join(boxes_df.withColumnRenamed("whole", "one"), "one")
        child_pairs_df = left_children_df.join(
            boxes_df.toDF("other_part", "other_low", "other_high", "other"), "other"
        )
        pairs = (
            child_pairs_df.filter("part <= other_part")
            .filter(is_near)
            .selectExpr("part AS one", "other_part AS other")
        )
    return materialize(pairs, "blocks")


def _join_blocks(
    ordered: DataFrame, pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """For each block pair, return every matched point's number of neighboring rows and its union-find ``root``."""

    def join_block_pair(points: pa.Table) -> pa.Table:
        points = points.sort_by("place")
        side_masks = [
            points["block"].to_numpy() == points[side][0].as_py()
            for side in ("one", "other")
        ]
        row_counts = points["copies"].to_numpy()
        neighbor_counts = np.zeros(len(points), np.int64)
        roots = np.arange(len(points))
        for indices, unit_vectors in _normalize_vectors(
            points["vector"].combine_chunks()
        ):
            left_block = range(side_masks[0][indices].sum())
            right_block = range(
                len(indices) - side_masks[1][indices].sum(), len(indices)
            )
            for left, right, adjacency in _compare_intervals(
                unit_vectors,
                _project_onto_axes(unit_vectors, axes),
                left_block,
                right_block,
                threshold,
            ):
                left = indices[left.start : left.stop]
                right = indices[right.start : right.stop]
                neighbor_counts[left] += adjacency @ row_counts[right]
                neighbor_counts[right] += row_counts[left] @ adjacency
                merge_edges = np.nonzero(
                    adjacency & (roots[left, None] != roots[right])
                )
                _union_pairs(roots, left[merge_edges[0]], right[merge_edges[1]])
        min_keys = points["first"].to_numpy()
        result = pa.table(
            {
                "place": points["place"],
                "first": min_keys,
                "links": neighbor_counts,
                "root": min_keys[roots],
            }
        )
        return result.filter(neighbor_counts > 0)

    pair_blocks_df = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    replicated_df = ordered.drop("point", "coordinates").join(
        prepare_for_skew_join(pair_blocks_df, "block"), "block"
    )
    by_block_pair = replicated_df.repartition(
        get_shuffle_partitions(ordered.sparkSession), "one", "other"
    ).groupBy("one", "other")
    return by_block_pair.applyInArrow(
        join_block_pair, "place bigint, first bigint, links bigint, root bigint"
    )


def _compare_intervals(
    unit_vectors: np.ndarray,
    coordinates: np.ndarray,
    left: range,
    right: range,
    threshold: float,
) -> Iterator[tuple[range, range, np.ndarray]]:
    """Yield pairs of leaf intervals with their adjacency matrix. Each edge appears once, from its lower index."""
    if not left or not right or left.start >= right[-1]:
        return
    left_coords = coordinates[left.start : left.stop]
    right_coords = coordinates[right.start : right.stop]
    gaps = np.maximum(
        np.maximum(
            left_coords.min(axis=0) - right_coords.max(axis=0),
            right_coords.min(axis=0) - left_coords.max(axis=0),
        ),
        0,
    )
    if gaps @ gaps > 2 - 2 * threshold + _FLOAT_TOLERANCE:
        return
    if max(len(left), len(right)) > _LEAF_ROWS:
        for left_part in _split_interval(left):
            for right_part in _split_interval(right):
                yield from _compare_intervals(
                    unit_vectors, coordinates, left_part, right_part, threshold
                )
        return
    adjacency = (
        unit_vectors[left.start : left.stop] @ unit_vectors[right.start : right.stop].T
        >= threshold
    )
    if adjacency.any():
        yield left, right, np.triu(adjacency, left.start - right.start + 1)


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval[:middle], interval[middle:]]
        if len(interval) > _LEAF_ROWS
        else [interval]
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so that every element's root is the smallest element of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    offsets, values = flatten_lists(vectors)
    values = values.cast(pa.float64()).to_numpy()
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = values[offsets[indices, None] + np.arange(dim)]
        # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

"""Graph traversal to any depth in a logarithmic number of passes.

Each pass is materialized to the shared folder, which truncates the query plan and lets the job survive executor loss.
Intermediate tables are cleaned up, leaving only the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.sources.workspace import clears_working_tables, materialize

# Three pointer jumps between writes quadruple the path length covered with each pass.
_JUMPS_PER_PASS = 3


@clears_working_tables
def trace_roots(nodes: DataFrame, value: str) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links. ``nodes`` has one row per node.

    Returns ``node``, ``value``, ``root``, ``root_value`` and ``hops`` for every node with a non-null parent. A node
    whose parent is missing from ``nodes`` is its own root. If the path enters a cycle, the last three columns are null.
    """
    nodes = nodes.selectExpr("node", "parent", f"{value} AS value")
    parents = prepare_for_skew_join(
        nodes.toDF("found", "grandparent", "found_value"), "found"
    )
    paths = (
        nodes.filter("parent IS NOT NULL")
        .join(parents, expr("parent = found"), "left")
        .selectExpr(
            "node",
            "value",
            "coalesce(found, node) AS root",
            "if(found IS NULL, value, found_value) AS root_value",
            "if(found IS NULL, 0L, 1L) AS hops",
            "grandparent IS NULL AS arrived",
        )
    )
    resolved_paths: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        paths = materialize(paths, "walks")
        unresolved_count = paths.filter("NOT arrived").count()
        # Each pass resolves at least the shortest path that has a root, so no progress means the rest lead into cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        known_paths = union_all([*resolved_paths, paths])
        resolved_paths.append(paths.filter("arrived"))
        paths = paths.filter("NOT arrived")
        prev_unresolved_count = unresolved_count
        for _ in range(_JUMPS_PER_PASS):
            paths = _pointer_jump(paths, known_paths)
    result_exprs = (
        f"if(arrived, {name}, NULL) AS {name}"
        for name in ("root", "root_value", "hops")
    )
    return union_all([*resolved_paths, paths]).selectExpr(
        "node", "value", *result_exprs
    )


@clears_working_tables
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with a ``component``: a representative node of its component.

    Each pass merges every node into whichever of itself and its neighbours has the lowest hash. With a new seed per
    pass, a constant fraction of the nodes is expected to be eliminated for any graph shape (randomised contraction:
    Bögeholz, Brand and Todor, 2020). Nodes are ``bigint``; those with only self-loops are not returned.
    """
    edges = edges.toDF("node", "neighbour")
    contractions: list[DataFrame] = []
    while True:
        seed = len(contractions)
        canonical_edges = edges.filter("node != neighbour").selectExpr(
            "least(node, neighbour)", "greatest(node, neighbour)"
        )
        edges = materialize(
            _compress_edges(canonical_edges.toDF("node", "neighbour").distinct(), seed),
            "edges",
        )
        if edges.isEmpty():
            break
        contractions.append(_find_min_hash_neighbours(edges, seed))
        for endpoint in ("node", "neighbour"):
            mapping = prepare_for_skew_join(
                contractions[-1].toDF(endpoint, "component"), endpoint
            )
            edges = (
                edges.join(mapping, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = contraction.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components


def _pointer_jump(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its current endpoint."""
    extensions = known_paths.selectExpr(
        "node AS start", "struct(root, root_value, hops, arrived) AS onward"
    )
    return paths.join(extensions, expr("root = start"), "left").selectExpr(
        "node",
        "value",
        "if(arrived, root, onward.root) AS root",
        "if(arrived, root_value, onward.root_value) AS root_value",
        "if(arrived, hops, hops + onward.hops) AS hops",
        "arrived OR onward.arrived AS arrived",
    )


def _compress_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Within each Arrow batch, link every node directly to the lowest-hash node of its batch-local component.

    This preserves the components and never increases the edge count, and shorter paths need fewer passes. For a given
    seed, the hash of a ``bigint`` is one-to-one, so it uniquely identifies the node.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            _, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes, roots, (src, dst) = (
                endpoints[first_indices],
                np.arange(first_indices.size),
                np.split(local_ids, 2),
            )
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}
            )

    hashed = edges.selectExpr(
        "node", "neighbour", f"xxhash64({seed}, node)", f"xxhash64({seed}, neighbour)"
    )
    return hashed.mapInArrow(compress_batches, "node bigint, neighbour bigint")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash of itself and its neighbours. ``neighbour`` must be each edge's lower-hash end."""
    candidates = edges.selectExpr(
        "explode(array(node, neighbour)) AS receiver", "neighbour AS offer"
    )
    return (
        candidates.groupBy("receiver")
        .agg(expr(f"min_by(offer, xxhash64({seed}, offer))"))
        .toDF("node", "component")
    )

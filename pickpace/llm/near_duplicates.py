"""Near-duplicate text detection using MinHash LSH with odd sketches.

Texts that share an LSH band are candidates. Odd sketches filter out unlikely candidates, and the full shingle sets
verify the rest. Bucket sizes are not capped, and the pairs within a bucket are never materialized:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader, which merges even very large groups in linear time.
3. Boilerplate shared by many texts produces oversized buckets of members that are similar but below the threshold.
   Members with too many unique shingles to match are pruned from these buckets, and the rest are compared with a new
   leader. This step is also linear.
4. Buckets that still contain multiple groups are split into tiles of bounded size, within which the sketches of all
   members of different groups are compared.
5. The same candidate pair appears in many bands, so candidates are consolidated across bands before their shingle sets
   are compared. A tile emits only edges that merge two groups.

Shingle sets are larger than the source texts, so each step computes them only for the texts it must compare exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pickpace.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from pickpace.llm.frames import releasing_shuffles, smallest_reachable
from pickpace.llm.sketches import SimilarityConfig, hamming_distances
from pickpace.llm.tasks import sanitize_utf8, with_computed_columns
from pickpace.operators.joins import (
    MAX_BROADCAST_KEYS,
    filter_by_keys,
    prepare_for_skew_join,
    union_all,
)
from pickpace.sources.workspace import clears_working_tables, materialize

# Fixed per-member cost, in shingles, added to a member's shingle count when sizing tiles.
_MEMBER_OVERHEAD = 512

_SKETCH_BATCH_ROWS = 4096

# Document keys may not be unique, so a shingle set is identified by the composite of key and fingerprint.
_SET_KEY_COLUMNS = ["node", "variant"]


@clears_working_tables
def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 1 << 19,
    crowd_blocks: int = 1,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer key, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Two texts match if the Jaccard similarity of their
    shingle sets meets the threshold. ``component_id`` is the smallest key in the connected component of matches, and
    that document is marked ``kept``. Buckets are split into blocks of about ``tile_shingles`` shingles, and are pruned
    if the members outside the leader's group fill more than ``crowd_blocks`` blocks. Both affect performance only.

    Null texts and texts without words match nothing; long texts are not truncated. Rows that share a key are treated
    as one document with the matches of all its texts, and every such row is returned. Rows with a null key match
    nothing and are kept. Other columns are not read.
    """
    texts = docs.select(
        col(key).cast("bigint").alias("node"), sanitize_utf8(text).alias("text")
    )
    with releasing_shuffles(docs.sparkSession):
        sketched = materialize(
            _with_sketches(texts, similarity).drop("text"), "sketches"
        )
        unique_sets, duplicate_edges = _split_exact_duplicates(
            sketched.filter("node IS NOT NULL AND n_shingles > 0")
        )
        members = materialize(_find_candidate_buckets(unique_sets), "buckets")
        sketches = unique_sets.drop("bands")

        groups = _find_components(
            _links_to_leaders(members, sketches, texts, similarity)
        )
        grouped, buckets = _find_unresolved_buckets(
            members, groups, sketches, tile_shingles
        )
        large_buckets = buckets.filter(col("open") > crowd_blocks).select("bucket")
        if not large_buckets.isEmpty():
            pruned = materialize(
                _prune_large_buckets(
                    grouped.join(large_buckets, "bucket"), texts, similarity
                ),
                "buckets",
            )
            groups = _find_components(
                groups, _links_to_leaders(pruned, sketches, texts, similarity)
            )
            members = members.join(large_buckets, "bucket", "left_anti").unionByName(
                pruned
            )
            grouped, buckets = _find_unresolved_buckets(
                members, groups, sketches, tile_shingles
            )
        tiles = _assign_tiles(grouped, buckets, sketches)
        groups = _find_components(
            groups,
            _links_in_tiles(tiles, texts, similarity, tile_shingles),
            duplicate_edges,
        )

    component = coalesce("component", "node")
    return sketched.join(groups, "node", "left").select(
        col("node").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`group_near_duplicates` keeps, deduplicated by non-null key and text."""
    groups = group_near_duplicates(docs, similarity, key=key, text=text).filter(
        col(key).isNotNull()
    )
    key_stats = groups.groupBy(key).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize(key_stats.filter("NOT kept OR rows > 1"), "duplicates")
    num_affected, num_repeated_keys = affected.agg(count("*"), count_if("kept")).first()
    keys = affected.select(key)
    unaffected = docs.join(
        broadcast(keys) if num_affected <= MAX_BROADCAST_KEYS else keys,
        docs[key] == keys[key],
        "left_anti",
    )
    if not num_repeated_keys:
        return unaffected
    return unaffected.unionByName(
        filter_by_keys(docs, affected.filter("kept"), key).dropDuplicates([key, text])
    )


def _find_components(*links: DataFrame) -> DataFrame:
    """Map each node in the two-column edge lists to the smallest node in its connected component."""
    return smallest_reachable(union_all(edges.toDF("node", "other") for edges in links))


def _with_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the shingle count, 128-bit fingerprint (split into ``variant`` and ``check``), LSH bands and odd sketch."""

    def compute_sketches(strings: pa.Array) -> list:
        shingles = similarity.shingles(strings)
        samples = similarity.samples(shingles)
        matrices = similarity.band_keys(samples), similarity.odd_sketches(samples)
        list_arrays = [
            to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
            for matrix in matrices
        ]
        return [
            np.diff(shingles.offsets),
            *_compute_fingerprints(*shingles),
            *list_arrays,
        ]

    schema = "n_shingles bigint, variant bigint, check bigint, bands array<bigint>, sketch array<bigint>"
    return with_computed_columns(
        texts, col("text"), schema, compute_sketches, most_rows=_SKETCH_BATCH_ROWS
    )


def _get_shingle_sets(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct shingle sets of the given nodes in a ``shingles`` column."""

    def compute_shingles(strings: pa.Array) -> list:
        shingles = similarity.shingles(strings)
        return [_compute_fingerprints(*shingles)[0], to_list_array(*shingles)]

    schema = "variant bigint, shingles array<bigint>"
    shingle_sets = with_computed_columns(
        filter_by_keys(texts, nodes, "node"), col("text"), schema, compute_shingles
    )
    return shingle_sets.drop("text").dropDuplicates(_SET_KEY_COLUMNS)


def _compute_fingerprints(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    digests = (
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _split_exact_duplicates(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct shingle set under its smallest key, and the edges from its duplicates to that key."""
    fingerprint_cols = ["variant", "check"]
    deduplicated = sketched.groupBy(*fingerprint_cols).agg(
        F.min("node").alias("node"),
        *(first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
    )
    unique_sets = materialize(deduplicated, "originals")
    edges = sketched.join(
        unique_sets.select(*fingerprint_cols, col("node").alias("original")),
        fingerprint_cols,
    )
    return unique_sets.drop("check"), edges.filter("node != original").select(
        "node", "original"
    )


def _find_candidate_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket with more than one member, along with the bucket's leader.

    The leader is the member with the smallest fingerprint. This choice is effectively random, but gives a group the
    same leader in most of its bands.
    """
    entries = unique_sets.select(*_SET_KEY_COLUMNS, explode("bands").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        min_by(*_SET_KEY_COLUMNS).alias("leader"),
        F.min("variant").alias("leader_variant"),
        count("*").alias("size"),
    )
    return entries.join(
        prepare_for_skew_join(leaders.filter("size > 1").drop("size"), "bucket"),
        "bucket",
    )


def _links_to_leaders(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        lookup = lookup.select(*_SET_KEY_COLUMNS, column)
        joined = pairs.join(lookup, _SET_KEY_COLUMNS)
        return joined.join(
            lookup.toDF("leader", "leader_variant", f"leader_{column}"),
            ["leader", "leader_variant"],
        )

    pairs = members.filter("node != leader").drop("bucket").distinct()
    word_indices = range(similarity.sketch_words)
    hamming_distance = sum(
        bit_count(col("sketch")[i].bitwiseXOR(col("leader_sketch")[i]))
        for i in word_indices
    )
    candidates = (
        join_both_sides(pairs, sketches, "sketch")
        .filter(hamming_distance <= similarity.most_odd_bits)
        .select(pairs.columns)
    )
    candidates = materialize(candidates, "likely")
    candidate_nodes = candidates.selectExpr("explode(array(node, leader)) AS node")
    # Reading the sets back from files makes the join shuffle them, so it can split a skewed leader's partition.
    shingle_sets = materialize(
        _get_shingle_sets(candidate_nodes, texts, similarity), "shingles"
    )
    overlaps = join_both_sides(candidates, shingle_sets, "shingles").selectExpr(
        "node",
        "leader",
        "bigint(size(shingles)) + size(leader_shingles) AS sizes",
        "explode(array(bigint(size(array_intersect(shingles, leader_shingles))))) AS shared",
    )
    is_match = similarity.is_reached(col("shared"), col("sizes") - col("shared"))
    return overlaps.filter(is_match).select("node", "leader")


def _find_unresolved_buckets(
    members: DataFrame, groups: DataFrame, sketches: DataFrame, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their ``group``, and the buckets that still have unresolved members.

    A member is unresolved (the ``stranger`` column) if it is outside the leader's group. For each bucket, ``open`` is
    the number of blocks needed for its unresolved members and ``settled`` the number needed for the rest.
    """

    def with_group(rows: DataFrame, node_col: str, group_col: str) -> DataFrame:
        return rows.join(groups.toDF(node_col, group_col), node_col, "left").withColumn(
            group_col, coalesce(group_col, node_col)
        )

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("n_shingles") + _MEMBER_OVERHEAD).otherwise(0))
            / tile_shingles
        )

    sizes = with_group(sketches.drop("sketch"), "node", "group")
    is_unresolved = col("stranger")
    grouped = with_group(members, "leader", "leader_group").join(
        sizes, _SET_KEY_COLUMNS
    )
    grouped = grouped.selectExpr(
        "bucket",
        *_SET_KEY_COLUMNS,
        "group",
        "n_shingles",
        "group != leader_group AS stranger",
    )
    grouped = materialize(grouped, "members")
    buckets = grouped.groupBy("bucket").agg(
        count_blocks(is_unresolved).alias("open"),
        count_blocks(~is_unresolved).alias("settled"),
    )
    return grouped, materialize(buckets.filter("open > 0"), "buckets")


def _prune_large_buckets(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized buckets that cannot match another group, and make the smallest set the new leader.

    The ``own`` column counts a member's shingles that appear in no other group in these buckets. For two members of
    different groups, such shingles count towards the union but never the intersection. This gives an upper bound on
    their Jaccard similarity, so pruning loses no matches. The smallest set adds the least to the boilerplate that a
    bucket's members share, which makes it the closest to all of them.
    """
    entries = materialize(
        entries.select("bucket", *_SET_KEY_COLUMNS, "group", "n_shingles"), "crowds"
    )
    members = materialize(
        entries.select(*_SET_KEY_COLUMNS, "group").distinct(), "members"
    )
    shingle_sets = materialize(
        _get_shingle_sets(members, texts, similarity).join(members, _SET_KEY_COLUMNS),
        "shingles",
    )
    exploded = shingle_sets.withColumn("shingle", explode("shingles"))
    common = (
        exploded.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("common"))
        .filter("common")
    )
    shared_counts = (
        exploded.join(prepare_for_skew_join(common, "shingle"), "shingle")
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    num_unique = col("n_shingles") - zeroifnull("shared")
    entries = materialize(
        entries.join(shared_counts, _SET_KEY_COLUMNS, "left").withColumn(
            "own", num_unique
        ),
        "crowds",
    )

    min_unique = prepare_for_skew_join(
        entries.groupBy("bucket").agg(F.min("own").alias("least_own")), "bucket"
    )
    can_match = similarity.is_reached(
        col("shared"), col("n_shingles") + col("least_own")
    )
    retained = materialize(
        entries.join(min_unique, "bucket").filter(can_match), "crowds"
    )
    smallest = retained.groupBy("bucket").agg(
        F.min(struct("n_shingles", *_SET_KEY_COLUMNS)).alias("smallest")
    )
    leaders = smallest.selectExpr(
        "bucket", "smallest.node AS leader", "smallest.variant AS leader_variant"
    )
    return retained.select("bucket", *_SET_KEY_COLUMNS).join(
        prepare_for_skew_join(leaders, "bucket"), "bucket"
    )


def _assign_tiles(
    grouped: DataFrame, buckets: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Replicate each member of an unresolved bucket to every ``tile`` in which it must be compared.

    A bucket's unresolved members are hash-partitioned into its first blocks, and its other members into the remaining
    ones. A tile is a pair of blocks, at least one of which contains unresolved members.
    """
    is_unresolved = col("stranger")
    member_hash = xxhash64("variant")
    num_blocks = col("open") + col("settled")
    block = when(is_unresolved, pmod(member_hash, "open")).otherwise(
        col("open") + pmod(member_hash, "settled")
    )
    partner_blocks = sequence(
        lit(0), when(is_unresolved, num_blocks).otherwise(col("open")) - 1
    )
    return (
        grouped.join(buckets, "bucket")
        .join(sketches.drop("n_shingles"), _SET_KEY_COLUMNS)
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .withColumn(
            "place", _tile_assignment(col("block"), col("partner"), col("bucket"))
        )
        .select("place.*", *_SET_KEY_COLUMNS, "group", "n_shingles", "sketch")
    )


def _tile_assignment(
    block: Column, partner_block: Column, *key_prefix: Column
) -> Column:
    """Return a struct of the ``tile`` key for a pair of blocks and the ``side`` of the tile that ``block`` is on."""
    tile = array(
        *key_prefix, least(block, partner_block), greatest(block, partner_block)
    )
    return struct(
        tile.alias("tile"), signum(block - partner_block).cast("int").alias("side")
    )


def _route_candidates(
    candidates: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return one row per candidate, with the tile assignments (``places``) needed to cover all its candidate pairs.

    Candidate pairs form connected components (the ``circle`` column). Each component gets its own tiles, usually just
    one, unless it is so large that this would replicate its shingle sets more than the original bucket tiles do.
    """
    bucket_tiles = collect_list(struct("tile", "side")).alias("places")
    members = candidates.groupBy(
        *_SET_KEY_COLUMNS, "group", "n_shingles", "sketch"
    ).agg(bucket_tiles)
    members = materialize(members.join(components, "node"), "members")

    weight = col("n_shingles") + _MEMBER_OVERHEAD
    costs = members.groupBy("circle").agg(
        ceil(F.sum(weight) / tile_shingles).alias("blocks"),
        (F.sum(weight * size("places")) / F.sum(weight)).alias("trips"),
    )
    block = pmod(xxhash64("variant"), "blocks")
    num_blocks = col("blocks")
    # Component tile keys have a two-part prefix, so they cannot collide with bucket tile keys.
    component_tiles = transform(
        sequence(lit(0), num_blocks - 1),
        lambda other: _tile_assignment(block, other, col("circle"), num_blocks),
    )
    routed = members.join(prepare_for_skew_join(costs, "circle"), "circle")
    routed = routed.withColumn(
        "places",
        when(num_blocks <= col("trips"), component_tiles).otherwise(col("places")),
    )
    return routed.drop(*costs.columns)


def _links_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Find candidates by comparing sketches within each tile, then verify them against their full shingle sets."""

    def find_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(tile), bool)
        roots = np.arange(len(tile))
        for member, partners in _find_candidate_pairs(
            tile, tile["group"].to_numpy(), similarity
        ):
            is_candidate[member] = is_candidate[partners] = True
            is_merged = np.zeros(len(tile), bool)
            is_merged[roots[partners]] = True
            roots[is_merged[roots]] = roots[member]
        return tile.append_column("anchor", tile["node"].take(roots)).filter(
            is_candidate
        )

    def verify_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        offsets, shingles = flatten_lists(tile["shingles"])
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        groups = tile["group"].to_numpy().copy()
        last_seen_in = np.full(len(shingle_ids), -1)
        # Only shingles that occur more than once in the tile can be shared, which bounds the intersection size.
        num_repeated = np.add.reduceat(
            np.bincount(shingle_ids)[shingle_ids] > 1, offsets[:-1], dtype=np.int64
        )
        for member, partners in _find_candidate_pairs(tile, groups, similarity):
            max_shared = np.minimum(num_repeated[member], num_repeated[partners])
            partners = partners[
                similarity.is_reached(
                    max_shared, sizes[member] + sizes[partners] - max_shared
                )
            ]
            if not partners.size:
                continue
            last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
            is_shared = (
                last_seen_in[
                    shingle_ids[concat_ranges(offsets[partners], sizes[partners])]
                ]
                == member
            )
            num_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
            )
            matches = partners[
                similarity.is_reached(
                    num_shared, sizes[member] + sizes[partners] - num_shared
                )
            ]
            if matches.size:
                groups[np.isin(groups, groups[matches])] = groups[member]
        edges = np.unique([tile["group"].to_numpy(), groups], axis=1)
        return pa.record_batch(list(edges[:, edges[0] != edges[1]]), ["node", "other"])

    candidates = _for_each_tile(
        tiles, find_candidates, tiles.withColumn("anchor", col("node")).schema
    )
    candidates = materialize(candidates, "suspects")
    components = smallest_reachable(candidates.select("node", "anchor")).toDF(
        "node", "circle"
    )
    shingle_sets = _route_candidates(candidates, components, tile_shingles).join(
        _get_shingle_sets(components, texts, similarity), _SET_KEY_COLUMNS
    )
    return _for_each_tile(
        shingle_sets.select("*", inline("places")).drop("places"),
        verify_candidates,
        "node bigint, other bigint",
    )


def _for_each_tile(
    rows: DataFrame, visit: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``visit`` to each tile. Most tiles are tiny, so many are sent to Python and back in one Arrow batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    visit(pa.RecordBatch.from_struct_array(tile.values))
                    for tile in batch[0]
                ]
            )

    return (
        rows.groupBy("tile")
        .agg(collect_list(struct("*")))
        .drop("tile")
        .mapInArrow(process_batches, schema)
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, groups: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield each member, in order of set size, with the later members that pass the size and sketch filters.

    Partners must be on the opposite side of the tile (any member, if it pairs a block with itself) and currently in a
    different group. The caller may update ``groups`` during iteration.
    """
    sides = tile["side"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    order = np.argsort(sizes)
    # Size filter: two sets cannot match if the ratio of their sizes is below the threshold.
    ends = np.searchsorted(sizes[order], (sizes[order] + 1) / similarity.threshold)
    for position, member in enumerate(order[:-1].tolist()):
        candidates = order[position + 1 : ends[position]]
        candidates = candidates[
            (groups[candidates] != groups[member])
            & (sides[candidates] == -sides[member])
        ]
        partners = candidates[
            hamming_distances(sketches[member], sketches[candidates])
            <= similarity.most_odd_bits
        ]
        if partners.size:
            yield member, partners

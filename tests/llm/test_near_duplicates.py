from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pickpace.llm import near_duplicates
from pickpace.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from pickpace.llm.frames import smallest_reachable
from pickpace.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from pickpace.llm.queries import near_duplicate_groups
from pickpace.llm.sketches import SimilarityConfig, hamming_distances
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    brute_force_components,
    sql_rows,
    with_conflicting_columns,
)


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        }
        for words in texts
    ]
    components = brute_force_components(
        range(len(shingle_sets)),
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def make_overlapping_texts():
    """Generate typo variants of one text, a chain of sliding-window copies, and short texts sharing a long prefix."""
    rng = Random(0)
    base = generate_words(rng, 100)
    passage = generate_words(rng, 40)
    chain = [generate_words(rng, 120)]
    for _ in range(60):
        chain.append(chain[-1][9:] + generate_words(rng, 9))
    variants = [
        [word if rng.random() > 0.03 else f"typo{rng.random()}" for word in base]
        for _ in range(150)
    ]
    texts = [
        *chain,
        *variants,
        *(passage + generate_words(rng, rng.randrange(3, 14)) for _ in range(150)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, width):
    texts = make_overlapping_texts()
    result = group_near_duplicates(
        documents(spark, map(" ".join, texts)), SimilarityConfig(width)
    )
    assert_same_rows(collect_rows(result), brute_force_clusters(texts, width))


@pytest.mark.parametrize("crowd_blocks", [0, 1000], ids=["thinned", "whole"])
def test_small_tiles_find_all_edges_without_leader_edges(
    spark, monkeypatch, crowd_blocks
):
    empty_edges = spark.createDataFrame([], "node bigint, leader bigint")
    monkeypatch.setattr(near_duplicates, "_links_to_leaders", lambda *_: empty_edges)
    texts = make_overlapping_texts()
    docs = documents(spark, map(" ".join, texts))
    result = group_near_duplicates(
        docs, SimilarityConfig(2), tile_shingles=15_000, crowd_blocks=crowd_blocks
    )
    assert_same_rows(collect_rows(result), brute_force_clusters(texts, 2))


def test_pruning_every_bucket_preserves_clusters(spark):
    texts = make_overlapping_texts()
    result = group_near_duplicates(
        documents(spark, map(" ".join, texts)), crowd_blocks=0
    )
    assert_same_rows(collect_rows(result), brute_force_clusters(texts, 5))


def test_hot_bucket_from_shared_passage_skips_tile_comparison(spark, monkeypatch):
    passage = [f"shared{word}" for word in range(84)]
    # With 80 shared shingles, suffixes of 3 and 17 words are exactly at the threshold. Some long texts have a near duplicate.
    texts = [
        passage + [f"own{doc_id}-{word}" for word in range(3 + doc_id % 40)]
        for doc_id in range(400)
    ]
    texts += [text[:-1] for text in texts[39::40]]
    tile_row_counts = []
    original = near_duplicates._links_in_tiles

    def spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy)
    result = group_near_duplicates(
        documents(spark, map(" ".join, texts)), crowd_blocks=0
    )
    assert_same_rows(collect_rows(result), brute_force_clusters(texts, 5))
    assert tile_row_counts == [0]


def test_shingle_sets_are_shuffled_once_regardless_of_shared_bands(spark, monkeypatch):
    # Synthetic pairs with a Jaccard similarity of 0.75: below the threshold, but they collide in about seven LSH bands.
    texts = [
        [f"{pair}-{word}" for word in range(start, start + 71)]
        for pair in range(20)
        for start in (0, 10)
    ]
    shuffled_nodes = []
    original = near_duplicates._for_each_tile

    def spy(df, *args):
        if "shingles" in df.columns:
            shuffled_nodes.extend(collect_rows(df, "node"))
        return original(df, *args)

    monkeypatch.setattr(near_duplicates, "_for_each_tile", spy)
    result = group_near_duplicates(
        documents(spark, map(" ".join, texts)), SimilarityConfig(2)
    )
    assert_same_rows(collect_rows(result), brute_force_clusters(texts, 2))
    assert_same_rows(shuffled_nodes, [(doc_id,) for doc_id in range(len(texts))])


def test_small_graph_skips_iteration_and_matches_distributed_components(spark):
    pairs = [
        *((node + 1, node) for node in range(40)),
        (60, 50),
        (60, 55),
        (60, 55),
        (70, 70),
        (80, None),
    ]
    edges = spark.createDataFrame(pairs, "one bigint, other bigint")
    expected = [*((node, 0) for node in range(41)), (50, 50), (55, 50), (60, 50)]
    assert_same_rows(collect_rows(smallest_reachable(edges, task_links=10)), expected)

    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    assert_same_rows(collect_rows(smallest_reachable(edges)), expected)
    assert max(tracker.getJobIdsForGroup()) - last_job_id <= 8


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    texts = [
        "a b c d e",
        "A\tB\n c d e f",
        "p q r s",
        "p q r s t",
        "É",
        "é",
        "x\xa0y",
        "x y",
        "x",
        "x x",
        "x x x",
    ]
    result = group_near_duplicates(documents(spark, texts), SimilarityConfig(2))
    assert [row.component_id for row in sorted(result.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]


def test_odd_sketches_estimate_high_similarities_accurately():
    config = SimilarityConfig(shingle_words=1)
    for shared_words, max_std in ((160, 0.04), (195, 0.02)):
        texts = [
            [f"{pair}-{word}" for word in range(size)]
            for pair in range(200)
            for size in (shared_words, 200)
        ]
        sketches = config.odd_sketches(
            config.samples(config.shingles(pa.array(map(" ".join, texts))))
        )
        distances = hamming_distances(sketches[::2], sketches[1::2])
        estimates = np.array([config.estimate(distance) for distance in distances])
        assert (
            estimates.mean() == pytest.approx(shared_words / 200, abs=0.01)
            and estimates.std() < max_std
        )
        assert (
            distances.max()
            <= config.most_odd_bits
            < hamming_distances(sketches[0], sketches[2:]).min()
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_edge_case_rows()[-1][1]
    duplicate_id_rows = [(9, "one text"), (9, "another text"), (10, "another text")]
    rows = [
        *make_edge_case_rows(),
        (None, "no id"),
        (8, f"{long_text} and more"),
        *duplicate_id_rows,
        (11, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    components = [1, 2, 3, None, 5, 5, 5, 7, None, 7, 9, 9, 9, 11]
    expected = [
        (doc_id, component_id, doc_id == component_id)
        for (doc_id, _), component_id in zip(rows, components)
    ]
    assert_same_rows(
        collect_rows(group_near_duplicates(docs), "doc_id", "component_id", "kept"),
        expected,
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated, "doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, None, None, 5, 7, 9, 9, 11)],
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, sample):
    assert_same_rows(
        collect_rows(near_duplicate_groups(spark, sample)),
        sql_rows(sample, NEAR_DUPLICATE_GROUPS_SQL),
    )

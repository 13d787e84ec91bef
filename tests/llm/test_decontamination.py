from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pickpace.llm.arrays import random_odd_integers
from pickpace.llm.cgk import WindowHasher
from pickpace.llm.decontamination import (
    BenchmarkIndex,
    find_closest_passages,
    decontaminate,
    find_contamination,
)
from pickpace.llm.queries import benchmark_contamination, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    table,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION = "Which of the seven bridges of Großstadt was built first, and by whom?"


def items(spark, *rows):
    return table(spark, rows, "item_id bigint, text string")


def min_edit_distance(item, words):
    """Return the minimum edit distance from ``item`` to any passage of ``words``, using full dynamic programming."""
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice(
            [[], generate_words(rng, 1), [*generate_words(rng, 1), words[i]]]
        )
    return words


def test_embedding_is_robust_to_insertion_that_shifts_every_word():
    words = random_odd_integers(np.random.default_rng(0), 121)
    original, shifted, unrelated = (
        WindowHasher(60, 200).embed(np.stack([words[1:61], words[:60], words[61:]])).T
    )
    assert (original != shifted).mean() < 0.3 and (original != unrelated).mean() > 0.9


def test_find_closest_passages_returns_exact_edit_distance():
    rng = np.random.default_rng(1)
    item = rng.integers(3, size=7)
    regions = rng.integers(3, size=(200, 12))
    for region, distance, start, end in zip(
        regions, *find_closest_passages(item, regions)
    ):
        assert (
            distance
            == min_edit_distance(item, region)
            == min_edit_distance(item, region[start:end])
        )


def test_search_has_high_recall_at_threshold_and_no_false_positives():
    rng = Random(2)
    benchmark = [
        generate_words(rng, length) for length in (7, 10, 14, 19, 24, 33, 45, 64, 150)
    ]
    texts, expected = [], set()
    for doc_id in range(450):
        item = benchmark[doc_id % len(benchmark)]
        edited_item = apply_random_edits(
            rng, item, len(item) // 5 + (doc_id >= 360) * 2
        )
        texts.append(
            generate_words(rng, rng.randrange(20))
            + edited_item
            + generate_words(rng, rng.randrange(20))
        )
        if (distance := min_edit_distance(item, texts[-1])) <= len(item) // 5:
            expected.add((doc_id, doc_id % len(benchmark), distance))
    index = BenchmarkIndex(
        pa.array(range(len(benchmark))), pa.array(map(" ".join, benchmark)), 0.2, 0.99
    )
    matches_by_doc = index.search(pa.array(map(" ".join, texts))).to_pylist()
    actual = {
        (doc_id, match["item"], match["distance"])
        for doc_id, matches in enumerate(matches_by_doc)
        for match in matches
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) >= 350
    assert matches_by_doc[:20] == [
        index.search(pa.array([" ".join(words)]))[0].as_py() for words in texts[:20]
    ]


def test_matches_very_long_items_by_section():
    varied = " ".join(generate_words(Random(3), 20_000))
    repeated = "again " * 20_000
    index = BenchmarkIndex(pa.array([1, 2]), pa.array([varied, repeated]), 0.2, 0.99)
    matches_by_doc = index.search(
        pa.array([varied, varied[-9000:], repeated, "again " * 50])
    ).to_pylist()
    assert [[match["item"] for match in matches] for matches in matches_by_doc] == [
        [1],
        [1],
        [2],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_ignores_case_and_punctuation_but_does_not_match_half_an_item(
    spark, block_bytes
):
    texts = [
        f"so {QUESTION.upper()}!! {QUESTION}",
        QUESTION[:30],
        QUESTION[30:],
        "問：甲乙丙丁戊己。",
        None,
    ]
    benchmark = items(
        spark, (1, QUESTION), (1, QUESTION), (None, "甲乙丙丁戊"), (3, None), (4, "?!")
    )
    result = find_contamination(
        with_conflicting_columns(documents(spark, texts)),
        benchmark,
        block_bytes=block_bytes,
    )
    matches_by_doc = {
        doc_id: [tuple(match) for match in matches]
        for doc_id, matches in collect_rows(result, "doc_id", "matches")
    }
    assert matches_by_doc == {
        0: [(1, 0, 1, 14)],
        1: [],
        2: [],
        3: [(None, 0, 1, 6)],
        4: [],
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    contaminated_row = (8, f"{make_edge_case_rows()[-1][1]} {QUESTION}")
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), contaminated_row])
    )
    clean_df = decontaminate(docs, items(spark, (1, QUESTION)))
    assert (
        clean_df.columns == docs.columns
        and collect_rows(clean_df, "doc_id", "text") == make_edge_case_rows()
    )
    assert decontaminate(docs, items(spark)).count() == len(make_edge_case_rows()) + 1
    assert decontaminate(documents(spark, []), items(spark, (1, QUESTION))).isEmpty()
    assert (
        decontaminate(documents(spark, [None, ""]), items(spark, (1, QUESTION))).count()
        == 2
    )


def test_query_finds_all_exact_matches(spark, sample):
    texts = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    benchmark = collect_rows(read_table(spark, sample, "benchmark"), "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in benchmark
        if item_text.casefold() in text.casefold()
    ]
    assert expected
    exact_matches = benchmark_contamination(spark, sample).filter("distance = 0")
    assert_same_rows(collect_rows(exact_matches, "doc_id", "item_id"), expected)

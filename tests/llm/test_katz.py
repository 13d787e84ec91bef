import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pickpace.llm import parcels
from pickpace.llm.definitions import ADD_ONE_SCORES_SQL
from pickpace.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from pickpace.llm.queries import language_model_scores
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    sql_rows,
    with_conflicting_columns,
)

END, UNKNOWN = " ", "  "


def extract_ngrams(words, order):
    padded = [END] * (order - 1) + words + [END]
    return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]


def build_reference_model(texts, order):
    """Return a pure-Python function giving the Katz backoff probability of an n-gram's last word in its context."""
    counts = Counter(
        ngram[start:]
        for words in texts
        for ngram in extract_ngrams(words, order)
        for start in range(order)
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    next_word_counts = defaultdict(dict)
    for ngram, count in counts.items():
        next_word_counts[ngram[:-1]][ngram[-1]] = count

    def discount_count(length, count):
        cutoff_ratio = 6 * count_of_counts[length, 6] / count_of_counts[length, 1]
        adjusted_count = (
            (count + 1)
            * count_of_counts[length, count + 1]
            / count_of_counts[length, count]
        )
        discount = (adjusted_count / count - cutoff_ratio) / (1 - cutoff_ratio)
        return count * discount if count <= 5 and 0 < discount <= 1 else count

    @cache
    def get_distribution(context):
        discounted_counts = {
            word: discount_count(len(context) + 1, count)
            for word, count in next_word_counts[context].items()
        }
        total = sum(next_word_counts[context].values()) + (
            discounted_counts == next_word_counts[context]
        )
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in discounted_counts)
            if context
            else 0
        )
        return {word: value / total for word, value in discounted_counts.items()}, (
            1 - sum(discounted_counts.values()) / total
        ) / (1 - lower_order_mass)

    def probability(ngram):
        seen_probs, backoff_weight = get_distribution(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff_weight * (
            probability(ngram[1:]) if ngram[1:] else 1
        )

    return probability


def test_discounted_mass_equals_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 40])
    discounts = good_turing_discounts(count_of_counts)
    assert ((1 - discounts) * np.arange(7)) @ count_of_counts == pytest.approx(1000)
    assert good_turing_discounts(np.zeros(7, int)).tolist() == [1] * 7


@pytest.mark.parametrize("order", [2, 4])
def test_partitioned_model_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    rng = Random(order)
    texts = [
        [
            rng.choice(["hot", word, word])
            for word in generate_words(rng, rng.randrange(60))
        ]
        for _ in range(300)
    ]
    probability = build_reference_model(texts[:100], order)
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(words, order))
        for words in texts
    ]

    docs = documents(spark, map(" ".join, texts))
    model, scores = fit_and_score(
        docs, col("doc_id") < 100, order=order, cell_tokens=50, chunk_bytes=3000
    )
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        expected, rel=1e-6
    )
    assert len(set(model.layout.cell_of(np.array([[0] * 500, range(500)])))) >= 4

    model.save(f"{tmp_path}/model")
    reloaded_scores = KatzModel.load(spark, f"{tmp_path}/model").score(docs)
    assert [row.score for row in sorted(reloaded_scores.collect())] == pytest.approx(
        expected, rel=1e-6
    )

    vocabulary = {END, UNKNOWN, *(word for words in texts[:100] for word in words)}
    for ngram in extract_ngrams(texts[0] + texts[-1], order):
        assert sum(
            probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    _, scores = fit_and_score(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        col("doc_id") < 6,
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (None, 3, 1),
        (5, 2, 2),
        (5, 2, 2),
        (6, 2, 2),
        (7, 300_001, 1),
    ]
    assert_same_rows(
        collect_rows(
            scores.filter("score BETWEEN -1e9 AND 0"), "doc_id", "n_tokens", "n_known"
        ),
        expected,
    )


@pytest.mark.parametrize("texts", [[], ["never learned", None]])
def test_scores_are_zero_without_training_rows(spark, texts):
    _, scores = fit_and_score(documents(spark, texts), lit(False))
    assert collect_rows(scores, "n_known", "base_score", "score") == [(0, 0, 0)] * len(
        texts
    )


def test_matrix_compression_round_trips():
    matrix = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 100))
    assert (
        parcels.decompress_matrix(parcels.compress_matrix(matrix[:, ::2]))
        == matrix[:, ::2]
    ).all()


def test_query_matches_sql_baseline_and_outperforms_it_on_held_out_texts(spark, sample):
    rows = collect_rows(language_model_scores(spark, sample))
    held_out = pa.table(
        {
            "doc_id": [
                doc_id
                for doc_id, *_ in rows
                if zlib.crc32(str(doc_id).encode()) % 7 == 2
            ]
        }
    )
    assert_same_rows(
        [row[:-1] for row in rows],
        sql_rows(sample, ADD_ONE_SCORES_SQL, held_out=held_out),
    )
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in rows
            if is_held_out
        )
        > 0
    )

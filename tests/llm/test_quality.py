import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from pickpace.llm.quality import fit_quality, score_quality, count_terms
from pickpace.llm.queries import quality_scores, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)

# Synthetic examples: two high-quality texts followed by two low-quality ones.
TEXTS = [
    "The tide came in, and boats rose.",
    "A heron stood in the reeds, waiting.",
    "BUY!! NOW!! WIN!!",
    "x x x x",
]


def labels(spark, *rows):
    return table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(
        spark,
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 0),
        (None, 1),
        (1, None),
        (0, 7),
        (99, 1),
    )
    return fit_quality(
        with_conflicting_columns(documents(spark, TEXTS)),
        with_conflicting_columns(labels_df),
    )


def test_knn_votes_are_weighted_by_similarity(model):
    assert model.labels.tolist() == [1, 1, 0, 0]
    for k in (1, 3, 50):
        for text, similarities in zip(TEXTS, model.examples @ model.examples.T):
            nearest = np.argsort(-similarities)[:k]
            expected = np.average(
                model.labels[nearest], weights=similarities[nearest].clip(0) ** 8
            )
            assert model.vote(pa.array([text]), k)[0] == pytest.approx(
                expected, abs=1e-6
            )


def test_knn_vote_includes_all_tied_neighbours(spark):
    tied_model = fit_quality(
        documents(spark, ["same text"] * 4),
        labels(spark, (0, 1), (1, 1), (2, 1), (3, 0)),
    )
    assert tied_model.vote(pa.array(["same text"]), neighbours=1).tolist() == [0.75]


def test_term_counts_are_batch_independent_and_include_end_of_text():
    texts = [*TEXTS, "x", None, "x x", "ab", *TEXTS]
    unbatched_counts = [count_terms(pa.array([text], pa.string()))[0] for text in texts]
    assert (count_terms(pa.array(texts)) == unbatched_counts).all()
    long_text = make_edge_case_rows()[-1][1]
    assert (
        np.diff(count_terms(pa.array([long_text, f"{long_text} END!"])), axis=0) != 0
    ).any()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, TEXTS * 10)
    labels_df = labels(spark, *((doc_id, doc_id % 2) for doc_id in range(40)))
    baseline_model, repartitioned_model = (
        fit_quality(df, labels_df, max_examples=7) for df in (docs, docs.repartition(5))
    )
    assert len(baseline_model.labels) == 7 and np.array_equal(
        baseline_model.examples, repartitioned_model.examples
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    scored = collect_rows(
        score_quality(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), model
        ),
        "score",
        "untouched",
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 and passthrough == "mine" for score, passthrough in scored
    )
    assert (
        scored[0] == scored[1] == (0.5, "mine") and scored[4] == scored[5] == scored[6]
    )
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("texts", "expected"), [([], 0.5), ([None, ""], 1.0)])
def test_model_without_usable_examples_falls_back_to_mean_label(spark, texts, expected):
    model = fit_quality(documents(spark, texts), labels(spark, (0, 1), (1, 1)))
    assert collect_rows(
        score_quality(documents(spark, ["some words"]), model), "score"
    ) == [(expected,)]


def test_query_has_high_held_out_recall_without_label_leakage(spark, sample, tmp_path):
    scores_df = quality_scores(spark, sample)
    labels_df = read_table(spark, sample, "labels")
    labelled_scores_df = scores_df.join(labels_df, "doc_id")
    recalls = collect_rows(
        labelled_scores_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)

    flipped_labels_df = labelled_scores_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        collect_rows(quality_scores(spark, tmp_path)), collect_rows(scores_df)
    )

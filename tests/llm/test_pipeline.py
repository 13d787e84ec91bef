"""End-to-end corpus pipeline tests. The injected duplicates, benchmark contamination and email address are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pickpace.llm.queries import read_table
from pickpace.sources.workspace import materialize
from tests.compare import collect_rows
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture(scope="module")
def tokens(spark, sample):
    return corpus_pipeline.run(spark, sample)


def test_pipeline_keeps_and_tokenizes_high_quality_documents(
    spark, sample, tokens, byte_tokenizer
):
    rows = collect_rows(
        tokens, "text", "n_chars", "token_ids", "n_tokens", "round_trips"
    )
    assert len({text for text, *_ in rows}) == len(rows) > 700
    for text, *actual in rows:
        token_ids = byte_tokenizer.encode(text).ids
        assert (
            actual == [len(text), token_ids, len(token_ids), True] and "@" not in text
        )
    assert (
        tokens.join(read_table(spark, sample, "labels"), "doc_id")
        .filter("quality = 0")
        .isEmpty()
    )


def test_each_stage_handles_its_injected_rows_and_passes_edge_cases_through(
    spark, sample, tokens
):
    clean_texts = [
        row.text
        for row in tokens.filter("n_chars > 2000 AND text NOT LIKE '%[%'")
        .orderBy("doc_id")
        .collect()
    ]
    benchmark_text = read_table(spark, sample, "benchmark").first().text
    spliced_texts = [
        f"{first[:1000]} {second[-1000:]}"
        for first, second in zip(clean_texts, clean_texts[1:])
    ]
    injected_texts = {
        -1: spliced_texts[0].upper().replace(" ", "!! "),
        9002: clean_texts[0],
        9003: f"{clean_texts[1]} one more",
        9004: f"{spliced_texts[1]} {benchmark_text} {spliced_texts[3]}",
        9005: f"{spliced_texts[2]} kim [at] example [dot] org",
        9006: None,
        9007: "",
        None: "\n".join(spliced_texts[5:]),
    }
    rows = [*injected_texts.items(), (9008, spliced_texts[4]), (9008, spliced_texts[4])]
    injected_df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn(
        "n_chars", length("text")
    )
    docs = read_table(spark, sample, "documents").unionByName(
        injected_df.coalesce(1), allowMissingColumns=True
    )
    docs = with_conflicting_columns(docs)

    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, sample), name)
        assert docs.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in collect_rows(dropped_df)
            if doc_id not in range(1000)
        )
    assert list(dropped_ids_by_stage.values()) == [[-1], [9002, 9003, 9008], [9004], []]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample).filter(
        "doc_id BETWEEN 9005 AND 9007 AND round_trips"
    )
    redacted = f"{spliced_texts[2]} [EMAIL]"
    assert collect_rows(encoded_df.orderBy("doc_id"), "text", "n_chars") == [
        (redacted, len(redacted)),
        (None, None),
        ("", 0),
    ]


def test_empty_input_returns_empty_result_with_same_schema(
    spark, sample, tmp_path, tokens
):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result = corpus_pipeline.run(spark, tmp_path)
    assert result.dtypes == tokens.dtypes and result.isEmpty()

from functools import partial
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings

from pickpace.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    document_token_counts,
    read_table,
)
from pickpace.llm.texts import cut_long_texts
from pickpace.llm.token_counts import TokenCounter, count_tokens
from pickpace.llm.transducer import CountingTransducer
from pickpace.llm.vocabulary import read_tokenizer, resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_BATCHES,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(
    scope="module",
    params=[{}, {"chunk_symbols": 3, "table_bytes": 100_000}],
    ids=["usual", "cramped"],
)
def counter(request):
    return TokenCounter(
        read_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER)), **request.param
    )


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@given(EDGE_CASE_BATCHES)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_counts_match_reference_tokenizer_regardless_of_chunk_boundaries(
    counter, word_tokenizer, texts
):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        reference_token_count(word_tokenizer, t) for t in texts
    ]


@given(EDGE_CASE_BATCHES)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_splitting_at_every_word_preserves_counts(counter, word_tokenizer, texts):
    with patch(
        "pickpace.llm.token_counts.cut_long_texts",
        partial(cut_long_texts, most_bytes=1),
    ):
        counts = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [
        reference_token_count(word_tokenizer, text) for text in texts
    ]


def test_words_spanning_many_chunks_are_counted_exactly(counter, word_tokenizer):
    texts = [
        prefix + unit * 701
        for prefix in ("", "x", "?")
        for unit in ("a", ".", "ha", "-==", "é", "😀")
    ]
    texts.append("".join(Random(1).choices("etaoin", k=20_000)))
    assert counter.count(pa.array(texts)).tolist() == [
        reference_token_count(word_tokenizer, text) for text in texts
    ]


def test_long_repetition_needs_few_transducer_passes(
    counter, word_tokenizer, monkeypatch
):
    calls = []
    original_run = CountingTransducer._run
    text = "x" + "a" * 100_001
    monkeypatch.setattr(
        CountingTransducer, "_run", lambda *args: calls.append(1) or original_run(*args)
    )
    assert counter.count(pa.array([text])).tolist() == [
        reference_token_count(word_tokenizer, text)
    ]
    assert len(calls) < 40


def test_handles_edge_case_rows_and_conflicting_columns(spark, word_tokenizer):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    result = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        tokenizer_path,
    )
    expected = [
        (doc_id, reference_token_count(word_tokenizer, text), "mine")
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_rows(result, "doc_id", "n_tokens", "untouched") == expected
    assert count_tokens(documents(spark, []), tokenizer_path).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="steps"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER))


def test_query_counts_tokens_for_every_document(spark, sample, word_tokenizer):
    rows = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), reference_token_count(word_tokenizer, text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(document_token_counts(spark, sample)),
        [(*row, row[2] > 2048) for row in counts],
    )

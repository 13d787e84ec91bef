import hashlib
import struct
from functools import partial
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit, unhex

from pickpace.llm.bpe import Trie, decode, encode, load_codec, round_trip
from pickpace.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    read_table,
)
from pickpace.llm.texts import cut_long_texts
from pickpace.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_BATCHES,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


def test_trie_stores_shared_prefix_once():
    trie = Trie.of(pa.array([b"tea", b"to", b"ten", b"te", b"a"]))
    assert (bytes(trie.labels), trie.depths.tolist()) == (b"ateano", [1, 1, 2, 3, 3, 2])
    assert trie.word_nodes.tolist() == [3, 5, 4, 2, 0]


@given(EDGE_CASE_BATCHES)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_encode_matches_reference_tokenizer_and_round_trips(
    codec, byte_tokenizer, texts
):
    ids = codec.value.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        byte_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert codec.value.decode(ids).to_pylist() == [text or "" for text in texts]


@given(EDGE_CASE_BATCHES)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_splitting_text_at_every_word_preserves_encoding(codec, byte_tokenizer, texts):
    with patch(
        "pickpace.llm.bpe.cut_long_texts", partial(cut_long_texts, most_bytes=1)
    ):
        ids = codec.value.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        byte_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_encodes_very_long_words_without_splitting(codec, byte_tokenizer):
    texts = [
        "a" * 50_001,
        "=" * 4097,
        " " * 3000 + "x",
        "".join(Random(1).choices("etaoin", k=50_000)),
    ]
    assert codec.value.encode(pa.array(texts)).to_pylist() == [
        byte_tokenizer.encode(text).ids for text in texts
    ]


def test_decode_matches_reference_tokenizer_on_invalid_ids(
    spark, codec, byte_tokenizer
):
    rng = Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(9)]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "token_ids array<int>"
    )
    expected = [
        *(byte_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert [row.decoded for row in decode(df.coalesce(1), codec).collect()] == expected


@pytest.mark.parametrize(
    "both", [round_trip, lambda docs, codec: decode(encode(docs, codec), codec)]
)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, codec, byte_tokenizer, both
):
    result = both(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), codec
    )
    expected = [
        (doc_id, byte_tokenizer.encode(text or "").ids, text or "", "mine")
        for doc_id, text in make_edge_case_rows()
    ]
    assert (
        collect_rows(result, "doc_id", "token_ids", "decoded", "untouched") == expected
    )
    assert both(documents(spark, []), codec).isEmpty()


def test_replaces_invalid_utf8_bytes(spark, codec):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_rows(decode(encode(invalid_df, codec), codec), "decoded") == [
        ("a�b",)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_query_returns_digests_for_every_document(spark, sample, byte_tokenizer):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = byte_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(bpe_round_trip(spark, sample)), expected)

"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). To keep the results compact, large operator
outputs are summarised as digests and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from pickpace.llm.bpe import load_codec, round_trip
from pickpace.llm.decontamination import find_contamination
from pickpace.llm.embedding_duplicates import group_similar_vectors
from pickpace.llm.katz import fit_and_score
from pickpace.llm.near_duplicates import group_near_duplicates
from pickpace.llm.pii import PII_KINDS, find_pii
from pickpace.llm.quality import QualityModel, fit_quality, score_quality
from pickpace.llm.sharding import shuffle_into_shards
from pickpace.llm.sketches import SimilarityConfig
from pickpace.llm.token_counts import count_tokens
from pickpace.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from pickpace.llm.vocabulary import resolve_tokenizer_path
from pickpace.sources.extract import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 8

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = load_codec(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    return round_trip(_read_texts(spark, data_dir), codec, packed=True).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the edit distance and matched word range."""
    matches_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select("doc_id", inline("matches")).toDF(
        "doc_id", "item_id", "distance", "start_word", "end_word"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A quarter of the labels are held out for evaluation."""
    docs_df = _read_texts(spark, data_dir)
    scored_df = score_quality(docs_df, train_quality_model(spark, docs_df, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its duplicate group and its keep flag."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict, the matching rule, and its host's trust and distrust scores."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and its keep flag."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all PII spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("pii", lambda span: ~span.disguised)
    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(plain_spans, kind) for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a uniform shuffle, with its post-shuffle text size and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(_read_texts(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained on six sevenths of the corpus."""
    model, scores_df = fit_and_score(
        _read_texts(spark, data_dir), ~_is_held_out(7), order=2
    )
    train_tokens = (
        lit(model.layout.frequencies.tokens).cast("bigint").alias("train_tokens")
    )
    held_out = (~col("training")).alias("held_out")
    return scores_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def train_quality_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the documents, using the labels in ``data_dir`` that are not held out."""
    return fit_quality(
        docs_df, read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    """Return a predicate that selects one fold by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )

"""Pipeline from raw documents to training tokens: quality filter, dedup, decontamination, PII redaction, tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the other tables. All but the
last preserve the input schema. Every stage supports nulls, empty tables and extra columns; see the operators'
docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from pickpace.llm.bpe import load_codec, round_trip
from pickpace.llm.decontamination import decontaminate
from pickpace.llm.near_duplicates import drop_near_duplicates
from pickpace.llm.pii import redact_pii
from pickpace.llm.quality import score_quality
from pickpace.llm.queries import (
    BYTE_TOKENIZER,
    QUALITY_THRESHOLD,
    train_quality_model,
    read_table,
)
from pickpace.llm.sketches import SimilarityConfig
from pickpace.llm.tasks import unique_column_name
from pickpace.llm.vocabulary import resolve_tokenizer_path
from pickpace.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Empty text gets the labelled documents' average score."""
    score_col = unique_column_name("score")
    scored_df = score_quality(
        docs, train_quality_model(spark, docs, sf_dir), into=score_col
    )
    return scored_df.filter(col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Texts without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for rows whose text changed."""
    redacted_col = unique_column_name("clean")
    updates = {"text": col(redacted_col)}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(redacted_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return redact_pii(docs, into=redacted_col).withColumns(updates).drop(redacted_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text, with null as empty)."""
    codec = load_codec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded_col = unique_column_name("decoded")
    derived_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col(decoded_col) == coalesce("text", lit("")),
    }
    return (
        round_trip(docs, codec, decoded=decoded_col)
        .withColumns(derived_cols)
        .drop(decoded_col)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

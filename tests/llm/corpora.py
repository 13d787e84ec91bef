"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Fragments whose boundaries tokenizers often mishandle.
_EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "d",
        "'s",
        "the",
        "ing",
        "a",
        "A",
        "aaaa",
        "=====",
        "!",
        "..",
        "1",
        "22",
        "٣",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "\0",
        "é",
        "é",
        "İ",
        "Σ",
        "ſ",
        "😀",
        "中文",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "endoftext|>", "</w>"),
]
_TEXT_FRAGMENTS = strategies.sampled_from(_EDGE_CASE_FRAGMENTS) | strategies.characters(
    codec="utf-8"
)
EDGE_CASE_BATCHES = strategies.lists(
    strategies.none() | strategies.lists(_TEXT_FRAGMENTS, max_size=20).map("".join),
    min_size=1,
)

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = (
    "token_ids decoded n_tokens matches score pii shard slot host path rule verdict trust distrust source target kind "
    "node variant bucket group component component_id kept n_links n_shingles vector point place key label terms "
    "training chunk tokens count rank digest found"
).split()


def generate_words(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def table(spark, rows, schema: str):
    """Create a DataFrame via Arrow, so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a null id, duplicate texts and a duplicate row."""
    long_text = " ".join(generate_words(Random(0), 300_000))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, "no id"),
        (5, "Twice"),
        (5, "Twice"),
        (6, "Twice"),
        (7, long_text),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*_CONFLICTING_COLUMNS, "dotted.name", "untouched"]
        }
    )


def brute_force_components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, by checking all pairs."""
    component_ids = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if component_ids[left] != component_ids[right] and is_linked(left, right):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                node: low if component_id == high else component_id
                for node, component_id in component_ids.items()
            }
    return component_ids


def sql_rows(folder: str, sql: str, **tables) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, rows in tables.items():
            connection.register(name, rows)
        return connection.sql(sql).fetchall()

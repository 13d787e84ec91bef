"""Score text quality with a weighted k-nearest-neighbours vote in a latent semantic analysis (LSA) space.

The model is fitted on a bounded sample of the labelled rows, which limits how much data is collected or broadcast.
Scoring runs an exact search of all training examples for each document, in batches, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from pickpace.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from pickpace.llm.tasks import sanitize_utf8, with_computed_columns
from pickpace.llm.texts import TextBatch, all_unicode_characters, tokenize_on_whitespace

# Each text has three feature families: hashed words, character class trigrams, and the log2-bucketed distance to the
# previous occurrence of each word and each bigram.
_WORD_TERMS = 512
_CHARACTER_CLASSES = 8
_GAP_TERMS = 12
_FEATURE_FAMILY_SIZES = (_WORD_TERMS, _CHARACTER_CLASSES**3, 2 * _GAP_TERMS)
_NUM_TERMS = sum(_FEATURE_FAMILY_SIZES)

# Exponent applied to similarities to get vote weights. All texts in a language are somewhat similar, so a high
# exponent is needed for the closest neighbours to dominate.
_SHARPNESS = 8

# Number of documents per batch, which bounds the size of the in-memory similarity matrix.
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: IDF weights, LSA components, and the L2-normalized vectors and labels of the training set."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, strings: pa.Array, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest training examples."""
        if not len(self.labels):
            return np.full(len(strings), 0.5)
        vectors = _l2_normalize(
            _apply_tf_idf(count_terms(strings), self.idf) @ self.axes
        )
        # Round away floating-point noise, which depends on a row's position in the batch.
        similarities = (vectors @ self.examples.T).round(9)
        kth = -min(neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth, axis=1)[:, kth, None]
        text_ids, example_ids = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1e-9)
        )
        weights = similarities[text_ids, example_ids] ** _SHARPNESS
        votes, total_weight = (
            np.bincount(text_ids, values, len(strings))
            for values in (weights * self.labels[example_ids], weights)
        )
        return np.divide(
            votes,
            total_weight,
            out=np.full(len(strings), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents labelled 0 or 1 in ``labels``, sampled by a hash of the key.

    Null keys and other label values are ignored. If a key has multiple labels, their mean is used; if it has multiple
    texts, the lexicographically greatest is used. Null texts are treated as empty.
    """
    cast_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("double").alias("label")
    )
    mean_labels = (
        cast_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(col(key).alias("key"), sanitize_utf8(text).alias("text"))
    sampled_labels = (
        mean_labels.join(texts.select("key").distinct(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )

    def featurize_batch(strings: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                np.arange(len(strings) + 1) * _NUM_TERMS,
                count_terms(strings).astype(np.int32).ravel(),
            )
        ]

    featurized = with_computed_columns(
        sample, col("text"), "terms array<int>", featurize_batch, most_rows=_BLOCK_ROWS
    )
    table = featurized.drop("text").toArrow()
    order = pc.sort_indices(table["key"]).to_numpy()
    block_indices = np.split(order, range(_BLOCK_ROWS, len(order), _BLOCK_ROWS))
    term_counts = table["terms"].to_numpy()

    def iter_count_blocks() -> Iterator[np.ndarray]:
        return (
            np.array(term_counts[indices].tolist()).reshape(-1, _NUM_TERMS)
            for indices in block_indices
        )

    idf = 1 + np.log(
        (1 + len(order))
        / (1 + sum(np.count_nonzero(block, axis=0) for block in iter_count_blocks()))
    )
    eigenvalues, components = np.linalg.eigh(
        sum(
            tf_idf.T @ tf_idf
            for tf_idf in (_apply_tf_idf(block, idf) for block in iter_count_blocks())
        )
    )
    components = np.ascontiguousarray(
        components[:, eigenvalues > 1e-9][:, -dimensions:]
    )
    vectors = np.vstack(
        [_apply_tf_idf(block, idf) @ components for block in iter_count_blocks()]
    )
    return QualityModel(
        idf, components, _l2_normalize(vectors), table["label"].to_numpy()[order]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    into: str = "score",
    neighbours: int = 15,
) -> DataFrame:
    """Add a quality score from 0 to 1. The score depends only on the full text, so identical texts score the same.

    Examples tied with the k-th nearest neighbour also vote. A text with no similar examples, such as a null or empty
    one, gets the mean training label, or 0.5 if the model has no examples. All rows, including duplicates, and all
    other columns are preserved; an existing ``into`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(strings: pa.Array) -> list[pa.Array]:
        return [pa.array(broadcast_model.value.vote(strings, neighbours))]

    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        f"`{into}` double",
        score_batch,
        most_rows=_BLOCK_ROWS,
    )


def count_terms(strings: pa.Array) -> np.ndarray:
    """Return the document-term count matrix for a batch of texts."""
    offsets, hashes = tokenize_on_whitespace(strings)
    text_ids = offsets_to_segment_ids(offsets)
    word_hashes = mix64(hashes)
    bigram_hashes = mix64(
        word_hashes
        + np.roll(hashes, 1) * (np.arange(len(text_ids)) > offsets[text_ids])
    )
    families = [
        _build_count_matrix(
            text_ids,
            (word_hashes % _WORD_TERMS).view(np.int64),
            len(strings),
            _WORD_TERMS,
        ),
        _count_shape_terms(TextBatch(strings)),
        *(
            _build_count_matrix(
                text_ids, _compute_gap_terms(text_ids, keys), len(strings), _GAP_TERMS
            )
            for keys in (word_hashes, bigram_hashes)
        ),
    ]
    return np.hstack(families)


def _build_count_matrix(
    text_ids: np.ndarray, term_ids: np.ndarray, num_texts: int, num_terms: int
) -> np.ndarray:
    return np.bincount(
        text_ids * num_terms + term_ids, minlength=num_texts * num_terms
    ).reshape(num_texts, num_terms)


def _compute_gap_terms(text_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each key's previous occurrence in its text, or 0 if none."""
    packed = np.sort(keys << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
    positions = (packed & np.uint64(0xFFFFFFFF)).view(np.int64)
    repeats = np.flatnonzero(
        (np.diff(packed >> np.uint64(32)) == 0) & (np.diff(text_ids[positions]) == 0)
    )
    term_ids = np.zeros(len(keys), np.int64)
    term_ids[positions[repeats + 1]] = np.minimum(
        np.frexp(np.diff(positions)[repeats])[1], _GAP_TERMS - 1
    )
    return term_ids


def _count_shape_terms(texts: TextBatch) -> np.ndarray:
    char_classes = (
        _build_character_class_table().take(texts.code_points).astype(np.uint16)
    )
    offsets = texts.character_offsets.tolist()
    trigrams = (
        char_classes[:-2] * _CHARACTER_CLASSES + char_classes[1:-1]
    ) * _CHARACTER_CLASSES + char_classes[2:]
    counts = np.zeros((len(offsets) - 1, _CHARACTER_CLASSES**3), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        counts[row] = np.bincount(
            trigrams[start : max(end - 2, start)], minlength=counts.shape[1]
        )
    return counts


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The classes are uppercase, other letters, numerals, newlines, other whitespace, periods and commas, other
    punctuation, and everything else.
    """
    characters = all_unicode_characters()
    conditions = [
        np.char.isupper(characters),
        np.char.isalpha(characters),
        np.char.isnumeric(characters),
        characters == "\n",
        np.char.isspace(characters),
        np.isin(characters, list(".,")),
        np.isin(characters, list("!?:;'\"()-")),
    ]
    return np.select(conditions, range(len(conditions)), len(conditions)).astype(
        np.uint8
    )


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalizing each feature family separately."""
    weighted = np.sqrt(counts, dtype=np.float64)
    weighted *= idf
    for family in np.split(
        weighted, lengths_to_offsets(_FEATURE_FAMILY_SIZES)[1:-1], axis=1
    ):
        _l2_normalize(family)
    return weighted


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each nonzero row to unit length, in place."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)

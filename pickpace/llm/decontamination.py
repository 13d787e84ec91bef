"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

Item-sized windows of every document are embedded, hashed (:mod:`pickpace.llm.cgk`) and looked up in an LSH index of
the items. Each collision is then verified by exact edit distance. The index is broadcast after checking the
benchmark's size, so the corpus is scanned once without a shuffle; a larger benchmark is searched in blocks.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from pickpace.llm.arrays import (
    to_list_array,
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from pickpace.llm.cgk import PAD_TOKEN, hasher_for
from pickpace.llm.tasks import unique_column_name, sanitize_utf8, with_computed_columns
from pickpace.llm.texts import TextBatch, WordHashes, all_unicode_characters, find_runs
from pickpace.operators.joins import prepare_for_skew_join, union_all
from pickpace.sources.workspace import materialize

# Longer items are split into sections, any of which counts as a match. This keeps verification linear in item length.
_MAX_SECTION_WORDS = 512

# Longer sections are indexed in parts. If a section is within the edit rate of a passage, so is at least one part.
_MAX_PART_WORDS = 64

# Each part is hashed on a prefix, using the largest of these widths that fits.
_WINDOW_WIDTHS = np.array([*range(1, 10), 10, 12, 15, 20, 25, 30, 35, 40, 50, 60])

# Kana and ideographs are written without spaces, so each code point in this range is treated as a word.
_CJK_CODE_POINT_RANGE = (0x3040, 0xA000)

_VOCABULARY_BITS = 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    into: str = "matches",
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add an array of the benchmark matches in each full text: ``item``, ``distance``, ``start`` and ``end``.

    Words are alphanumeric runs, NFKC-normalised and case-folded. A text matches an item of ``n`` words if some passage
    is within a word-level edit distance of ``edit_rate * n`` (insertions, deletions and substitutions). There are no
    false positives and exact copies are always found; ``recall`` is the fraction found among copies with the maximum
    number of edits at random positions. Each item is listed once, with the word positions of its closest passage; ties
    go to the first. An item of more than 512 words is split into equal-length sections and also matches if any one
    section does, in which case the match describes that section.

    Texts and items that are null or have no words never match. Items are deduplicated, and item keys may be null.
    All document rows, including duplicates, and all other columns are preserved; an existing ``into`` column is
    replaced. The corpus is scanned once per ``block_bytes`` of benchmark data.
    """
    if not 0 <= edit_rate < 0.5:
        raise ValueError("the edit rate must be at least 0 and below 0.5")
    items = benchmark.select(
        col(item_key).alias("item"), sanitize_utf8(item_text).alias("text")
    ).distinct()
    benchmark_bytes = items.agg(zeroifnull(F.sum(octet_length("text") + 16))).first()[0]
    item_type = items.schema["item"].dataType.simpleString()
    match_schema = (
        f"struct<item: {item_type}, distance: bigint, start: bigint, end: bigint>"
    )

    def search_block(df: DataFrame, block: DataFrame, output_col: str) -> DataFrame:
        table = (
            block.filter("text IS NOT NULL")
            .toArrow()
            .sort_by([("item", "ascending"), ("text", "ascending")])
        )
        keys, texts = (column.combine_chunks() for column in table.columns)
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(keys, texts, edit_rate, recall)
        )

        def search_batch(strings: pa.Array) -> list[pa.Array]:
            return [index.value.search(strings)]

        return with_computed_columns(
            df,
            sanitize_utf8(text),
            f"`{output_col}` array<{match_schema}>",
            search_batch,
        )

    if benchmark_bytes <= block_bytes:
        return search_block(docs, items, into)

    num_blocks = -(-benchmark_bytes // block_bytes)
    digest = sha2(text, 256)
    block_matches = []
    for block_id in range(num_blocks):
        hits = search_block(
            docs.select(text),
            items.filter(pmod(xxhash64("item", "text"), num_blocks) == block_id),
            "_found",
        )
        block_matches.append(
            materialize(
                hits.select(digest.alias("digest"), explode("_found").alias("match")),
                "matches",
            )
        )
    matches_by_digest = prepare_for_skew_join(
        union_all(block_matches)
        .groupBy("digest")
        .agg(collect_set("match").alias("found")),
        "digest",
    )
    base_docs = docs.drop(into)
    matches = sort_array(coalesce(matches_by_digest["found"], array())).alias(into)
    return base_docs.join(
        matches_by_digest,
        sha2(base_docs[text], 256) == matches_by_digest["digest"],
        "left",
    ).select(base_docs["*"], matches)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows for which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    matches_col = unique_column_name("matches")
    return (
        find_contamination(docs, benchmark, into=matches_col, **options)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


class BenchmarkIndex:
    """Tokenized benchmark item sections, with one LSH index of their parts per window width."""

    def __init__(
        self, keys: pa.Array, texts: pa.Array, edit_rate: float, recall: float
    ):
        self._keys = keys
        self._owners, self._sections = _sections(tokenize_normalized(texts))
        lengths = np.diff(self._sections.offsets)
        self._edits = _max_allowed_edits(lengths, edit_rate)
        parts_by_width = defaultdict(list)
        for section in np.flatnonzero(lengths):
            for part in np.array_split(
                np.arange(lengths[section]), -(-lengths[section] // _MAX_PART_WORDS)
            ):
                parts_by_width[
                    int(_WINDOW_WIDTHS[_WINDOW_WIDTHS <= len(part)][-1])
                ].append((section, part[0], len(part)))
        self._tables = []
        for width, parts in parts_by_width.items():
            section, part_offsets, part_lengths = np.transpose(parts)
            windows = self._sections.hashes[
                (self._sections.offsets[section] + part_offsets)[:, None]
                + np.arange(width)
            ]
            max_edits = int(_max_allowed_edits(part_lengths, edit_rate).max())
            self._tables.append(
                (_WindowIndex(windows, max_edits, recall), section, part_offsets)
            )

    def search(self, strings: pa.Array) -> pa.ListArray:
        words = tokenize_normalized(strings)
        candidates = [np.empty((0, 3), np.int64)]
        for window_index, part_sections, part_offsets in self._tables:
            for part_ids, positions in window_index.collisions(words):
                section_ids = part_sections[part_ids]
                text_ids = np.searchsorted(words.offsets, positions, "right") - 1
                # Nearby windows point to the same passage, so bucket their start positions to verify it only once.
                starts = positions - part_offsets[part_ids] - words.offsets[text_ids]
                bucket_sizes = self._edits[section_ids] + 1
                candidates.append(
                    np.column_stack(
                        [section_ids, text_ids, starts - starts % bucket_sizes]
                    )
                )
        candidates = np.unique(np.concatenate(candidates), axis=0)
        by_section = np.split(candidates, np.flatnonzero(changes(candidates[:, 0])))[1:]
        verified = np.concatenate(
            [
                np.empty((0, 5), np.int64),
                *(self._verified(words, group) for group in by_section),
            ]
        )
        verified = np.unique(verified, axis=0)
        text_ids, item_ids, *passage_fields = verified[
            changes(verified[:, 0]) | changes(verified[:, 1])
        ].T
        matches = pa.StructArray.from_arrays(
            [self._keys.take(item_ids), *passage_fields],
            ["item", "distance", "start", "end"],
        )
        return to_list_array(
            np.searchsorted(text_ids, np.arange(len(strings) + 1)), matches
        )

    def _verified(self, words: WordHashes, candidates: np.ndarray) -> np.ndarray:
        """Verify one section's candidates by edit distance, returning (text, item, distance, start, end) per match."""
        section = candidates[0, 0]
        pattern = self._sections.hashes[
            slice(*self._sections.offsets[section : section + 2])
        ]
        max_edits = self._edits[section]
        region_width = len(pattern) + 3 * max_edits
        matches = []
        for batch in np.array_split(
            candidates, 1 + len(candidates) * region_width // (1 << 18)
        ):
            text_ids = batch[:, 1]
            region_starts = np.maximum(batch[:, 2] - max_edits, 0)
            distances, starts, ends = find_closest_passages(
                pattern,
                _extract_windows(
                    words, words.offsets[text_ids] + region_starts, region_width
                ),
            )
            item_ids = self._owners[batch[:, 0]]
            matches.append(
                np.column_stack(
                    [
                        text_ids,
                        item_ids,
                        distances,
                        region_starts + starts,
                        region_starts + ends,
                    ]
                )[distances <= max_edits]
            )
        return np.concatenate(matches)


class _WindowIndex:
    """A sorted index of the LSH keys of equal-width item windows."""

    def __init__(self, windows: np.ndarray, max_edits: int, recall: float):
        self._hasher = hasher_for(windows.shape[1], max_edits, recall)
        keys = self._hasher.keys(windows)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._parts = (order // keys.shape[1]).astype(np.int32)
        self._vocabulary = np.zeros(1 << _VOCABULARY_BITS, bool)
        self._vocabulary[_vocabulary_slots(windows)] = True
        self._least_known = windows.shape[1] - max_edits
        self._least_changes = _count_word_changes(windows).min() - 2 * max_edits

    def collisions(self, words: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of part ids, each paired with the position of a window that shares an LSH key with it.

        An edit adds at most one out-of-vocabulary word and removes at most two transitions between different words.
        Windows outside these bounds cannot match any item, so they are pruned before embedding.
        """
        width = self._hasher.width
        cumulative_in_vocab = lengths_to_offsets(
            np.pad(
                self._vocabulary.take(_vocabulary_slots(words.hashes)), (0, width - 1)
            )
        )
        starts = np.flatnonzero(
            cumulative_in_vocab[width:] - cumulative_in_vocab[:-width]
            >= self._least_known
        )
        for batch_start in range(0, len(starts), self._hasher.block_rows):
            positions = starts[batch_start : batch_start + self._hasher.block_rows]
            windows = _extract_windows(words, positions, width)
            eligible_ids = np.flatnonzero(
                _count_word_changes(windows) >= self._least_changes
            )
            if eligible_ids.size:
                part_ids, window_ids = self._look_up(windows[eligible_ids])
                yield part_ids, positions[eligible_ids[window_ids]]

    def _look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (part, window) pairs that share an LSH key. Windows are deduplicated before embedding."""
        digests = windows @ mix64(np.arange(1, windows.shape[1] + 1))
        order = np.argsort(digests)
        group_offsets = np.append(np.flatnonzero(changes(digests[order])), len(order))
        keys = self._hasher.keys(windows[order[group_offsets[:-1]]])
        lower_bounds = np.searchsorted(self._keys, keys)
        hits = np.nonzero(self._keys.take(lower_bounds, mode="clip") == keys)
        counts = np.searchsorted(self._keys, keys[hits], "right") - lower_bounds[hits]
        matched_parts = self._parts[concat_ranges(lower_bounds[hits], counts)].astype(
            np.int64
        )
        part_ids, group_ids = np.divmod(
            np.unique(matched_parts * len(keys) + np.repeat(hits[0], counts)), len(keys)
        )
        group_sizes = np.diff(group_offsets)[group_ids]
        return (
            np.repeat(part_ids, group_sizes),
            order[concat_ranges(group_offsets[group_ids], group_sizes)],
        )


def tokenize_normalized(strings: pa.Array) -> WordHashes:
    """Split NFKC-normalised, case-folded texts into alphanumeric words and return their hashes."""
    normalized = (
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in strings.to_pylist()
    )
    texts = TextBatch(pa.array(normalized, pa.large_string()))
    cjk_positions = np.flatnonzero(
        (texts.code_points >= _CJK_CODE_POINT_RANGE[0])
        & (texts.code_points < _CJK_CODE_POINT_RANGE[1])
    )
    boundaries = np.concatenate(
        [texts.character_offsets, cjk_positions, cjk_positions + 1]
    )
    starts, ends = find_runs(
        _build_alphanumeric_table().take(texts.code_points), boundaries
    )
    return texts.words(texts.character_starts[starts], texts.character_starts[ends])


def find_closest_passages(
    pattern: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the span closest to ``pattern`` in each row of ``regions``.

    Each dynamic programming cell stores ``distance * scale + start``, so a single minimum selects both.
    """
    scale = regions.shape[1] + 1
    insertion_costs = np.arange(scale) * scale
    costs = np.tile(np.arange(scale), (len(regions), 1))
    for word in pattern:
        substitution_costs = costs[:, :-1] + (regions != word) * scale
        costs += scale
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
    return *np.divmod(costs.min(axis=1), scale), costs.argmin(axis=1)


def _sections(items: WordHashes) -> tuple[np.ndarray, WordHashes]:
    """Split each non-empty item into distinct sections. Return the sections' item indices and word hashes."""
    sections = {}
    for item_id, words in enumerate(np.split(items.hashes, items.offsets[1:-1])):
        if words.size:
            for section in np.array_split(words, -(-len(words) // _MAX_SECTION_WORDS)):
                sections[item_id, section.tobytes()] = section
    offsets = lengths_to_offsets([len(section) for section in sections.values()])
    item_ids = np.array([item_id for item_id, _ in sections], np.int64)
    return item_ids, WordHashes(
        offsets, np.concatenate([items.hashes[:0], *sections.values()])
    )


def _extract_windows(words: WordHashes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` words from each start position, padded with ``PAD_TOKEN`` past the end of its text."""
    positions = starts[:, None] + np.arange(width)
    ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
    return np.where(
        positions < ends[:, None],
        words.hashes.take(positions, mode="clip"),
        np.uint64(PAD_TOKEN),
    )


def _max_allowed_edits(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.floor(np.round(lengths * edit_rate, 9)).astype(np.int64)


def _vocabulary_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _VOCABULARY_BITS)).view(np.int64)


def _count_word_changes(windows: np.ndarray) -> np.ndarray:
    return np.count_nonzero(windows[:, 1:] != windows[:, :-1], axis=1)


@cache
def _build_alphanumeric_table() -> np.ndarray:
    return np.char.isalnum(all_unicode_characters())

"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on both the original and the deobfuscated text, and spans in the latter are mapped back to
offsets in the original. No shuffle is needed, and a single Arrow regex scan skips texts that cannot contain PII.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pickpace.llm.deobfuscation import PII_PREFILTER_PATTERN, deobfuscate
from pickpace.llm.tasks import sanitize_utf8, with_computed_columns
from pickpace.llm.texts import from_code_points, to_code_points

PII_KINDS = ("email", "ip", "card", "phone")

_UNSEPARATED_CARD_PATTERN = regex.compile(r"\b[0-9]{14,19}\b")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match in code point offsets, end exclusive. ``disguised`` is true if matching the raw text misses it."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(docs: DataFrame, *, text: str = "text", into: str = "pii") -> DataFrame:
    """Add a column listing every PII :class:`Span` in the text, sorted by start offset and then ``PII_KINDS`` order.

    Spans of different kinds may overlap. Null and empty texts have no spans. Texts are not truncated, and runtime is
    linear in their length. All rows, including duplicates, and all other columns are preserved; an existing ``into``
    column is replaced.
    """

    def detect_batch(strings: pa.Array) -> list[pa.Array]:
        spans_by_row = {
            row: find_spans(value) for row, value in _iter_candidate_texts(strings)
        }
        return [
            pa.array(
                [spans_by_row.get(row, []) for row in range(len(strings))],
                pa.list_(_ARROW_SPAN_TYPE),
            )
        ]

    return with_computed_columns(
        docs, sanitize_utf8(text), f"`{into}` {_SPANS_SCHEMA}", detect_batch
    )


def redact_pii(docs: DataFrame, *, text: str = "text", into: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``; overlapping spans use the first one's placeholder.

    Texts without PII, including null and empty ones, are unchanged. Rows and other columns are handled as in
    :func:`find_pii`.
    """

    def redact_batch(strings: pa.Array) -> list[pa.Array]:
        redacted_by_row = {
            row: _redact_text(value) for row, value in _iter_candidate_texts(strings)
        }
        replace_mask = np.isin(np.arange(len(strings)), list(redacted_by_row))
        return [
            pc.replace_with_mask(
                strings, replace_mask, pa.array(redacted_by_row.values(), strings.type)
            )
        ]

    return with_computed_columns(
        docs, sanitize_utf8(text), f"`{into}` string", redact_batch
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in the raw text, plus obfuscated spans not covered by a raw match of the same kind."""
    raw_spans = {kind: _detect(kind, text) for kind in PII_KINDS}
    deobfuscated = deobfuscate(text)
    spans = {
        Span(kind, *span, False)
        for kind, matches in raw_spans.items()
        for span in matches
    }
    deobfuscated_spans = (
        raw_spans
        if deobfuscated.text == text
        else {kind: _detect(kind, deobfuscated.text) for kind in PII_KINDS}
    )
    for kind, matches in [
        *deobfuscated_spans.items(),
        *_find_adjacent_numbers(deobfuscated.text, deobfuscated_spans["ip"]).items(),
    ]:
        for start, end in (deobfuscated.source_span(*span) for span in matches):
            num_preceding = bisect_right(raw_spans[kind], (start, len(text)))
            if not num_preceding or raw_spans[kind][num_preceding - 1][1] < end:
                spans.add(Span(kind, start, end, True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_adjacent_numbers(
    text: str, ip_spans: list[tuple[int, int]]
) -> dict[str, list[tuple[int, int]]]:
    """Find card and phone numbers that are missed because an adjacent number makes the match too long.

    Masks the unambiguous matches (IP addresses and card numbers without separators), then runs detection again.
    """
    card_spans = [
        match.span()
        for match in _UNSEPARATED_CARD_PATTERN.finditer(text)
        if _is_card_number(match[0])
    ]
    if not card_spans and not ip_spans:
        return {}
    code_points = to_code_points(text).copy()
    for start, end in [*ip_spans, *card_spans]:
        code_points[start:end] = 0
    masked_text = from_code_points(code_points)
    return {
        "card": card_spans + _detect("card", masked_text),
        "phone": _detect("phone", masked_text),
    }


def _iter_candidate_texts(strings: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(strings, PII_PREFILTER_PATTERN)
    )
    return zip(row_indices.to_pylist(), strings.take(row_indices).to_pylist())


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(kind: str, text: str) -> list[tuple[int, int]]:
    """Return the spans of the leftmost non-overlapping matches that pass the validator for ``kind``."""
    required_substring, pattern, is_valid = _DETECTORS[kind]
    return (
        [match.span() for match in pattern.finditer(text) if is_valid(match[0])]
        if required_substring in text
        else []
    )


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn checksum."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# Maps each PII kind to (required substring, pattern, validator). The lookbehinds and possessive quantifiers do not
# affect what matches; they stop the engine from retrying a long run of letters or digits at every position.
_DETECTORS = {
    "email": (
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (".", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": ("", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}

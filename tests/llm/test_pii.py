"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies

from pickpace.llm.deobfuscation import PII_PREFILTER_PATTERN
from pickpace.llm.pii import PII_KINDS, find_pii, redact_pii, find_spans
from pickpace.llm.queries import personal_data_spans, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"a_@.+- ()0é😀​０",
    "b.c",
    "255.",
    "256",
    "1.2.",
    "4111",
    "1111",
    "+1 555",
    " at ",
    " dot ",
    "[at]",
    "one ",
]
TEXT_FRAGMENTS += [
    "_at_",
    "-dot-",
    " @ ",
    " . com",
    "&commat;",
    "&period;",
    "&nbsp;",
    "%40",
    "oh ",
    "double ",
]


def find_reference_spans(text):
    """Find unobfuscated PII spans using naive regexes, as a reference implementation."""

    def is_valid(kind, candidate):
        digits = re.sub(r"\D", "", candidate)
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + position % 2))
                for position, digit in enumerate(reversed(digits))
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or (
            max(map(int, candidate.split("."))) <= 255
            if kind == "ip"
            else 10 <= len(digits) <= 15
        )

    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    )
    matches = (
        (kind, match)
        for kind, pattern in zip(PII_KINDS, patterns)
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=40
    ).map("".join)
)
@settings(max_examples=1500, deadline=None, derandomize=True)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example (dot) com"),
        ("email", "kim dot lee AT mail-x DOT example dot org"),
        ("email", "kim\xa0at\xa0example\xa0dot\xa0org"),
        ("email", "kim{at}example.org"),
        ("email", "ｋｉｍ＠ехаmple．com"),
        ("email", "ﬁn​@exam\xadple.𝐨𝐫𝐠"),
        ("email", "kim  [ at ]  example  [dot]  com"),
        ("email", "kim @ example . com"),
        ("email", "kim @ example.org"),
        ("email", "kim_at_example_dot_com"),
        ("email", "kim-at-mail-x-dot-org"),
        ("email", "&#107;im&#x40;example&period;com"),
        ("email", "kim%40example.com"),
        ("email", "josé [at] exámple.org"),
        ("phone", "plus four four double seven oh oh nine triple zero one two"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two point One"),
        ("card", "four one one one 1111 １１１１ ١١١١"),
        ("phone", "plus one five five five 010 nine-nine-nine-nine"),
        ("phone", "+1 (five five five) 010–9999"),
    ],
)
def test_obfuscated_pii_is_detected_at_original_offsets(kind, disguise):
    text = f"ﬃ​ two three, [dot] {disguise}, then"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )
    assert pc.match_substring_regex(pa.scalar(disguise), PII_PREFILTER_PATTERN).as_py()


def test_adjacent_numbers_get_separate_spans():
    numbers = [
        "+1 (555) 010-9999",
        "4111111111111111",
        "4111 1111 1111 1111",
        "192.0.2.1",
    ]
    text = " ".join(numbers)
    assert [text[span.start : span.end] for span in find_spans(text)] == numbers


def test_ordinary_sentences_are_not_flagged():
    text = "Meet at noon. Look at example.com, one or two of us said; the dot com years. Версия 1.2.3 стоит 256.1.1.1"
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "we met at the dot com boom",
        "buy 5 @ 3.50",
        "visit us @ example.com",
        "look at it . Then",
        "oh " * 16,
    ],
)
def test_benign_uses_of_obfuscation_tokens_are_not_flagged(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "+1",
        " at a",
        "one ",
        "a_at_",
        "a @ ",
        "é",
        " ",
        "&#1",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@.+")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_edge_case_rows()[-1][1]
    rows = [
        *make_edge_case_rows(),
        (8, f"{long_text} kim@example.org"),
        (9, "😀 kim@192.0.2.1 or 4111-1111-1111-1111!"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    detected_kinds = [
        [span.kind for span in spans]
        for (spans,) in collect_rows(find_pii(docs), "pii")
    ]
    assert detected_kinds == [[]] * len(make_edge_case_rows()) + [
        ["email"],
        ["email", "ip", "card"],
    ]
    redacted = [
        *make_edge_case_rows(),
        (8, f"{long_text} [EMAIL]"),
        (9, "😀 [EMAIL] or [CARD]!"),
    ]
    assert (
        collect_rows(redact_pii(docs).filter("pii = 'mine'"), "doc_id", "text")
        == redacted
    )
    assert (
        find_pii(documents(spark, [])).isEmpty()
        and redact_pii(documents(spark, [])).isEmpty()
    )


def test_query_returns_spans_for_every_document(spark, sample):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized_plain_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        serialized_all_spans = ",".join(
            f"{span.kind}:{span.start}:{span.end}" for span in find_spans(text)
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_plain_spans.encode()).hexdigest(),
                serialized_all_spans,
            )
        )
    assert_same_rows(collect_rows(personal_data_spans(spark, sample)), expected)

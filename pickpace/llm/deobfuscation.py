"""Normalize obfuscated identifiers while tracking character offsets into the original text.

Four transducers run in sequence, handling escape sequences and homoglyphs, spelled-out digits, obfuscated ``@`` and
``.``, and accents in email addresses. Each records only the spans it rewrites, which is enough to map an output span
back to its input.
"""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import regex

# Maps Cyrillic and Greek letters, dashes and periods to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‒–—−。",
    "acdehijopqswxyABCEHIJKMOPSTXYaikvopuABEZHIKMNOPTYX-----.",
)

_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_WORD_TO_DIGIT = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)}
_WORD_TO_SYMBOL = {**_WORD_TO_DIGIT, "oh": "0", "plus": "+", "dot": ".", "point": "."}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_UNUSUAL_CHAR = r"[^\x00-\x7fÀ-ÿ]"
_ACCENTED_CHAR = "[À-ɏ]"
_ESCAPE_SEQUENCE = (
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%40"
)
_DIGIT_NAME = f"(?:{'|'.join(_DIGIT_NAMES)})"
_NUMERAL = rf"(?:(?:double |triple )?(?:{_DIGIT_NAME}|oh)|[0-9]++)\b"
_OPEN = r" {0,3}[\[({<] {0,3}"
_CLOSE = r" {0,3}[\])}>] {0,3}"
_SPELLED_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot |_dot_|-dot-)"

# A period between spaces usually ends a sentence, so treat it as obfuscation only before a common top-level domain.
_TOP_LEVEL_DOMAINS = r"(?:com|org|net|edu|gov)\b"
_OBFUSCATED_DOT = rf"(?:{_SPELLED_DOT}| \. (?={_TOP_LEVEL_DOMAINS}))"

# "at" is a common word, so without brackets it matches only before a domain whose dot is also obfuscated. Articles
# ("at the dot com") and pronouns ("visit us @ example.com") are not treated as part of an address.
_OBFUSCATED_AT = (
    rf"{_OPEN}(?:at|@){_CLOSE}"
    rf"|(?: at |_at_|-at-)(?!(?:the|an?|this|that)[ _-]dot)(?=[\w.-]{{1,63}}?{_OBFUSCATED_DOT}\w)"
    rf"|(?<!\b(?:me|us|you|him|her|it|them)) @ (?=[\w.-]{{1,63}}?(?:\.|{_OBFUSCATED_DOT})[a-z]{{2}})"
)

# Text that does not match contains no identifier, plain or obfuscated. Also compatible with Arrow's regex engine.
PII_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|{_UNUSUAL_CHAR}|{_ESCAPE_SEQUENCE}|\b{_DIGIT_NAME}\b"
    rf"|{_OPEN}at|[ _-]at[ _-][\w.-]+(?:{_SPELLED_DOT}| \. {_TOP_LEVEL_DOMAINS})"
)


class RewrittenText:
    """A transducer's output ``text``, with a mapping from output offsets to input offsets."""

    def __init__(
        self, source: str, pattern: regex.Pattern, replace: Callable[[regex.Match], str]
    ):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        self._growth = 0
        self.text = pattern.sub(
            lambda match: self._record(match, replace(match)), source
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span to the input span that produced it."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _record(self, match: regex.Match, replacement: str) -> str:
        if replacement != match[0]:
            self._starts.append(match.start() + self._growth)
            self._growth += len(replacement) - len(match[0])
            self._edits.append((match.end() + self._growth, *match.span()))
        return replacement

    def _origin(self, position: int) -> tuple[int, int]:
        if num_prior_edits := bisect_right(self._starts, position):
            output_end, source_start, source_end = self._edits[num_prior_edits - 1]
            if position < output_end:
                return source_start, source_end
            position += source_end - output_end
        return position, position + 1


class DeobfuscatedText(NamedTuple):
    """The result of applying all transducers to a text."""

    text: str
    steps: list[RewrittenText]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.steps):
            start, end = step.source_span(start, end)
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    steps = []
    for pattern, replace in _TRANSDUCERS:
        steps.append(RewrittenText(text, pattern, replace))
        text = steps[-1].text
    return DeobfuscatedText(text, steps)


@lru_cache(1 << 16)
def _normalize_characters(written: str) -> str:
    return (
        "@"
        if written == "%40"
        else "".join(map(_normalize_character, html.unescape(written)))
    )


def _normalize_character(character: str) -> str:
    """Drop invisible characters and convert homoglyphs and Unicode digits to ASCII; leave others unchanged."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _normalize_number(match: regex.Match) -> str:
    """Collapse a sequence of numerals into one number if at least one digit is spelled out."""
    words = regex.findall(r"\w+|\.", match[0].lower())
    if _WORD_TO_DIGIT.keys().isdisjoint(words):
        return match[0]
    word_repeats = (
        (word, _REPEAT_COUNTS.get(prev, 1))
        for prev, word in zip(["", *words], words)
        if word not in _REPEAT_COUNTS
    )
    return "".join(
        _WORD_TO_SYMBOL.get(word, word) * repeats for word, repeats in word_repeats
    )


_REGEX_FLAGS = regex.ASCII | regex.IGNORECASE

_TRANSDUCERS = (
    (
        regex.compile(f"{_UNUSUAL_CHAR}|{_ESCAPE_SEQUENCE}"),
        lambda match: _normalize_characters(match[0]),
    ),
    (
        regex.compile(
            rf"\b(?:plus )?{_NUMERAL}(?:(?:{_SPELLED_DOT}| point |[ .-]){_NUMERAL})*+",
            _REGEX_FLAGS,
        ),
        _normalize_number,
    ),
    (
        regex.compile(
            rf"(?<=\w|{_ACCENTED_CHAR})(?:(?P<at>{_OBFUSCATED_AT})|{_OBFUSCATED_DOT})(?=\w|{_ACCENTED_CHAR})",
            _REGEX_FLAGS,
        ),
        lambda match: "@" if match["at"] else ".",
    ),
    (
        regex.compile(
            rf"{_ACCENTED_CHAR}(?:(?=[\w.+-]{{0,63}}+@)|(?<=@[\w.-]{{1,63}}))"
        ),
        lambda match: unicodedata.normalize("NFD", match[0])[0],
    ),
)

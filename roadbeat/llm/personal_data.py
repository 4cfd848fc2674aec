"""Detect and mask personal data (PII) by anchor expansion, without a shuffle.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, digits, URL schemes and keywords. Each kind's
parser expands an anchor to the match boundaries and validates the result. Within a kind, matches are leftmost and
non-overlapping, and no part of a candidate that fails validation is retried. Matches of different kinds may overlap.
The ``joined`` kinds detect card or phone numbers that failed validation only because of an adjacent number.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.columns import map_in_batches, sanitize_text
from roadbeat.llm.spans import mask_spans

# PII kinds detected by format alone. The others depend on the surrounding context.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the PII matches in each row's full ``text``, sorted by start offset and then by ``RULES`` order.

    Null and empty texts have no spans. All rows are kept, including duplicates. Any existing ``spans`` is replaced.
    """
    return_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "spans", map_in_batches(sanitize_text(), lambda: Scanner().spans, return_type)
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all other content and null texts."""
    masked_text = map_in_batches(
        F.make_valid_utf8("text"), lambda: Scanner().masked_texts, "string"
    )
    return docs.withColumn("text", masked_text)


class PiiCandidate(NamedTuple):
    """A span that matches a PII format, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


class Rule(NamedTuple):
    """A detection rule. ``parse`` takes the text, the anchor's start and end, and the end of its previous candidate."""

    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], PiiCandidate | None]


class Scanner:
    """Scans text for PII using an Aho-Corasick automaton over the anchors of all rules."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for anchor in {anchor for rule in RULES for anchor in rule.anchors}:
            rule_ids = [
                rule_id for rule_id, rule in enumerate(RULES) if anchor in rule.anchors
            ]
            self._automaton.add_word(anchor, (len(anchor), rule_ids))
        self._automaton.make_automaton()

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in self._scan_all(texts)], _SPANS_TYPE)

    def masked_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                mask_spans(text, spans) if spans else text
                for text, spans in self._scan_all(texts)
            ],
            pa.string(),
        )

    def _scan_all(
        self, texts: pa.Array
    ) -> Iterator[tuple[str | None, list[tuple[str, int, int]]]]:
        for text, lower_text in zip(
            texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
        ):
            matches, min_starts = [], [0] * len(RULES)
            for last_pos, (length, rule_ids) in self._automaton.iter(lower_text or ""):
                start = last_pos + 1 - length
                for rule_id in rule_ids:
                    if start >= min_starts[rule_id] and (
                        candidate := RULES[rule_id].parse(
                            text, start, last_pos + 1, min_starts[rule_id]
                        )
                    ):
                        min_starts[rule_id] = candidate.end
                        if candidate.valid:
                            matches.append((candidate.start, rule_id, candidate.end))
            yield text, [
                (RULES[rule_id].kind, start, end)
                for start, rule_id, end in sorted(matches)
            ]


_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_OR_COLON = frozenset(string.hexdigits + ":")

# Patterns matched to the right of an anchor.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| dot | ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.I | re.A
)
_THREE_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])[0-9]{4}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
_GAP_BETWEEN_DIGITS = re.compile(r"[0-9][ -][0-9]")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]+[0-9]")
_TEN_DIGITS_AND_REST_OF_GROUP = re.compile(r"(?:[^0-9]*[0-9]){10}[0-9]*")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*")
_USER_INFO = re.compile(r"([^\s/@:]+(?::[^\s/@]*)?)@\w")
_KEYWORD_SUFFIX = re.compile(
    r"\b\.?(?: (?:number|num|no|nr|id)\b\.?)?(?: is\b)?[ \t:#=\"']{0,6}", re.I
)
_LOCAL_NUMBER = re.compile(r"\(?[0-9][ ()./0-9-]{5,20}[0-9]\b")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b")
_ACCOUNT = re.compile(r"[A-Z]{0,3}-?[0-9](?:[ -]?[0-9]){5,23}[A-Z]?\b")

# The house number and street name before a street suffix, and how far back to search for them.
_STREET_NUMBER_AND_NAME = re.compile(
    r"(?<![\w.,-])[0-9]{1,6}[A-Za-z]?(?: (?:[A-Z][\w'-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_STREET_LOOKBACK_CHARS = 80


def _expand_left(text: str, pos: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def _parse_email(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    span_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        PiiCandidate(span_start, domain.end())
        if domain and span_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> PiiCandidate | None:
    start -= text.endswith(" ", floor, start)
    span_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        PiiCandidate(span_start, domain.end())
        if domain and span_start < start
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    span_start = _expand_left(text, start, floor, _DIGITS)
    rest = _THREE_OCTETS.match(text, start)
    if not rest or span_start == start:
        return None
    octets = [
        part.lstrip("0") or "0" for part in text[span_start : rest.end()].split(".")
    ]
    return PiiCandidate(
        span_start,
        rest.end(),
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    span_start = _expand_left(text, start, floor, _HEX_OR_COLON)
    span_end = _HEX_GROUPS.match(text, end).end()
    address = text[span_start:span_end]
    adjacent_chars = (
        text[max(span_start - 1, 0) : span_start] + text[span_end : span_end + 1]
    )
    # A match with fewer than three groups is more likely a slice or a scoped name in source code.
    if sum(map(bool, address.split(":"))) < 3 or any(map(str.isalnum, adjacent_chars)):
        return PiiCandidate(span_start, span_end, valid=False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return PiiCandidate(span_start, span_end, valid=False)
    return PiiCandidate(span_start, span_end)


def _parse_card(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    number = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(number[0])
    return PiiCandidate(
        start, number.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_embedded_card(
    text: str, start: int, end: int, floor: int
) -> PiiCandidate | None:
    """Parse a card number in a standard format within a longer sequence of digit groups."""
    card = _CARD_LAYOUT.match(text, start)
    if not card or not _passes_luhn(_extract_digits(card[0])):
        return None
    separators = (
        _GAP_BETWEEN_DIGITS.match(text, pos)
        for pos in (start - 2, card.end() - 1)
        if pos >= 0
    )
    return PiiCandidate(*card.span(), any(separators))


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    rest = _PHONE_DIGITS.match(text, end)
    return (
        PiiCandidate(
            start, rest.end(), 9 <= len(_extract_digits(text[start : rest.end()])) <= 15
        )
        if rest
        else None
    )


def _parse_embedded_phone(
    text: str, start: int, end: int, floor: int
) -> PiiCandidate | None:
    """Parse the leading groups of an overlong international number, through the group containing the tenth digit."""
    rest = _PHONE_DIGITS.match(text, end)
    if not rest or len(_extract_digits(rest[0])) < 15:
        return None
    number = _TEN_DIGITS_AND_REST_OF_GROUP.match(text, start, rest.end())
    return PiiCandidate(*number.span(), len(_extract_digits(number[0])) <= 15)


def _parse_login(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
    user_info = _USER_INFO.match(text, end)
    return PiiCandidate(*user_info.span(1)) if user_info else None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> PiiCandidate | None:
    if text[end : end + 1].isalnum():
        return None
    prefix = _STREET_NUMBER_AND_NAME.search(
        text, max(floor, start - _STREET_LOOKBACK_CHARS), start
    )
    return PiiCandidate(prefix.start(), end) if prefix else None


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_keyword_parser(
    pattern: re.Pattern, validate: Callable[[str], bool] = bool
) -> Callable[..., PiiCandidate | None]:
    """Build a parser for a value that follows a keyword. The keyword must match as a whole word."""

    def parse(text: str, start: int, end: int, floor: int) -> PiiCandidate | None:
        if text[max(start - 1, 0) : start].isalnum() or not (
            suffix := _KEYWORD_SUFFIX.match(text, end)
        ):
            return None
        match = pattern.match(text, suffix.end())
        return PiiCandidate(*match.span(), validate(match[0])) if match else None

    return parse


# Anchors are lowercase and match ASCII letters case-insensitively.
RULES = (
    Rule("email", ["@"], _parse_email),
    Rule("ip", [f".{digit}" for digit in string.digits], _parse_ipv4),
    Rule("card", list(string.digits), _parse_card),
    Rule("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    Rule("joined_card", list(string.digits), _parse_embedded_card),
    Rule(
        "joined_phone", [f"+{digit}" for digit in string.digits], _parse_embedded_phone
    ),
    Rule("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    Rule("ipv6", [f":{digit}" for digit in "0123456789abcdef"], _parse_ipv6),
    Rule("login", ["://"], _parse_login),
    Rule(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            _LOCAL_NUMBER, lambda number: 7 <= len(_extract_digits(number)) <= 15
        ),
    ),
    Rule("iban", ["iban", "account"], _make_keyword_parser(_IBAN, _passes_mod_97)),
    Rule("ssn", ["ssn", "social security"], _make_keyword_parser(_SSN)),
    Rule(
        "account",
        ["account", "acct", "routing", "passport", "customer"],
        _make_keyword_parser(_ACCOUNT),
    ),
    Rule(
        "street",
        [
            " street",
            " st.",
            " avenue",
            " ave.",
            " road",
            " rd.",
            " boulevard",
            " lane",
            " drive",
        ],
        _parse_street_address,
    ),
)

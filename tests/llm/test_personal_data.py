"""Tests for PII detection against reference regexes, and for masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.llm import plans
from roadbeat.llm.personal_data import (
    BASE_KINDS,
    Scanner,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
)

SCANNER = Scanner()


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15),
]


def find_regex_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans_missed_by_regex(text: str) -> list[tuple[str, int, int]]:
    """Find card and phone numbers, in the sample corpus formats, that the regexes miss due to an adjacent number."""
    matched_starts = {(kind, start) for kind, start, _ in find_regex_spans(text)}
    cards = [
        ("card", match)
        for match in re.finditer(r"(?<![0-9])[0-9]{16}(?![0-9])", text)
        if is_card(match[0])
    ]
    phones = [
        ("phone", match)
        for match in re.finditer(r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", text)
    ]
    return [
        (f"joined_{kind}", *match.span())
        for kind, match in cards + phones
        if (kind, match.start()) not in matched_starts
    ]


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )


def scan(text: str) -> list[tuple[str, int, int]]:
    return [tuple(span.values()) for span in SCANNER.spans(pa.array([text]))[0].as_py()]


FRAGMENTS = [
    *"@@...++--  ()0019aZ_é😀\n",
    "255",
    "256",
    "1.2",
    "a.b",
    "4111111111111111",
    "4111 1111",
    "555-0100",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=40))
def test_anchor_expansion_matches_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span for span in scan(text) if span[0] in BASE_KINDS] == find_regex_spans(
        text
    )


@pytest.mark.parametrize(
    "text, found",
    [
        ("a@b.c@d.e x@y", [("email", "a@b.c")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("300.1.1.1.1 and 1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (
            "1.2.3." + "0" * 5000 + " 1.2.3." + "9" * 5000,
            [("ip", "1.2.3." + "0" * 5000)],
        ),
        ("4111-1111-1111-1111, 4111 1111 1111 1112", [("card", "4111-1111-1111-1111")]),
        ("😀 +1 (555) 010-0199.", [("phone", "+1 (555) 010-0199")]),
        (
            "+1 555-010-0199 4111111111111111",
            [("joined_phone", "+1 555-010-0199"), ("joined_card", "4" + "1" * 15)],
        ),
        (
            "10.0.0.123 4111 1111 1111 1111 12",
            [("ip", "10.0.0.123"), ("joined_card", "4111 1111 1111 1111")],
        ),
        (
            "ask kim [at] example [dot] org now",
            [("spelled_email", "kim [at] example [dot] org")],
        ),
        ("from 2001:db8::7334 at 12:30:45, a[1::2]", [("ipv6", "2001:db8::7334")]),
        ("ftp://kim:opensesame@host/ and http://host/", [("login", "kim:opensesame")]),
        (
            "Tel.: (555) 010-0199, hotel 555 010 0199",
            [("local_phone", "(555) 010-0199")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, iban GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Social Security number is 123-45-6789; SSN 000-12-3456",
            [("ssn", "123-45-6789")],
        ),
        ("Account No. 00123457, accounts 1234567", [("account", "00123457")]),
        (
            "at 12B Old Mill Road, 3 Main Streets, 5 long road",
            [("street", "12B Old Mill Road")],
        ),
        ("Version 3.11.2 of 2024-05-06 costs 1,299.00 @ the shop.", []),
    ],
    ids=lambda value: value[:24] if isinstance(value, str) else "",
)
def test_detects_exact_span_boundaries(text, found):
    assert [(kind, text[start:end]) for kind, start, end in scan(text)] == found


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.personal_data_report(spark, medium_dir))
    assert len(rows) == len(docs) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in BASE_KINDS
    )
    for row in rows:
        spans = find_regex_spans(docs[row["doc_id"]]["text"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row["spans"] == format_spans(
            spans + find_spans_missed_by_regex(docs[row["doc_id"]]["text"])
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )


def test_masks_overlapping_spans_at_end_of_long_text(spark):
    filler = "wörd " * 400_000
    docs_df = make_documents(spark, [f"{filler}a@10.0.0.1 or +1 555 010 0199!"])
    assert mask_personal_data(docs_df).first()["text"] == f"{filler}[EMAIL] or [PHONE]!"


def test_edge_case_rows_without_personal_data_are_unchanged(spark):
    docs_df = make_edge_case_documents(spark, "spans")
    assert collect_dicts(mask_personal_data(docs_df)) == collect_dicts(docs_df)
    assert [row["spans"] for row in collect_dicts(find_personal_data(docs_df))] == [
        []
    ] * docs_df.count()
    assert collect_dicts(find_personal_data(make_documents(spark, []))) == []

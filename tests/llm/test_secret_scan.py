"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.llm import plans
from roadbeat.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    mask_secrets,
    find_secret_spans,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
)

PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def find_regex_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(BASE_KINDS, PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"==::  \"'`+\n\\[](){}$<>,é",
    "token",
    "ApiKey",
    "ſecret",
    "AKIA",
    "MADEUP00",
    "0123456789ab",
    "a",
    '"""',
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=40))
def test_base_spans_match_regexes_and_lexer_accepts_any_text(fragments):
    text = "".join(fragments)
    spans = find_secret_spans(text)
    assert [span[:3] for span in spans if span[0] in BASE_KINDS] == find_regex_spans(
        text
    )
    assert all(
        0 <= start < end <= len(text) and 0.5 <= score <= 1
        for _, start, end, score in spans
    )


@pytest.mark.parametrize(
    "text, found",
    [
        ('dbPwd := "made up !pw"', [("literal", "made up !pw")]),
        ('signing_key: str = "n0t-a-real-k3y"', [("literal", "n0t-a-real-k3y")]),
        (
            '{"user": "kim-lee", "client.credential": "t0p!fake"}',
            [("literal", "t0p!fake")],
        ),
        ("$config['pwd'] => 'it\\'s fake'", [("literal", "it\\'s fake")]),
        ("export DB_PASSPHRASE=f@ke#1234 && run", [("literal", "f@ke#1234")]),
        ("db:\n  pwd: f@ke1234  # local\n  host: example", [("literal", "f@ke1234")]),
        ("<db><passphrase>f@ke 1234</passphrase></db>", [("literal", "f@ke 1234")]),
        ('PRIVATE_KEY = """made\nup"""', [("literal", "made\nup")]),
        (
            'a = "fa!"\nb = a + "ke#"\npwd = b +\n  "9"',
            [("constant", "fa!"), ("constant", "ke#"), ("literal", "9")],
        ),
        ('SEED=n0t!real\nDB_PWD="${SEED}"', [("constant", "n0t!real")]),
        ('a = "n0t!real"\na = input()\npwd = a', []),
        ('pwd = load("settings")\npwd = settings.value\npwd = "${FROM_OUTSIDE}"', []),
        (
            'pwd_file = "/etc/some/file"\npublic_key = "n0t-a-real-k3y-n0t-a-real-k3y"\ntokenizer = "byte pairs"',
            [],
        ),
        (
            'pwd = "<your password>"; pwd = "********"; pwd = "changeme"; if pwd == "n0t!real"',
            [],
        ),
        ("The secret: nobody knows what it's for.", []),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, found):
    assert [
        (kind, text[start:end])
        for kind, start, end, _ in find_secret_spans(text)
        if kind not in BASE_KINDS
    ] == found


def test_weaker_name_or_value_scores_lower():
    texts = [
        'pwd = "n0t-a-real-k3y-XYZ"',
        'pwd = "abc!bc"',
        'pass = "n0t-a-real-k3y-XYZ"',
    ]
    top_score, *other_scores = (find_secret_spans(text)[0][3] for text in texts)
    assert all(score < top_score for score in other_scores)


def test_repeated_concatenation_avoids_exponential_growth():
    text = 'a = "f@k"\n' + "a = a + a\npwd = a\n" * 5000
    assert [span[:3] for span in find_secret_spans(text)] == [("constant", 5, 8)]


def test_secrets_report_matches_regexes_on_sample_corpus(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.secrets_report(spark, medium_dir))
    assert len(rows) == len(docs) and any(row["n_assign"] for row in rows)
    for row in rows:
        spans = find_regex_spans(docs[row["doc_id"]]["text"])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row["spans"].split(",")) and bool(expected) == bool(
            row["spans"]
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )


def test_masks_secrets_at_end_of_long_text(spark):
    filler = "wörd " * 100_000
    docs = make_documents(
        spark,
        [
            filler + secret
            for secret in ("AKIA" + "MADEUP00" * 2, "0123456789ab" * 2, 'pwd="f@ke 12"')
        ],
    )
    suffixes = [
        row["text"].removeprefix(filler) for row in collect_dicts(mask_secrets(docs))
    ]
    assert suffixes == ["[ACCESS]", "[HEX]", 'pwd="[LITERAL]"']


def test_edge_case_rows_without_secrets_are_unchanged(spark):
    docs = make_edge_case_documents(spark, "spans")
    assert collect_dicts(mask_secrets(docs)) == collect_dicts(docs)
    assert [row["spans"] for row in collect_dicts(find_secrets(docs))] == [
        []
    ] * docs.count()
    assert collect_dicts(find_secrets(make_documents(spark, []))) == []

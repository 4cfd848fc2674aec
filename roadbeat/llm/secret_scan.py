"""Detect and mask secrets based on the variable names they are assigned to, without a shuffle.

The lexer parses a text into (name, operands) pairs. Constants are propagated between variables, including through
concatenation and interpolation. Each value is scored by the sensitivity of its target name and its estimated entropy.
The literals that make up a high-scoring value are reported as ``literal`` if they appear directly in the assignment,
or as ``constant`` if they are propagated from other variables. The base kinds are patterns flagged in any context.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.assignments import OPERATOR_PATTERN, Token, parse_assignments
from roadbeat.llm.columns import map_in_batches, sanitize_text
from roadbeat.llm.spans import mask_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "constant")
MIN_SCORE = 0.5
MIN_LENGTH = 6

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A text that matches none of these patterns cannot produce a span.
_PREFILTER_PATTERN = "|".join([OPERATOR_PATTERN, _ACCESS.pattern, _HEX.pattern])

# Confidence that a variable holds a secret, keyed by a word or a pair of adjacent words in its name.
_SENSITIVITY = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        0.9,
    ),
    **dict.fromkeys(
        ["auth", "authorization", "bearer", "pass", "connectionstring", "dsn"], 0.7
    ),
    **dict.fromkeys(["key", "salt", "cookie"], 0.52),
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_TERMS = frozenset(
    "count dir endpoint env field file format header hint label length message method name path pattern policy prompt "
    "size timeout ttl type uri url".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"<.*>|(?:your|example|dummy|insert)[ _-].*|change_?me|placeholder|redacted|required|optional|undefined|disabled",
    re.I | re.S,
)
_INTERPOLATION = re.compile(r"\$?\{\{? ?([\w.]+) ?\}?\}|\$([A-Za-z_]\w*)")
_VARIABLE = re.compile(r"[A-Za-z]+(?:[._][A-Za-z]+)+|\$[A-Za-z_]\w*")
_STRONG_BITS = 96


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column with the secrets in each row's full ``text``, sorted by start, then by ``KINDS`` order.

    Each span has a ``score`` from ``min_score`` to 1. Null and empty texts have no spans. All rows are kept, including
    duplicates, and an existing ``spans`` column is replaced.
    """
    span_type = pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("score", pa.float64()),
        ]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_all(texts, min_score)], pa.list_(span_type)
        )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(
        "spans", map_in_batches(sanitize_text(), lambda: scan_batch, return_type)
    )


def mask_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace secrets in ``text`` with masks such as ``[LITERAL]``, preserving all other content and null texts."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and mask_spans(text, spans)
                for text, spans in _scan_all(texts, min_score)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", map_in_batches(F.make_valid_utf8("text"), lambda: mask_batch, "string")
    )


def find_secret_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int, float]]:
    """Return (kind, start, end, score) for each secret in a text."""
    spans = [
        ("assign", *match.span(), 1.0)
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= MIN_LENGTH
    ]
    spans += [("access", *match.span(), 1.0) for match in _ACCESS.finditer(text)]
    spans += [("hex", *match.span(), 1.0) for match in _HEX.finditer(text)]
    constants: dict[str, _Constant] = {}
    for name, operands in parse_assignments(text):
        value = constants[name] = _evaluate(operands, constants)
        if (score := _score_sensitivity(name) * value.strength()) >= min_score:
            spans += value.report(score)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@dataclass
class _Constant:
    """Scoring statistics for a value. Its text is never materialized, since each ``a = a + a`` would double it."""

    length: float = 0.0
    alphabet: set[str] = field(default_factory=set)
    literals: list[Token] = field(default_factory=list)
    sources: list[_Constant] = field(default_factory=list)

    def add_literal(self, token: Token, text: str) -> None:
        if text and not _PLACEHOLDER.fullmatch(text):
            self.length += len(text)
            self.alphabet.update(text)
            self.literals.append(token)

    def add_constant(self, source: _Constant) -> None:
        self.length += source.length
        self.alphabet |= source.alphabet
        self.sources.append(source)

    def strength(self) -> float:
        """Return 0 if the value cannot be a secret, otherwise a score from 0.5 to 1 based on estimated entropy."""
        if self.length < MIN_LENGTH or len(self.alphabet) < 3:
            return 0.0
        return 0.5 + 0.5 * min(
            1.0, self.length * math.log2(len(self.alphabet)) / _STRONG_BITS
        )

    def report(self, score: float) -> Iterator[tuple[str, int, int, float]]:
        """Yield the spans of all literals that contribute to this value and have not been reported yet."""
        stack = [self]
        while stack:
            value = stack.pop()
            kind = "literal" if value is self else "constant"
            yield from (
                (kind, literal.start, literal.end, score) for literal in value.literals
            )
            stack += value.sources
            value.literals, value.sources = [], []


def _evaluate(operands: list[Token], constants: dict[str, _Constant]) -> _Constant:
    """Evaluate the concatenated operands. Return an empty value if any part is known only at runtime."""
    value = _Constant()
    for operand in operands:
        if operand.kind != "string" and (name := operand.text.lstrip("$")) in constants:
            value.add_constant(constants[name])
            continue
        if operand.kind == "word" or (
            operand.kind == "bare" and _VARIABLE.fullmatch(operand.text)
        ):
            return _Constant()
        parts, cursor = [], 0
        for match in _INTERPOLATION.finditer(operand.text):
            if (name := match[1] or match[2]) in constants:
                value.add_constant(constants[name])
                parts.append(operand.text[cursor : match.start()])
                cursor = match.end()
            elif match[1] or match[0] == operand.text:
                return _Constant()
        value.add_literal(operand, "".join([*parts, operand.text[cursor:]]))
    return value


def _score_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_TERMS or "public" in words:
        return 0.0
    return max(
        _SENSITIVITY.get(term, 0.0)
        for term in [*words, *map("".join, zip(words, words[1:]))]
    )


def _scan_all(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[str | None, list[tuple]]]:
    for text, is_candidate in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist(),
    ):
        yield text, find_secret_spans(text, min_score) if is_candidate else []

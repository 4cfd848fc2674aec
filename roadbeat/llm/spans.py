"""Text span utilities. A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share the first mask."""
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a checksum of the base spans for comparing scans, and all spans serialized."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize(selected_spans: Column) -> Column:
        formatted = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]

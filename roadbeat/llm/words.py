"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(non_empty).dictionary_encode()
    return TokenizedBatch(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = mix64(rolling_hashes[ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    first_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[first_indices], first_indices.searchsorted(offsets)

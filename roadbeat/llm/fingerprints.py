"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010). No shuffle is needed.

A document is a bag of ASCII-lowercased words, where a word with count n has weight 1 + ln n. Each sample selects a
word and a quantized level below its weight, using gamma and uniform draws seeded only by the word. The collision
probability of two documents equals their generalized Jaccard similarity: the sum of the minimum weights divided by
the sum of the maximum weights. Samples are hashed to 16 bits, which adds at most 1 in 65,535 to that probability.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    offsets_to_row_indices,
    run_offsets,
    mix64,
)
from roadbeat.llm.columns import map_in_batches, sanitize_text
from roadbeat.llm.words import split_words

NUM_SAMPLES = 64


def add_fingerprints(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``. No rows are dropped."""
    return docs.withColumn("fingerprint", fingerprint("text", samples))


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return a deterministic fingerprint with four hex digits per sample. Only null and blank texts are all zeros."""
    return F.lower(
        F.hex(
            map_in_batches(
                sanitize_text(text),
                lambda: partial(signatures, samples=samples),
                "binary",
            )
        )
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left_samples, right_samples = (
        F.regexp_extract_all(column, F.lit("...."), 0) for column in (left, right)
    )
    matches = F.filter(
        F.zip_with(left_samples, right_samples, lambda x, y: x == y),
        lambda is_match: is_match,
    )
    return F.size(matches) * 4 / F.length(left)


def signatures(texts: pa.Array, samples: int) -> pa.Array:
    """Compute the weighted MinHash signature of each text, with two bytes per sample."""
    words = split_words(texts)
    doc_word_pairs, counts = np.unique(
        offsets_to_row_indices(words.offsets) << 32 | words.codes, return_counts=True
    )
    doc_starts = run_offsets(doc_word_pairs >> 32)[:-1]
    # A term is a (word, count) pair. Its random draws are shared by all texts that contain it.
    terms, term_indices = np.unique(
        counts << 32 | doc_word_pairs & 0xFFFFFFFF, return_inverse=True
    )
    seeds = words.hashes()[terms & 0xFFFFFFFF]
    log_weights = np.log1p(np.log(terms >> 32)).astype(np.float32)

    signature_matrix = np.zeros((len(texts), samples), ">u2")
    salts = (
        np.arange(1, 3 * samples + 1, dtype=np.uint64).reshape(samples, 3, 1)
        * GOLDEN_GAMMA
    )
    for sample, sample_salts in enumerate(salts):
        min_hashes = np.minimum.reduceat(
            _weighted_minhash_values(seeds, sample_salts, log_weights)[term_indices],
            doc_starts,
        )
        signature_matrix[doc_word_pairs[doc_starts] >> 32, sample] = mix64(
            min_hashes & np.uint64(0xFFFFFFFF)
        ) % np.uint64(0xFFFF) + np.uint64(1)
    return binary_array(
        signature_matrix.view(np.uint8).ravel(), np.arange(len(texts) + 1) * 2 * samples
    )


def _weighted_minhash_values(
    seeds: np.ndarray, salts: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Hash each term for one sample. The caller takes the minimum, whose low 32 bits identify the word and level."""
    random_bits = [
        bits
        for salt in salts
        for bits in mix64(seeds + salt).view(np.uint32).reshape(-1, 2).T
    ]
    uniform = [
        ((bits >> 9).astype(np.float32) + 0.5) * 2.0**-23 for bits in random_bits[:5]
    ]
    rate = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    shift = uniform[4]
    level = np.floor(log_weights / rate + shift)
    sort_key = scale * np.exp(rate * (shift - level - 1))
    # Positive floats have the same sort order as their bit patterns.
    return sort_key.view(np.uint32).astype(np.uint64) << np.uint64(32) | random_bits[
        5
    ] + level.astype(np.uint32)

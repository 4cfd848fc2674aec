"""Compute the document frequency of each shingle across the corpus, shuffling about 5 bytes per shingle.

Shingles are keyed by the leading bits of their hash. The top bits of the key select a bucket, and only the next 32
are shuffled, packed into one row per batch and bucket. Key collisions can overestimate a frequency but never
underestimate it. Keys are pre-aggregated per batch, so a very common shingle does not skew its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    binary_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    list_array,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from roadbeat.llm.words import shingle_sets
from roadbeat.sources.storage import stage

SHINGLES_PER_BUCKET = 1_500_000

# Keys that occur once in a batch are grouped by document, with run-length encoded ids. Repeated keys carry counts.
_BUCKET_CHUNK_SCHEMA = "bucket bigint, single binary, owners array<bigint>, owned array<int>, repeated binary, repeats array<int>"


class ShingleCounts(NamedTuple):
    """``shared`` holds the ``frequency`` of each repeated ``key``; ``unique`` counts the other keys per document."""

    shared: DataFrame
    unique: DataFrame
    bucket_bits: int

    def key(self, shingle: Column | str) -> Column:
        return F.shiftrightunsigned(shingle, 32 - self.bucket_bits)


def count_shingles(
    docs: DataFrame, width: int, estimated_shingles: int
) -> ShingleCounts:
    """Count the shingles in ``docs`` (``doc_id``, ``text``). ``estimated_shingles`` determines the bucket count."""
    min_buckets = max(
        estimated_shingles // SHINGLES_PER_BUCKET,
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    bits = min_buckets.bit_length()
    counts_df = stage(
        docs.mapInArrow(
            partial(_bucket_shingles, width=width, bits=bits), _BUCKET_CHUNK_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_count_bucket, "of_document boolean, id bigint, count bigint")
        .groupBy("of_document", "id")
        .agg(F.sum("count").alias("count")),
        "shingle-counts",
    )
    return ShingleCounts(
        counts_df.filter(~F.col("of_document")).select(
            F.col("id").alias("key"), F.col("count").alias("frequency")
        ),
        counts_df.filter("of_document").select(
            F.col("id").alias("doc_id"), F.col("count").alias("n_unique")
        ),
        bits,
    )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        keys = (shingles >> np.uint64(32 - bits)).view(np.int64)
        order = np.argsort(keys)
        key_runs = run_offsets(keys[order])
        first_indices = order[key_runs[:-1]]
        counts = np.diff(key_runs).astype(np.int32)
        repeated_keys, single_indices = (
            keys[first_indices[counts > 1]],
            first_indices[counts == 1],
        )
        single_indices = (
            np.sort(keys[single_indices] >> 32 << 32 | single_indices) & 0xFFFFFFFF
        )
        single_keys, row_indices = (
            keys[single_indices],
            offsets_to_row_indices(offsets)[single_indices],
        )
        doc_runs = run_offsets(single_keys >> 32, row_indices)

        buckets = keys[first_indices] >> 32
        buckets = buckets[run_offsets(buckets)[:-1]]
        single_offsets, doc_offsets, repeated_offsets = (
            np.append((key_subset >> 32).searchsorted(buckets), len(key_subset))
            for key_subset in (single_keys, single_keys[doc_runs[:-1]], repeated_keys)
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "single": binary_array(single_keys.astype(np.uint32), single_offsets),
                "owners": list_array(
                    batch["doc_id"].take(row_indices[doc_runs[:-1]]), doc_offsets
                ),
                "owned": list_array(np.diff(doc_runs).astype(np.int32), doc_offsets),
                "repeated": binary_array(
                    repeated_keys.astype(np.uint32), repeated_offsets
                ),
                "repeats": list_array(counts[counts > 1], repeated_offsets),
            }
        )


def _count_bucket(parcels: pa.Table) -> pa.Table:
    single_keys, repeated_keys = (
        flatten_bytes(parcels[name].combine_chunks())[0].view(np.uint32)
        for name in ("single", "repeated")
    )
    doc_ids, run_lengths, repeat_counts = (
        flatten_lists(parcels[name])[0] for name in ("owners", "owned", "repeats")
    )
    entries = np.concatenate([single_keys, repeated_keys]).astype(np.int64) << 31
    entries |= np.arange(len(entries))
    entries.sort()
    keys = entries >> 31
    order = (entries & 0x7FFFFFFF).astype(np.int32)
    key_runs = run_offsets(keys)
    counts = row_sums(
        np.concatenate([np.ones(len(single_keys), np.int32), repeat_counts])[order],
        key_runs,
    )

    doc_indices = np.repeat(np.arange(len(doc_ids), dtype=np.int32), run_lengths)
    n_unique = np.bincount(
        doc_indices[order[key_runs[:-1][counts == 1]]], minlength=len(doc_ids)
    )
    shared_keys = keys[key_runs[:-1][counts > 1]] | parcels["bucket"][0].as_py() << 32
    return pa.table(
        {
            "of_document": np.repeat([True, False], [len(doc_ids), len(shared_keys)]),
            "id": np.concatenate([doc_ids, shared_keys]),
            "count": np.concatenate([n_unique, counts[counts > 1]]),
        }
    )

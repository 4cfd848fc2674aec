"""Compact storage for token ids, compressed with a single Huffman code for the whole corpus.

A token directory contains two datasets. Both are Parquet, so that Spark commits them exactly once on any store.

- ``code`` holds the code length (``bits``) of each ``token_id``, which fully defines a canonical Huffman code.
- ``documents`` has one row per document, in ascending ``doc_id`` order within and across files: ``start`` (its global
  token offset), ``n_tokens``, and the ``checkpoints`` and ``bits`` described in :mod:`roadbeat.llm.huffman`.

Ids are encoded before their only shuffle, so that just the compressed data is shuffled.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    split_batches,
    flatten_lists,
    lengths_to_offsets,
    unpack_int32,
)
from roadbeat.llm.columns import map_in_batches
from roadbeat.llm.huffman import (
    IDS_PER_BLOCK,
    ENCODED_SCHEMA,
    HuffmanCode,
    compute_code_lengths,
)
from roadbeat.llm.id_ranges import IdRanges
from roadbeat.sources.storage import new_temp_path

CODE_SCHEMA = "token_id int, bits int"
DOCUMENTS_SCHEMA = f"doc_id bigint, start bigint, {ENCODED_SCHEMA}"


def write_token_files(
    docs: DataFrame, path: str, max_bits: int = 20, ids_per_file: int = 16_000_000
) -> None:
    """Write ``doc_id`` and ``ids`` to a new token directory at ``path``. Fails if one already exists.

    ``ids`` is an integer array or the output of :func:`pack_ids`; null is written as empty. Code lengths are capped at
    ``max_bits``. All rows are written: null ``doc_id`` values first, and duplicates ordered by their encoded bits.
    """
    spark = docs.sparkSession
    staging_path = new_temp_path(docs.sparkSession, "token-ids")
    ids = (
        F.coalesce("ids", F.lit(b""))
        if dict(docs.dtypes)["ids"] == "binary"
        else pack_ids(F.col("ids"))
    )
    packed_df = docs.select(
        F.col("doc_id").cast("bigint"), ids.alias("ids")
    ).withColumn("size", id_count("ids"))
    packed_df.write.parquet(staging_path, compression="zstd")
    packed_df = spark.read.schema(packed_df.schema).parquet(staging_path)
    # Collect at most 2^max_bits + 1 distinct ids, which is enough to detect and reject an oversized vocabulary.
    counts = (
        packed_df.select("ids")
        .mapInArrow(_count_ids, "token_id int, count bigint")
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .limit((1 << max_bits) + 1)
        .toArrow()
        .sort_by("token_id")
    )
    code_lengths = compute_code_lengths(counts["count"].to_numpy(), max_bits)
    code_df = spark.createDataFrame(
        pa.table({"token_id": counts["token_id"], "bits": code_lengths}), CODE_SCHEMA
    )
    code_df.coalesce(1).write.parquet(posixpath.join(path, "code"))

    code = HuffmanCode(counts["token_id"].to_numpy(), code_lengths)
    files = IdRanges.of(packed_df, F.col("size"), ids_per_file)
    (
        packed_df.select("doc_id", "ids")
        .mapInArrow(
            partial(_encode, code=code, files=files),
            f"file int, doc_id bigint, {ENCODED_SCHEMA}",
        )
        .repartitionById(max(1, len(files.weights)), "file")
        .sortWithinPartitions("doc_id", "bits", "n_tokens")
        .mapInArrow(
            partial(_with_start_offsets, file_starts=lengths_to_offsets(files.weights)),
            DOCUMENTS_SCHEMA,
        )
        .write.parquet(posixpath.join(path, "documents"), compression="none")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and decoded ``ids`` (in :func:`pack_ids` format) for every document at ``path``."""
    return _read_documents(spark, path).select(
        "doc_id", "start", _decode_ids(spark, path).alias("ids")
    )


def read_token_range(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """Read token offsets ``[first, end)`` like :func:`read_token_files`, decoding only the blocks that cover them."""
    start = F.col("start")
    local_start = F.greatest(first - start, F.lit(0))
    local_end = F.least(end - start, "n_tokens")
    first_block = F.floor(local_start / IDS_PER_BLOCK).cast("int")
    return (
        _read_documents(spark, path)
        .filter((start < end) & (local_start < local_end))
        .select(
            "doc_id",
            "bits",
            (start + local_start).alias("start"),
            (local_end - local_start).cast("int").alias("wanted"),
            (local_end - first_block * IDS_PER_BLOCK).alias("n_tokens"),
            F.slice(
                "checkpoints",
                first_block + 1,
                F.ceil(local_end / IDS_PER_BLOCK).cast("int") - first_block,
            ).alias("checkpoints"),
        )
        .select(
            "doc_id",
            "start",
            F.substr(_decode_ids(spark, path), -4 * F.col("wanted")).alias("ids"),
        )
    )


def pack_ids(ids: Column) -> Column:
    """Pack an id array as little-endian 32-bit integers. Null arrays become empty, and null elements are dropped."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        return binary_array(*flatten_lists(id_lists))

    return map_in_batches(
        F.array_compact(ids.cast("array<int>")), lambda: pack_batch, "binary"
    )


def id_count(packed_ids: Column | str) -> Column:
    return F.shiftright(F.length(packed_ids), 2).cast("bigint")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        posixpath.join(path, "documents")
    )


def _decode_ids(spark: SparkSession, path: str) -> Column:
    code_table = (
        spark.read.schema(CODE_SCHEMA).parquet(posixpath.join(path, "code")).toArrow()
    )
    code = HuffmanCode(code_table["token_id"].to_numpy(), code_table["bits"].to_numpy())
    return map_in_batches(
        F.struct("n_tokens", "checkpoints", "bits"),
        lambda: code.decode,
        "binary",
        BATCH_BYTES // 2,
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            unpack_int32(batch["ids"]).values.value_counts().flatten(),
            names=["token_id", "count"],
        )


def _encode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, files: IdRanges
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES // 4):
        encoded = pa.RecordBatch.from_struct_array(code.encode(batch["ids"]))
        yield encoded.add_column(0, "file", files.numbers(batch["doc_id"])).add_column(
            1, "doc_id", batch["doc_id"]
        )


def _with_start_offsets(
    batches: Iterator[pa.RecordBatch], file_starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_batches(batches):
        offsets = tokens_written + lengths_to_offsets(batch["n_tokens"].to_numpy())
        tokens_written = offsets[-1]
        starts = file_starts[batch["file"].to_numpy()] + offsets[:-1]
        yield batch.drop_columns("file").add_column(1, "start", pa.array(starts))

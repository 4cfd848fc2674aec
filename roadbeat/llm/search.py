"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task multiplies one
block by one shard and keeps the top k per query using partial selection. The partial results are then merged by tree
aggregation, so no task sees more than a fixed number of lists per query. Nothing is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    struct_array,
)

MAX_SCORES_PER_BATCH = 1 << 20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# The loss is the bitwise complement of the score, so that lists sort from best to worst.
_TOP_K_SCHEMA = (
    "query_id bigint, shard bigint, best array<struct<loss: bigint, vec_id: bigint>>"
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x of ``embedding`` quantized to floor(scale * x).

    Integer components make scores independent of summation order. Rows are dropped if the id, the embedding or a
    component is null, or a component is not finite.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_components: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output format of :func:`quantize_embeddings`. Self-matches are excluded, and ties go to the
    smaller id. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded, and
    scores are clipped to +/-(2^63 - 1). ``tile_components`` bounds the vector components per block and per shard.
    """
    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    width = max(query_width or 1, candidate_width or 1)
    tile_rows = max(1, tile_components // width)
    n_blocks = max(1, -(-n_queries // tile_rows))
    n_shards = max(
        1,
        -(-n_candidates // tile_rows),
        queries.sparkSession.sparkContext.defaultParallelism // n_blocks,
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, width, k)

    by_block = queries.select(
        "vec_id",
        "vector",
        _hash_bucket(n_blocks).alias("block"),
        _explode_buckets(n_shards).alias("shard"),
    )
    by_shard = candidates.select(
        "vec_id",
        "vector",
        _explode_buckets(n_blocks).alias("block"),
        _hash_bucket(n_shards).alias("shard"),
    )
    tiles = by_block.groupBy("block", "shard").cogroup(
        by_shard.toDF(*by_shard.columns).groupBy("block", "shard")
    )
    top_k_df = tiles.applyInArrow(search_tile, _TOP_K_SCHEMA)
    while n_shards > 1:
        n_shards = -(-n_shards // fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", (F.col("shard") % n_shards).alias("shard")
        ).agg(merged.alias("best"))
    return top_k_df.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        F.bitwise_not("hit.loss").alias("score"),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1)))


def _search_tile(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    (query_ids, queries), (candidate_ids, candidates) = _to_padded_matrix(
        block, width
    ), _to_padded_matrix(shard, width)
    losses, hit_ids = np.zeros(
        (2, len(query_ids), min(k, len(candidate_ids))), np.int64
    )
    if hit_ids.size:
        # Prefer float64: it multiplies fastest and is exact below 2^53.
        score_bound = (
            width
            * np.abs(queries.astype(float)).max()
            * np.abs(candidates.astype(float)).max()
        )
        dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        queries = queries.astype(dtype)
        candidates = candidates.astype(dtype).T
        batch_size = max(1, MAX_SCORES_PER_BATCH // len(candidate_ids))
        for start in range(0, len(query_ids), batch_size):
            rows = slice(start, start + batch_size)
            products = queries[rows] @ candidates
            scores = (
                products.clip(-_HIGHEST, _HIGHEST) if dtype is object else products
            ).astype(np.int64)
            scores[query_ids[rows, None] == candidate_ids] = _LOWEST
            top_indices = _top_k_indices(scores, hit_ids.shape[1])
            losses[rows], hit_ids[rows] = (
                ~np.take_along_axis(scores, top_indices, axis=1),
                candidate_ids[top_indices],
            )
    is_valid = hit_ids != query_ids[:, None]
    top_k = list_array(
        struct_array(loss=losses[is_valid], vec_id=hit_ids[is_valid]),
        lengths_to_offsets(is_valid.sum(axis=1)),
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"][: len(query_ids)],
            "best": top_k,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, best first. Ties go to the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    selected = above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
    columns = np.nonzero(selected)[1].reshape(-1, k)
    order = np.argsort(
        ~np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)


def _to_padded_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their zero-padded vectors."""
    ids, (components, offsets) = table["vec_id"].to_numpy(), flatten_lists(
        table["vector"]
    )
    vectors = np.zeros((len(ids), width), np.int64)
    vectors[np.arange(width) < np.diff(offsets)[:, None]] = components
    distinct_ids, first_indices = np.unique(ids, return_index=True)
    if len(distinct_ids) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        first_indices = order[ids[order].searchsorted(distinct_ids)]
    return distinct_ids, vectors[first_indices]

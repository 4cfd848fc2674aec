"""Exact Jaccard similarity self-join of documents on word shingles, without materializing all pairs in a cluster.

1. Deduplicate identical texts, keeping one representative document for each.
2. Count shingle frequencies to prune documents with too many unique shingles, and sort the remaining documents'
   shingles by ascending frequency. Matching documents must share a shingle in their prefixes (prefix filtering).
3. Select the most typical document in each prefix shingle's posting list as its head. Lists with the same head form a
   neighbourhood, so near-duplicates are compared in a few neighbourhoods instead of hundreds of posting lists.
4. Group documents into a family when they are so similar to their best head (the pivot) that they must match each
   other. Results are derived from the pivot without comparing members, so a large, tight cluster takes linear time. If
   link counts are not needed, each component found by a linear pass becomes a family, which covers loose clusters too.
5. Split each neighbourhood into blocks of bounded size. Each pair of blocks with unresolved candidates is a tile,
   joined in one task by :mod:`roadbeat.llm.set_join`. This is the only step that can be quadratic, and only in the
   number of a cluster's documents that are near the threshold.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.numbers import floor_div
from roadbeat.llm.arrays import list_array
from roadbeat.llm.columns import map_in_batches, sanitize_text
from roadbeat.llm.set_join import TILE_RESULT_SCHEMA, join_tile
from roadbeat.llm.shingle_census import ShingleCounts, count_shingles
from roadbeat.llm.words import shingle_sets
from roadbeat.network.components import connected_components
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import (
    new_temp_path,
    stage,
    stage_and_count,
    write_with_metrics,
)

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Fixed overhead per set, in shingles, which bounds the number of small sets in a block.
_LOAD_PER_SET = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``block_shingles`` limits memory use per task and does not affect the result.
    """

    words: int = 5
    percent: int = 75
    block_shingles: int = 750_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be 1 to 100 percent."
            )


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (the number of matching documents) per ``doc_id``.

    The component id is the smallest id in the connected component. ASCII letters are compared case-insensitively. A
    text shorter than the shingle width has one shingle. Null or blank texts have no shingles and no links. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the text with the smallest SHA-256. Only ``doc_id``
    and ``text`` are read.
    """
    return _run_similarity_join(docs, config, count_links=True)


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Run :func:`jaccard_join` without ``n_links``, avoiding pairwise comparisons within large, loose clusters."""
    return _run_similarity_join(docs, config, count_links=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per component, choosing the smallest ``doc_id``. Rows with a null id are dropped."""
    min_ids = (
        find_duplicate_clusters(docs, config)
        .filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
    )
    canonical_docs = docs.join(
        stage(min_ids, "kept-ids").hint("shuffle_hash"), "doc_id", "semi"
    )
    row = F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns))
    return (
        canonical_docs.groupBy("doc_id")
        .agg(F.min_by(row, _digest(sanitize_text())).alias("row"))
        .select("row.*")
    )


def _run_similarity_join(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    texts = valid_docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    with _shuffle_cleanup(docs.sparkSession):
        doc_stats, n_shingles = _group_exact_duplicates(texts, config)
        shingle_counts = count_shingles(texts, config.words, n_shingles)
        sets = stage(
            _build_candidate_sets(texts, doc_stats, shingle_counts, config),
            "shingle-sets",
        )
        entries = stage(
            _build_prefix_index(sets, shingle_counts, config.percent), "prefixes"
        )
        members = stage(
            _assign_families(
                _select_pivots(entries), sets, config.percent, count_links
            ),
            "families",
        )
        if not count_links:
            members = _merge_families(members, sets, config)
        tile_links = _join_tiles(
            _tiles(members, sets, config.block_shingles), config.percent
        )
        links = stage(tile_links.unionByName(_count_family_links(members)), "links")
        components = connected_components(
            links.groupBy(F.col("doc_id").alias("node")).agg(
                F.sum("n_links").alias("n_links")
            ),
            _build_edges(links, "parent"),
        )
    return join_aggregate(
        doc_stats, components.withColumnRenamed("node", "original"), "original", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "original").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def _group_exact_duplicates(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return each document's set size, canonical id (``original``) and ``copies``, plus the total shingle count."""

    def compute_set_sizes(batch: pa.Array) -> pa.Array:
        return pa.array(np.diff(shingle_sets(batch, config.words)[1]))

    size = map_in_batches(F.col("text"), lambda: compute_set_sizes, "bigint")
    rows = stage(
        texts.select(
            "doc_id", _digest("text").alias("digest"), size.alias("n_shingles")
        ),
        "set-sizes",
    )
    doc_stats = rows.groupBy("doc_id").agg(
        F.min("digest").alias("digest"),
        F.min_by("n_shingles", "digest").alias("n_shingles"),
        F.count("*").alias("rows"),
    )
    duplicate_groups = (
        doc_stats.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    )
    doc_stats = join_aggregate(
        doc_stats, duplicate_groups, "digest", "left"
    ).withColumns(
        {
            "original": F.coalesce("original", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    metric_exprs = {"shingles": F.sum(F.col("n_shingles") * F.col("rows"))}
    doc_stats, metrics = write_with_metrics(
        doc_stats, new_temp_path(texts.sparkSession, "documents"), metric_exprs
    )
    return doc_stats, metrics["shingles"] or 0


def _build_candidate_sets(
    texts: DataFrame,
    doc_stats: DataFrame,
    shingle_counts: ShingleCounts,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the ``shingles`` of canonical documents that overlap the rest of the corpus enough to have a match."""
    size = F.col("n_shingles")
    has_min_overlap = (
        100 * (size - F.coalesce("n_unique", F.lit(0))) >= config.percent * size
    )
    candidates = (
        doc_stats.filter((F.col("doc_id") == F.col("original")) & (size > 0))
        .join(shingle_counts.unique, "doc_id", "left")
        .filter(has_min_overlap | (F.col("rows") > 1))
        .select("doc_id", "n_shingles", "copies")
    )
    shingles = map_in_batches(
        F.col("text"),
        lambda: partial(_build_shingle_lists, width=config.words),
        "array<bigint>",
    )
    return (
        texts.join(stage(candidates, "linkable").hint("shuffle_hash"), "doc_id")
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(F.min_by("text", _digest("text")).alias("text"))
        .select("doc_id", "n_shingles", "copies", shingles.alias("shingles"))
    )


def _build_prefix_index(
    sets: DataFrame, shingle_counts: ShingleCounts, percent: int
) -> DataFrame:
    """Build an inverted index with one row per set, shared prefix shingle and candidate size ``band``.

    The later two sets' first common shingle occurs, the smaller the matching set must be (positional filtering):
    ``reach`` is its maximum size. An entry can belong to the smaller set of a pair only if ``reach`` is at least its
    own set size, so only those entries have an ``indexed_size``.
    """
    size = F.col("n_shingles")
    shared = F.col("shared")
    sorted_sets = (
        sets.select(
            "doc_id", "n_shingles", "copies", F.explode("shingles").alias("shingle")
        )
        .join(
            shingle_counts.shared.hint("shuffle_hash"),
            shingle_counts.key("shingle") == F.col("key"),
        )
        .filter(F.col("frequency") > F.col("copies"))
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
                "shingle"
            ].alias("shared"),
            F.sum(1 - F.col("copies") / F.col("frequency")).alias("commonness"),
        )
    )
    min_size = _ceil_div(percent * size, 100)
    max_size = F.col("reach")
    prefix = F.slice(
        shared, 1, F.greatest(F.size(shared) - min_size + 1, F.lit(0)).cast("int")
    )
    return (
        sorted_sets.select(
            "doc_id",
            "n_shingles",
            (1 - F.col("commonness") / size).cast("float").alias("oddness"),
            F.size(shared).cast("bigint").alias("n_shared"),
            F.posexplode(prefix).alias("place", "shingle"),
        )
        .withColumn(
            "reach",
            floor_div((F.col("n_shared") - F.col("place")) * (100 + percent), percent)
            - size,
        )
        .withColumn(
            "band",
            F.explode(F.sequence(_band(min_size), _band(F.least(max_size, size)))),
        )
        .withColumn(
            "indexed_size",
            F.when((F.col("band") == _band(size)) & (max_size >= size), size),
        )
        .select("shingle", "band", "doc_id", "oddness", "reach", "indexed_size")
    )


def _select_pivots(entries: DataFrame) -> DataFrame:
    """For each set, return the ``heads`` of the posting lists where it may match, and the best head as ``pivot``."""
    head = F.col("head")
    posting_lists = (
        entries.groupBy("shingle", "band")
        .agg(
            F.min(
                F.when(F.col("indexed_size").isNotNull(), F.struct("oddness", "doc_id"))
            ).alias("head"),
            F.when(F.count("*") > 1, F.min("indexed_size")).alias("smallest"),
        )
        .dropna()
    )
    return (
        join_aggregate(
            entries.select("shingle", "band", "doc_id", "reach"),
            posting_lists,
            ["shingle", "band"],
        )
        .filter(F.col("reach") >= F.col("smallest"))
        .select(
            "doc_id", head["oddness"].alias("oddness"), head["doc_id"].alias("head")
        )
        .distinct()
        .groupBy("doc_id")
        .agg(
            F.collect_list(head).alias("heads"),
            F.min_by(head, F.struct("oddness", "head")).alias("pivot"),
        )
    )


def _assign_families(
    doc_pivots: DataFrame, sets: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Assign each set to its pivot's ``family`` if they are similar enough, and otherwise to its own.

    The overlap of two sets includes every pivot shingle that both contain. When counting links, each member may differ
    from the pivot by only half of what the threshold allows, which guarantees that any two members match.
    """
    pivots = sets.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")
    )
    size = F.col("n_shingles")
    pivot_size = F.size("pivot_shingles")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    if count_links:
        is_similar = (100 + percent) * (2 * overlap - pivot_size) >= 2 * percent * size
    else:
        is_similar = (100 + percent) * overlap >= percent * (size + pivot_size)
    family = (
        F.when(is_similar, F.col("pivot")).otherwise(F.col("doc_id")).alias("family")
    )
    joined = doc_pivots.join(sets, "doc_id").join(pivots, "pivot")
    return joined.select("doc_id", "n_shingles", "copies", "heads", "pivot", family)


def _merge_families(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Hash-partition large groups into blocks, self-join each block, and merge each connected component into a family.

    This takes linear time. A set stays separate only if it matches nothing in a whole random block of its group.
    """
    n_blocks = _ceil_div(
        F.sum(_set_load(config.block_shingles)), config.block_shingles
    ).alias("blocks")
    groups = members.groupBy("pivot").agg(
        n_blocks, (F.min("family") < F.max("family")).alias("is_mixed")
    )
    groups, n_groups = stage_and_count(
        groups.filter("is_mixed AND blocks > 1"), "large-groups"
    )
    if not n_groups:
        return members
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tiles = (
        members.join(groups, "pivot")
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumns(dict.fromkeys(["block", "low_block", "high_block"], block))
        .withColumns(
            {"head": F.col("pivot"), "earlier_heads": F.array().cast("array<bigint>")}
        )
    )
    edges = _build_edges(
        stage(_join_tiles(tiles, config.percent), "block-links"), "parent"
    ).union(_build_edges(members, "family"))
    merged = connected_components(
        members.withColumnRenamed("doc_id", "node").drop("family"), edges
    )
    return stage(
        merged.withColumnsRenamed({"node": "doc_id", "component": "family"}),
        "merged-families",
    )


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    by_tile = tiles.groupBy("head", "low_block", "high_block")
    return by_tile.applyInArrow(
        lambda tile: join_tile(tile, percent), TILE_RESULT_SCHEMA
    )


def _count_family_links(members: DataFrame) -> DataFrame:
    family_sizes = members.groupBy("family").agg(F.sum("copies").alias("documents"))
    return join_aggregate(members, family_sizes, "family").select(
        "doc_id",
        F.col("family").alias("parent"),
        (F.col("documents") - F.col("copies")).alias("n_links"),
    )


def _tiles(members: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each set to every tile it belongs to.

    The last blocks of a neighbourhood contain only its largest family, so they are not paired with each other.
    """
    memberships = members.withColumn("head", F.explode("heads"))
    layouts = (
        memberships.groupBy("head", "family")
        .agg(F.sum(_set_load(block_shingles)).alias("load"))
        .groupBy("head")
        .agg(
            F.max_by("family", F.struct("load", "family")).alias("largest_family"),
            _ceil_div(F.sum("load"), block_shingles).alias("blocks"),
            _ceil_div(F.sum("load") - F.max("load"), block_shingles).alias(
                "mixed_blocks"
            ),
        )
        .filter(F.col("mixed_blocks") > 0)
    )
    block = F.col("block")
    n_blocks = F.col("blocks")
    n_mixed = F.col("mixed_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("family") == F.col("largest_family")
    tail_block = n_mixed - 1 + F.pmod(doc_hash, n_blocks - n_mixed + 1)
    return (
        join_aggregate(memberships, layouts, "head")
        .withColumn(
            "block", F.when(in_largest, tail_block).otherwise(F.pmod(doc_hash, n_mixed))
        )
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(block < n_mixed, n_blocks).otherwise(n_mixed) - 1
                )
            ),
        )
        .select(
            *("head", "doc_id", "n_shingles", "copies", "family", "block", "shingles"),
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            F.filter("heads", lambda head: head < F.col("head")).alias("earlier_heads"),
        )
    )


def _set_load(block_shingles: int) -> Column:
    return F.least(F.col("n_shingles") + _LOAD_PER_SET, F.lit(block_shingles))


def _build_edges(rows: DataFrame, target: str) -> DataFrame:
    return rows.select(F.col("doc_id").alias("src"), F.col(target).alias("dst"))


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    return list_array(shingles.view(np.int64), offsets)


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return floor_div(numerator + (denominator - 1), denominator)


def _band(size: Column) -> Column:
    return F.length(F.bin(size))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its table is written, so they do not accumulate on disk."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)

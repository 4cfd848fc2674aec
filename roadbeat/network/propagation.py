"""Propagate values along the links of a graph, one region per task.

Road networks have a large diameter, so one Spark iteration per hop would take thousands of iterations. The links are
therefore partitioned into spatially compact regions of bounded size. A task propagates values through its entire
region, and another iteration is needed only when they cross into a different one.

Seeds have the columns ``layer``, ``search``, ``node`` and ``value``. Each search is independent of the others. Links
have a ``layer`` too, and the searches of one layer use its links and share its tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.network import kernels
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.session import get_fixed_partition_count
from roadbeat.sources.storage import (
    new_temp_path,
    stage,
    stage_and_count,
    write_with_metrics,
)

REGION_SIZE_SETTING = "spark.roadbeat.linksPerRegion"
DEFAULT_REGION_SIZE = 50_000
# Region borders add iterations, so do not split regions below this size just to use idle cores.
_MIN_REGION_SIZE = 1000

_CELL_KEY = ["layer", "search", "node"]
_TASK_KEY = ["layer", "region"]


def with_regions(links: DataFrame, layers: int = 1) -> DataFrame:
    """Range-partition the links by ``map_order`` and stage them with the partition id as ``region``.

    There are enough regions to bound their size, and to give each core a task when ``layers`` layers share them.
    A high-degree junction may span several regions.
    """
    spark = links.sparkSession
    staged, link_count = stage_and_count(links, "links")
    n_by_size = math.ceil(
        link_count / int(spark.conf.get(REGION_SIZE_SETTING, str(DEFAULT_REGION_SIZE)))
    )
    n_by_cores = math.ceil(
        min(
            spark.sparkContext.defaultParallelism / layers,
            link_count / _MIN_REGION_SIZE,
        )
    )
    partitioned = staged.repartitionByRange(
        max(n_by_size, n_by_cores, 1), "map_order", F.xxhash64(*staged.columns)
    )
    return stage(partitioned.withColumn("region", F.spark_partition_id()), "regions")


def map_nodes_to_regions(links: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (``node``, ``region``) pairs with an ``is_border`` flag, and the number of border rows."""
    node_regions = (
        links.select(F.explode(F.array("src", "dst")).alias("node"), "region")
        .distinct()
        .withColumn("is_border", F.count("*").over(Window.partitionBy("node")) > 1)
    )
    path = new_temp_path(links.sparkSession, "places")
    staged, metrics = write_with_metrics(
        node_regions, path, {"borders": F.count_if("is_border")}
    )
    return staged, metrics["borders"]


def pack_regions(links: DataFrame, node_regions: DataFrame) -> tuple[DataFrame, int]:
    """Stage one row per ``region``, which is cheap to send to many tasks, and return the rows and their count.

    Each entry of ``links`` gets ``src_is_border`` and ``dst_is_border`` from :func:`map_nodes_to_regions`.
    """
    for end in ("src", "dst"):
        links = links.join(
            node_regions.withColumnsRenamed(
                {"node": end, "is_border": f"{end}_is_border"}
            ),
            [end, "region"],
        )
    packed = links.groupBy("region").agg(
        F.collect_list(F.struct(*links.drop("region").columns)).alias("links")
    )
    # Parquet is read in batches of thousands of rows, so write each of these large rows to its own file.
    path = new_temp_path(links.sparkSession, "packed-regions")
    packed.write.option("maxRecordsPerFile", 1).parquet(path)
    staged = links.sparkSession.read.schema(packed.schema).parquet(path)
    return staged, staged.count()


def apply_packed_kernel(
    df: DataFrame,
    packed: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run :func:`apply_kernel` on the output of :func:`pack_regions`. The kernel receives one row per link."""

    def unpack_and_apply(rows: pa.Table, region: pa.Table) -> pa.Table:
        return kernel(
            rows, pa.Table.from_struct_array(region["links"].combine_chunks().flatten())
        )

    return apply_kernel(df, packed, keys, unpack_and_apply, schema)


def apply_kernel(
    df: DataFrame,
    links: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``df`` and ``links`` by ``keys`` and apply ``kernel`` to each group."""
    # Tasks have small inputs but are compute-heavy, so fix the partition count to stop Spark coalescing them by size.
    num_partitions = get_fixed_partition_count(df.sparkSession)
    left, right = (
        side.toDF(*side.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for side in (df, links)
    )
    return left.cogroup(right).applyInArrow(kernel, schema)


def as_seeds(
    nodes: DataFrame, value: Column, layer: Column | int = 0, search: Column | int = 0
) -> DataFrame:
    """Build one seed per row of ``nodes``. By default, all seeds belong to the same search."""
    key_cols = F.lit(layer).cast("int").alias("layer"), F.lit(search).cast(
        "bigint"
    ).alias("search")
    return nodes.select(*key_cols, "node", value.alias("value"))


def least_values(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum of seed value plus path ``cost`` for each search and reachable node.

    Values and costs must be integers, and costs must be non-negative.
    """
    links = links.select(*_TASK_KEY, "src", "dst", F.col("cost").cast("bigint"))
    candidates = _propagate(seeds, links, "bigint", kernels.relax_region, _merge_min)
    return candidates.groupBy(*_CELL_KEY).agg(F.min("value").alias("value"))


def nearest_origins(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and path ``cost``. Ties go to the smallest origin."""
    seeds = as_seeds(origins, F.struct(F.lit(0), "node"))
    links = links.select(
        F.lit(0).alias("layer"), "region", "src", "dst", F.col("cost").cast("bigint")
    )
    candidates = _propagate(
        seeds,
        links,
        "struct<cost: bigint, origin: bigint>",
        kernels.claim_region,
        _merge_min,
    )
    return (
        candidates.groupBy("node")
        .agg(F.min("value").alias("value"))
        .select("node", "value.*")
    )


def shortest_path_links(links: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the links that lie on a shortest path according to ``distances``, per ``layer`` and ``search``."""
    src_distances = distances.withColumnsRenamed({"node": "src", "value": "departure"})
    dst_distances = distances.withColumnsRenamed({"node": "dst", "value": "arrival"})
    return (
        links.join(src_distances, "src")
        .join(dst_distances, ["layer", "search", "dst"])
        .filter(F.col("departure") + F.col("cost") == F.col("arrival"))
        .drop("departure", "arrival")
    )


def path_sums(
    seeds: DataFrame, links: DataFrame, weight: Column | float = 1.0
) -> DataFrame:
    """For each search and node, sum the seed values over all paths from a seed to that node.

    Each link multiplies the propagated value by its ``weight``. Values and weights must be non-negative, and nodes
    that receive nothing are omitted. Every link belongs to one ``search``, and each search's links must form a DAG.
    """

    def merge_sum(held: DataFrame, arrivals: DataFrame) -> DataFrame:
        incoming = arrivals.filter("from_outside").withColumn("news", F.col("value"))
        inflows = incoming.unionByName(held.drop("news"), allowMissingColumns=True)
        return inflows.groupBy(*_CELL_KEY, "region").agg(
            F.sum("value").alias("value"), F.sum("news").alias("news")
        )

    links = links.select(
        *_TASK_KEY, "search", "src", "dst", F.lit(weight).alias("weight")
    )
    inflows = _propagate(seeds, links, "double", kernels.sum_region, merge_sum)
    return inflows.groupBy(*_CELL_KEY).agg(F.sum("value").alias("value"))


def _propagate(
    seeds: DataFrame,
    links: DataFrame,
    value_type: str,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Iterate until the border values converge, then return the seeds and the final kernel output.

    The loop keeps one state table: each region's input values at its seed and border nodes, with the updates it has
    yet to propagate in ``news``. ``merge`` updates that state with the values that have just reached the borders.
    """
    schema = f"layer int, region int, search bigint, node bigint, value {value_type}"

    def run_kernel(inputs: DataFrame) -> DataFrame:
        active_links = links.join(
            inputs.select(*_TASK_KEY).distinct(), _TASK_KEY, "left_semi"
        )
        return apply_kernel(
            inputs.select(*_CELL_KEY, "region", "value"),
            active_links,
            _TASK_KEY,
            kernel,
            schema,
        )

    node_regions, n_pending = map_nodes_to_regions(links)
    borders = node_regions.filter("is_border").select(
        "node", F.col("region").alias("onward")
    )
    seeds = seeds.select(*_CELL_KEY, F.col("value").cast(value_type))
    state = seeds.join(node_regions, "node").withColumn("news", F.col("value"))
    checkpointer = IterationCheckpointer(seeds.sparkSession)
    while n_pending:
        reached = run_kernel(
            state.filter(F.col("news").isNotNull()).withColumn("value", F.col("news"))
        )
        arrivals = reached.join(borders, "node").withColumns(
            {
                "region": F.col("onward"),
                "from_outside": F.col("onward") != F.col("region"),
            }
        )
        state, n_pending = checkpointer.save(merge(state, arrivals), F.count("news"))
    return seeds.unionByName(run_kernel(state).drop("region"))


def _merge_min(held: DataFrame, arrivals: DataFrame) -> DataFrame:
    min_value = F.min("value")
    region_min = F.min(F.when(~F.col("from_outside"), F.col("value")))
    candidates = arrivals.unionByName(
        held.withColumn("from_outside", F.lit(False)), allowMissingColumns=True
    )
    improved_value = F.when(~min_value.eqNullSafe(region_min), min_value)
    return candidates.groupBy(*_CELL_KEY, "region").agg(
        min_value.alias("value"), improved_value.alias("news")
    )

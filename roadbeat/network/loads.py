"""Compute link loads by routing demand from each origin to every node along shortest paths.

Materializing every (search, node) pair would take thousands of times the size of the network. Instead, only values
that cross a region border are stored, and each task recomputes the rest for its region whenever it receives updates.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.network import path_kernels
from roadbeat.network.propagation import (
    apply_packed_kernel,
    pack_regions,
    map_nodes_to_regions,
)
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.sources.storage import new_temp_path, stage, stage_and_count, write_table

_SEARCHES_PER_TASK = 256

_TASK_KEY = ["layer", "region"]
_VISIT_KEY = ["search", *_TASK_KEY]
_ENTRY_SCHEMA = (
    "layer int, region int, search bigint, node bigint, cost bigint, value double"
)


def link_loads(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Return the total ``load`` per ``segment_id``, omitting segments with no load.

    Each origin ``node`` sends its ``weight`` to every other reachable node, split evenly across all shortest paths.
    ``links`` must have a ``region`` and a positive integer ``cost``.
    """
    node_regions, n_borders = map_nodes_to_regions(links)
    borders = stage(
        node_regions.filter("is_border").select(
            "node", F.col("region").alias("onward")
        ),
        "borders",
    )
    links, n_regions = pack_regions(
        links.select("region", "segment_id", "src", "dst", "cost"), node_regions
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_layers = math.ceil(
        max(origins.count() / _SEARCHES_PER_TASK, parallelism / max(n_regions, 1))
    )

    search_columns = {
        "search": F.col("node"),
        "layer": F.pmod(F.hash("node"), F.lit(n_layers)),
    }
    entries = origins.join(node_regions, "node").withColumns(search_columns)
    entries = entries.select(
        *_VISIT_KEY,
        "node",
        F.lit(0).cast("bigint").alias("cost"),
        F.lit(1.0).alias("value"),
    )
    entries = stage(
        _find_least_cost_entries(entries, links, borders) if n_borders else entries,
        "entries",
    )

    weights = origins.select(
        F.col("node").alias("search"), F.col("weight").cast("double").alias("value")
    )
    demand = entries.select(*_VISIT_KEY).distinct().join(weights, "search")
    return (
        _backpropagate_demand(demand, entries, links, borders)
        .groupBy("segment_id")
        .agg(F.sum("load").alias("load"))
    )


def _find_least_cost_entries(
    updates: DataFrame, links: DataFrame, borders: DataFrame
) -> DataFrame:
    """Return the nodes where each search's shortest paths enter each region, with their cost and path count."""
    spark = updates.sparkSession
    base_path = new_temp_path(updates.sparkSession, "offers")
    for iteration in count():
        updates = write_table(
            updates.withColumn("pass_no", F.lit(iteration)),
            posixpath.join(base_path, str(iteration)),
        )
        candidates = (
            spark.read.schema(updates.schema)
            .option("recursiveFileLookup", True)
            .parquet(base_path)
        )
        active_keys, n_active = stage_and_count(
            updates.select(*_VISIT_KEY).distinct(), "visits"
        )
        if not n_active:
            break
        kernel_input = candidates.join(active_keys, _VISIT_KEY, "left_semi").withColumn(
            "is_new", F.col("pass_no") == iteration
        )
        updates = _propagate_across_borders(
            _run_region_kernel(
                kernel_input.drop("pass_no"),
                active_keys,
                links,
                path_kernels.count_paths,
                _ENTRY_SCHEMA,
            ),
            borders,
        )
    return (
        candidates.withColumn(
            "rank", F.rank().over(Window.partitionBy("node", "search").orderBy("cost"))
        )
        .filter(F.col("rank") == 1)
        .groupBy(*_VISIT_KEY, "node", "cost")
        .agg(F.sum("value").alias("value"))
    )


def _backpropagate_demand(
    demand: DataFrame, entries: DataFrame, links: DataFrame, borders: DataFrame
) -> DataFrame:
    """Propagate demand back to the origins and return the partial link loads from every iteration."""
    spark = demand.sparkSession
    schema = f"{_ENTRY_SCHEMA}, segment_id bigint"
    checkpointer = IterationCheckpointer(spark)
    path = new_temp_path(spark, "loads")
    while True:
        active_keys = stage(demand.select(*_VISIT_KEY).distinct(), "visits")
        kernel_input = entries.join(active_keys, _VISIT_KEY, "left_semi").unionByName(
            demand, allowMissingColumns=True
        )
        results, n_border_rows = checkpointer.save(
            _run_region_kernel(
                kernel_input, active_keys, links, path_kernels.load_links, schema
            ),
            F.count("node"),
        )
        loads = (
            results.filter(F.col("node").isNull())
            .groupBy("segment_id")
            .agg(F.sum("value").alias("load"))
        )
        loads.write.parquet(path, "append")
        if not n_border_rows:
            return spark.read.schema(loads.schema).parquet(path)
        demand = _propagate_across_borders(results, borders).drop("cost")


def _run_region_kernel(
    kernel_input: DataFrame,
    active_keys: DataFrame,
    links: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return apply_packed_kernel(
        kernel_input,
        links.join(active_keys.select(*_TASK_KEY).distinct(), "region"),
        _TASK_KEY,
        kernel,
        schema,
    )


def _propagate_across_borders(results: DataFrame, borders: DataFrame) -> DataFrame:
    """Replicate each border node's results to every other region that contains the node."""
    border_rows = results.join(borders, "node").filter(
        F.col("onward") != F.col("region")
    )
    return border_rows.withColumn("region", F.col("onward")).select(
        *_VISIT_KEY, "node", "cost", "value"
    )

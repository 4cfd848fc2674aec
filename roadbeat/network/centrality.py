"""Centrality metrics for road network junctions and segments."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.network import graph
from roadbeat.network.loads import link_loads
from roadbeat.network.propagation import with_regions
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.sources.storage import stage


def page_rank(
    junctions: DataFrame,
    segments: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each junction's in-degree, out-degree and PageRank after a fixed number of iterations.

    Dangling junctions (those with no outgoing links) distribute their score evenly across all junctions. Their total
    score is a scalar, aggregated while the scores are checkpointed.
    """
    links = stage(graph.links_of(junctions, segments).select("src", "dst"), "links")
    n_junctions = max(junctions.count(), 1)
    endpoints = graph.add_reverse_links(links).select(
        F.col("src").alias("junction_id"), "forward"
    )
    scores = (
        endpoints.unionByName(junctions.select("junction_id"), allowMissingColumns=True)
        .groupBy("junction_id")
        .agg(
            F.count_if(~F.col("forward")).alias("in_links"),
            F.count_if("forward").alias("out_links"),
        )
        .withColumn("score", F.lit(1 / n_junctions))
    )
    checkpointer = IterationCheckpointer(junctions.sparkSession)
    for _ in range(iterations):
        scores, dangling_mass = checkpointer.save(
            scores, F.zeroifnull(F.sum(F.when(F.col("out_links") == 0, F.col("score"))))
        )
        contributions = scores.join(
            links.withColumnRenamed("src", "junction_id"), "junction_id"
        ).select(
            F.col("dst").alias("junction_id"),
            (F.col("score") / F.col("out_links")).alias("received"),
        )
        scores = (
            scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("junction_id")
            .agg(
                F.max("in_links").alias("in_links"),
                F.max("out_links").alias("out_links"),
                (
                    (1 - damping + damping * dangling_mass) / n_junctions
                    + damping * F.zeroifnull(F.sum("received"))
                ).alias("score"),
            )
        )
    return scores


@dataclass(frozen=True)
class Tolerance:
    """Error bound of ``absolute + relative * value`` on all links, exceeded with at most ``miss_probability``."""

    absolute: float = 0.03
    relative: float = 0.2
    miss_probability: float = 0.01

    def draws(self, n_links: int) -> int:
        """Return the number of origin samples needed to meet the tolerance on all links, logarithmic in ``n_links``.

        Uses the worst case of Bernstein's inequality for fractions in [0, 1], whose variance is at most their mean.
        """
        rate = 8 * self.absolute * self.relative / (2 + 2 * self.relative / 3) ** 2
        return math.ceil(math.log(2 * max(n_links, 1) / self.miss_probability) / rate)


def betweenness(
    junctions: DataFrame, segments: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Estimate each link's normalized betweenness centrality, weighted by base travel time, within ``tolerance``.

    Uses all shortest paths from randomly sampled origins, following Brandes and Pich (2007). Samples are allocated
    evenly across junctions with randomized rounding, and each origin is weighted by its sample count. For one origin,
    a link's load is the number of shortest paths to its source, times the sum of 1 / (the target's path count) over
    all shortest paths that continue from its destination.
    """
    n_junctions = junctions.count()
    n_samples = tolerance.draws(segments.count())
    sample_weight = F.floor(
        n_samples / max(n_junctions, 1)
        + F.shiftrightunsigned(F.xxhash64("node"), 11) / 2.0**53
    )
    origins = stage(
        graph.nodes_of(junctions)
        .withColumn("weight", sample_weight)
        .filter(F.col("weight") > 0),
        "origins",
    )
    weighted_links = (
        graph.links_of(junctions, segments)
        .withColumnRenamed("base_seconds", "cost")
        .filter(F.col("cost") > 0)
    )
    # The searches already provide enough parallelism to use all cores, so regions only need to fit in memory.
    links = with_regions(
        weighted_links.select("segment_id", "src", "dst", "map_order", "cost"),
        layers=n_samples,
    )
    normalized_load = F.least(
        F.zeroifnull(F.try_divide("load", F.lit(n_samples * (n_junctions - 1.0)))),
        F.lit(1.0),
    )
    return links.join(link_loads(origins, links), "segment_id", "left").select(
        "segment_id", normalized_load.alias("betweenness")
    )

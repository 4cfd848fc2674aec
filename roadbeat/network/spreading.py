"""Impute speed ratios for unpolled segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.areas import with_segment_reading_stats
from roadbeat.functions.geo import z_order
from roadbeat.network.graph import add_reverse_links
from roadbeat.network.propagation import (
    as_seeds,
    least_values,
    shortest_path_links,
    path_sums,
    with_regions,
)
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage


def spread_ratios(valid_readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's ``hops`` from the nearest polled one and its speed ``ratio``; both null if unreachable.

    A polled segment uses its own mean ratio. An unpolled one takes the mean of its neighbours that are one hop nearer.
    Neighbours are aggregated per junction rather than enumerated pairwise. This double-counts neighbours that share
    both junctions, so the aggregate for that junction pair is subtracted.
    """
    endpoints = F.least("from_junction", "to_junction").alias("src"), F.greatest(
        "from_junction", "to_junction"
    ).alias("dst")
    roads = with_segment_reading_stats(segments, valid_readings).select(
        "segment_id", *endpoints, "ratio", z_order("point").alias("map_order")
    )
    roads = with_regions(roads)
    polled = roads.filter(F.col("ratio").isNotNull())
    unpolled = roads.filter(F.col("ratio").isNull()).drop("ratio")

    pair_totals = polled.groupBy("src", "dst").agg(
        F.count("*").alias("twice"), F.sum("ratio").alias("twice_sum")
    )
    endpoint_stats = (
        join_aggregate(
            _explode_endpoints(unpolled),
            _nearest_per_junction(polled, unpolled),
            "node",
            "left",
        )
        .withColumn("side", F.struct("hops", "node", "nearest", "mean"))
        .groupBy("segment_id", "src", "dst")
        .agg(F.min("side").alias("near"), F.max("side").alias("far"))
    )
    near, far = F.col("near"), F.col("far")
    pooled_mean = F.try_divide(
        near["nearest"] * near["mean"]
        + far["nearest"] * far["mean"]
        - F.zeroifnull("twice_sum"),
        near["nearest"] + far["nearest"] - F.zeroifnull("twice"),
    )
    mean = F.when(
        (near["hops"] == far["hops"]) & (near["node"] != far["node"]), pooled_mean
    ).otherwise(near["mean"])
    # Clamp the mean so that floating-point error cannot push it outside the range of the polled ratios.
    min_ratio, max_ratio = polled.agg(F.min("ratio"), F.max("ratio")).first()
    ratio = (
        F.when(mean < F.lit(min_ratio), min_ratio)
        .when(mean > F.lit(max_ratio), max_ratio)
        .otherwise(mean)
    )
    estimated = join_aggregate(
        endpoint_stats, pair_totals, ["src", "dst"], "left"
    ).select(
        "segment_id", (near["hops"] + 1).cast("int").alias("hops"), ratio.alias("ratio")
    )
    return polled.select("segment_id", F.lit(0).alias("hops"), "ratio").unionByName(
        estimated
    )


def _nearest_per_junction(polled: DataFrame, unpolled: DataFrame) -> DataFrame:
    """Return each node's minimum ``hops``, with the count (``nearest``) and ``mean`` ratio of its segments at it.

    A segment that leads away from the polled ones inherits the mean of its source junction. The means are therefore
    weighted path sums and, like the hop counts, propagate through an entire region per iteration.
    """
    sources = (
        _explode_endpoints(polled)
        .groupBy("node")
        .agg(F.count("*").alias("nearest"), F.avg("ratio").alias("mean"))
    )
    links = add_reverse_links(unpolled.select("src", "dst", "region")).withColumn(
        "cost", F.lit(1)
    )
    hops = stage(
        least_values(as_seeds(sources, F.lit(0)), links.withColumn("layer", F.lit(0))),
        "junction-hops",
    )
    dag = shortest_path_links(links, hops)
    dag = stage(
        join_aggregate(
            dag, dag.groupBy("dst").agg(F.count("*").alias("nearest")), "dst"
        ),
        "outward",
    )
    means = path_sums(as_seeds(sources, F.col("mean")), dag, 1 / F.col("nearest"))

    counts = (
        dag.select(F.col("dst").alias("node"), "nearest")
        .distinct()
        .unionByName(sources.drop("mean"))
    )
    return (
        counts.join(hops.select("node", F.col("value").alias("hops")), "node")
        .join(means, "node", "left")
        .select("node", "hops", "nearest", F.zeroifnull("value").alias("mean"))
    )


def _explode_endpoints(roads: DataFrame) -> DataFrame:
    return roads.withColumn("node", F.explode(F.array_distinct(F.array("src", "dst"))))

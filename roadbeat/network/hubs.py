"""Travel time and reachability from service hubs to each junction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import DAY, period_index
from roadbeat.network import graph
from roadbeat.network.components import connected_components
from roadbeat.network.propagation import (
    as_seeds,
    least_values,
    nearest_origins,
    with_regions,
)
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import new_temp_path, stage, write_with_metrics

# Sentinel layer for the network without closures. Other layers are days since the epoch, and this exceeds any date.
_FULL_NETWORK = 2**31 - 1


def nearest_hubs(junctions: DataFrame, timed_links: DataFrame) -> DataFrame:
    """Return each junction's nearest hub and travel time from it, or nulls if unreachable. Ties go to the lowest id."""
    links = with_regions(
        timed_links.select("src", "dst", "map_order", F.col("seconds").alias("cost"))
    )
    nearest = nearest_origins(graph.nodes_of(junctions.filter("is_hub")), links)
    hub_assignments = graph.nodes_of(junctions).join(nearest, "node", "left")
    return hub_assignments.select("node", "origin", "cost").toDF(
        "junction_id", "hub_id", "travel_seconds"
    )


def cut_off_junctions(
    junctions: DataFrame, segments: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return, per UTC day, the junctions normally reachable from a hub that the day's closures make unreachable.

    A single raw closure reading closes a point's links for the whole day. Two-way roads that never close are first
    contracted into blocks. Blocks without a hub are then grouped into connected components (``pocket``), each of which
    is traversed only for the days on which one of its inbound or internal links is closed.
    """
    closures = (
        readings.filter(F.col("road_closure") & F.col("event_time").isNotNull())
        .groupBy(F.trim("point").alias("point"))
        .agg(
            F.collect_set(period_index("event_time", DAY).cast("int")).alias(
                "closed_on"
            )
        )
    )
    links = graph.links_of(junctions, segments).join(closures, "point", "left")
    links = stage(
        links.select("src", "dst", "map_order", "closed_on"), "links-with-closures"
    )
    open_links = links.filter(F.col("closed_on").isNull())
    blocks = stage(
        connected_components(
            graph.nodes_of(junctions), graph.bidirectional_pairs(open_links)
        ),
        "open-blocks",
    )
    hub_blocks = (
        blocks.join(graph.nodes_of(junctions.filter("is_hub")), "node")
        .select("component")
        .distinct()
    )
    disconnected_blocks = _find_disconnected_blocks(
        _links_by_pocket(
            graph.contract_components(links, blocks), stage(hub_blocks, "hub-blocks")
        )
    )
    return (
        join_aggregate(blocks, disconnected_blocks, "component")
        .withColumn("day", F.explode("cut_on"))
        .select(
            F.date_from_unix_date("day").alias("closure_date"),
            F.col("node").alias("junction_id"),
        )
    )


def _links_by_pocket(links: DataFrame, hub_blocks: DataFrame) -> DataFrame:
    """Return links into non-hub blocks, with the destination's component id (``pocket``) and a ``from_hub`` flag."""
    inbound_links = (
        links.join(hub_blocks.toDF("dst"), "dst", "left_anti")
        .join(hub_blocks.toDF("src").withColumn("from_hub", F.lit(True)), "src", "left")
        .fillna(False, ["from_hub"])
    )
    inbound_links = stage(inbound_links, "inward-links")
    labeled_links = connected_components(
        inbound_links.withColumnRenamed("dst", "node"),
        inbound_links.filter(~F.col("from_hub")),
    )
    return stage(
        labeled_links.withColumnsRenamed({"node": "dst", "component": "pocket"}),
        "pocket-links",
    )


def _find_disconnected_blocks(links: DataFrame) -> DataFrame:
    """Return each block (``component``) with the days on which it is unreachable (``cut_on``).

    Only includes normally reachable blocks whose ``pocket`` has closures.
    """
    closures = links.select("pocket", F.explode("closed_on").alias("day"))
    closure_days, metrics = write_with_metrics(
        closures.groupBy("pocket").agg(F.collect_set("day").alias("days")),
        new_temp_path(links.sparkSession, "pocket-days"),
        {"most_days": F.max(F.size("days"))},
    )
    links = links.join(closure_days, "pocket")
    open_days = F.coalesce(F.array_except("days", "closed_on"), "days")
    layer = F.explode(F.array_append(open_days, _FULL_NETWORK)).alias("layer")
    entry_nodes = (
        links.filter("from_hub").select(F.col("dst").alias("node"), layer).distinct()
    )
    internal_links = with_regions(
        links.filter(~F.col("from_hub")), 1 + (metrics["most_days"] or 0)
    )
    seeds = stage(
        as_seeds(entry_nodes, F.lit(0), layer=F.col("layer")), "pocket-entries"
    )
    reachable_blocks = least_values(
        seeds, internal_links.select("*", layer, F.lit(0).alias("cost"))
    )
    return (
        reachable_blocks.groupBy(F.col("node").alias("dst"))
        .agg(F.collect_set("layer").alias("reached_on"))
        .join(links.select("dst", "days").distinct(), "dst")
        .select(
            F.col("dst").alias("component"),
            F.array_except("days", "reached_on").alias("cut_on"),
        )
    )

"""The road network as a graph: junctions are nodes, and segments are directed links from ``src`` to ``dst``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import utc_hour
from roadbeat.functions.geo import z_order
from roadbeat.functions.numbers import floor_div

MORNING_PEAK_HOURS = (7, 8)


def nodes_of(junctions: DataFrame) -> DataFrame:
    """Select the junction ids as a ``node`` column."""
    return junctions.select(F.col("junction_id").alias("node"))


def links_of(junctions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return segments with both endpoints in ``junctions``, adding a Z-order ``map_order`` for spatial locality."""
    links = segments.withColumnsRenamed({"from_junction": "src", "to_junction": "dst"})
    for endpoint in ("src", "dst"):
        links = links.join(
            junctions.select(F.col("junction_id").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    return links.withColumn("map_order", z_order("point"))


def with_peak_travel_time(
    links: DataFrame,
    valid_readings: DataFrame,
    hours: Sequence[int] = MORNING_PEAK_HOURS,
) -> DataFrame:
    """Add ``seconds``: each link's mean travel time while open during the given UTC hours, rounded up.

    Links with no matching readings fall back to their base time. Links with no positive travel time are dropped.
    """
    count = F.count("*")
    observed_times = (
        valid_readings.filter(
            ~F.col("road_closure") & utc_hour("event_time").isin(*hours)
        )
        .groupBy("point")
        .agg(
            floor_div(F.sum("current_travel_time") + count - 1, count).alias(
                "observed_seconds"
            )
        )
    )
    return (
        links.join(observed_times, "point", "left")
        .withColumn("seconds", F.coalesce("observed_seconds", "base_seconds"))
        .filter(F.col("seconds") > 0)
        .drop("observed_seconds")
    )


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return each link twice: the original with ``forward`` true, and its reverse with ``forward`` false."""
    directions = F.array(
        F.struct(F.lit(True).alias("forward"), F.col("src"), F.col("dst")),
        F.struct(
            F.lit(False).alias("forward"),
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
        ),
    )
    return links.select(F.inline(directions), *links.drop("src", "dst").columns)


def contract_components(links: DataFrame, membership: DataFrame) -> DataFrame:
    """Replace link endpoints with their component ids from ``membership``, and drop the resulting self-loops."""
    for endpoint in ("src", "dst"):
        component_lookup = membership.select(F.col("node").alias(endpoint), "component")
        links = (
            links.join(component_lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return links.filter(F.col("src") != F.col("dst"))


def bidirectional_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct node pairs that are linked in both directions, excluding self-loops."""
    return (
        links.select(
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
            (F.col("src") < F.col("dst")).alias("ascends"),
        )
        .groupBy("src", "dst")
        .agg((F.max("ascends") != F.min("ascends")).alias("both"))
        .filter("both")
        .drop("both")
    )

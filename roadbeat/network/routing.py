"""Fastest paths between junctions, for saved routes and for detours around closed roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.network import graph, kernels
from roadbeat.network.propagation import (
    apply_packed_kernel,
    pack_regions,
    map_nodes_to_regions,
    with_regions,
)
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.operators.joins import join_aggregate
from roadbeat.quality.roads import validate_routes
from roadbeat.sources.storage import stage

_SEARCHES_PER_TASK = 256
_MOST_SEARCHES_PER_TASK = 4096
_FIRST_WIDTH = 64.0
# A core settles this many nodes in less time than Spark needs to run an empty iteration.
_STEPS_PER_CORE = 100_000

_TRIP = ["origin_junction", "destination_junction", "at"]
_SEARCH = ["forward", "source", "at"]
# Costs compare by time first and then by the number of links.
_COST = "struct<seconds: bigint, links: int>"
_SHUT = "array<struct<start: bigint, end: bigint>>"
_REACHED = f"forward boolean, source bigint, at bigint, region int, node bigint, cost {_COST}, is_pending boolean"


def fastest_routes(
    routes: DataFrame, junctions: DataFrame, timed_links: DataFrame
) -> DataFrame:
    """Return the minimum time between each route's endpoints and the fewest links achieving it; null if unreachable."""
    trips = routes = routes.withColumn("at", F.lit(0).cast("bigint"))
    for endpoint in _TRIP[:2]:
        trips = trips.join(
            junctions.select(F.col("junction_id").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    costs = least_costs(trips, timed_links.withColumn("shut", F.lit(None).cast(_SHUT)))
    return routes.join(costs, _TRIP, "left").select(
        "route_id",
        F.col("best.seconds").alias("fastest_seconds"),
        F.col("best.links").alias("fewest_segments"),
    )


def detours(
    closures: DataFrame, junctions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Find the fastest detour by base time for each link closure, avoiding all links closed at its start time."""
    links = graph.links_of(junctions, segments)
    interval = F.struct(
        F.unix_micros("closed_from").alias("start"),
        F.unix_micros("last_closed_at").alias("end"),
    )
    endpoints = links.select(
        "point",
        "segment_id",
        F.col("src").alias(_TRIP[0]),
        F.col("dst").alias(_TRIP[1]),
    )
    closed = stage(
        closures.join(endpoints, "point").withColumn(
            "at", F.unix_micros("closed_from")
        ),
        "closed-links",
    )
    closure_intervals = closed.groupBy("segment_id").agg(
        F.sort_array(F.collect_set(interval)).alias("shut")
    )
    usable_links = links.withColumnRenamed("base_seconds", "seconds").filter(
        F.col("seconds") > 0
    )
    return closed.join(
        least_costs(closed, usable_links.join(closure_intervals, "segment_id", "left")),
        _TRIP,
    ).select(
        "first_reading_id",
        "segment_id",
        "closed_from",
        F.col("best.seconds").alias("detour_seconds"),
        F.col("best.links").alias("detour_segments"),
    )


def route_savings(
    routes: DataFrame,
    legs: DataFrame,
    segments: DataFrame,
    junctions: DataFrame,
    timed_links: DataFrame,
) -> DataFrame:
    """Return the travel time, fastest possible time and saving for each drivable route whose legs all have a time."""
    timed_links = stage(
        timed_links.select("segment_id", "src", "dst", "seconds", "map_order"),
        "timed-links",
    )
    route_times = (
        legs.join(timed_links, "segment_id", "left")
        .groupBy("route_id")
        .agg(
            F.when(F.count("seconds") == F.count("*"), F.sum("seconds")).alias(
                "own_seconds"
            )
        )
        .dropna()
    )
    drivable = validate_routes(routes, legs, segments).filter("is_drivable")
    timed_routes = stage(
        routes.join(drivable, "route_id", "left_semi").join(route_times, "route_id"),
        "timed-routes",
    )
    saving = (F.col("own_seconds") - F.col("fastest_seconds")).alias("saving_seconds")
    fastest = fastest_routes(timed_routes, junctions, timed_links)
    return timed_routes.join(fastest, "route_id").select(
        "route_id", "own_seconds", "fastest_seconds", saving
    )


def least_costs(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the shortest-path cost (``best``) of each distinct trip, or null if there is no path.

    A trip cannot use links whose closure intervals (``shut``) contain its timestamp (``at``).

    One search runs forward from each origin and one backward from each destination, shared by all trips with that
    endpoint. An iteration advances them through an entire region. A trip is resolved as soon as either search has no
    pending label that could improve its best cost. A search therefore explores only the area around its endpoints,
    and an unreachable trip ends when either frontier is empty. A search is dropped once all its trips are resolved.

    A search has no upper bound until it reaches its targets, so it would explore its whole region for a target just
    across the border. It therefore pauses when its frontier reaches a width limit, which doubles every iteration.
    However, the explored area grows with the square of that width, and a trip along a border needs an iteration per
    crossing. So while many trips are open, a search that has paused or reached a border only doubles its area.
    """
    trip_checkpointer = IterationCheckpointer(trips.sparkSession)
    label_checkpointer = IterationCheckpointer(trips.sparkSession)
    initial_state = {"best": F.lit(None).cast(_COST), "is_open": F.lit(True)}
    trips, n_open = trip_checkpointer.save(
        trips.select(*_TRIP).distinct().withColumns(initial_state)
    )

    links = with_regions(
        links.select("src", "dst", "seconds", "shut", "map_order"),
        1 + n_open // _SEARCHES_PER_TASK,
    )
    node_regions, _ = map_nodes_to_regions(links)
    links, _ = pack_regions(links.drop("map_order"), node_regions)
    node_regions = node_regions.drop("is_border")

    zero_cost = F.struct(F.lit(0), F.lit(0)).cast(_COST)
    sources = (
        _build_search_targets(trips)
        .select(*_SEARCH, F.col("source").alias("node"))
        .distinct()
    )
    labels = sources.join(node_regions, "node").withColumns(
        {"cost": zero_cost, "is_new": F.lit(True)}
    )
    max_width = _FIRST_WIDTH
    n_cores = trips.sparkSession.sparkContext.defaultParallelism
    while n_open:
        # Every task gets a copy of its region, so use larger tasks once there are enough to occupy all cores.
        batch_size = min(
            max(n_open // n_cores, _SEARCHES_PER_TASK), _MOST_SEARCHES_PER_TASK
        )
        limits = {
            "width": F.lit(max_width),
            "steps": F.lit(max(max_width, n_cores * _STEPS_PER_CORE / n_open)),
        }
        labels, _ = label_checkpointer.save(
            _advance_searches(
                labels,
                _build_search_targets(trips),
                links,
                node_regions,
                limits,
                batch_size,
            )
        )
        trips, n_open = trip_checkpointer.save(
            _resolve_trips(trips, labels), F.count_if("is_open")
        )
        max_width *= 2
    return trips.select(
        *_TRIP,
        F.when(F.col(_TRIP[0]) == F.col(_TRIP[1]), zero_cost)
        .otherwise(F.col("best"))
        .alias("best"),
    )


def _build_search_targets(trips: DataFrame) -> DataFrame:
    """Return a forward and a backward search row for each open trip, with the search's target in ``node``."""
    open_trips = trips.filter("is_open").withColumns(
        {"src": F.col(_TRIP[0]), "dst": F.col(_TRIP[1])}
    )
    return graph.add_reverse_links(open_trips).withColumnsRenamed(
        {"src": "source", "dst": "node"}
    )


def _advance_searches(
    labels: DataFrame,
    goals: DataFrame,
    links: DataFrame,
    node_regions: DataFrame,
    limits: dict[str, Column],
    batch_size: int,
) -> DataFrame:
    """Run one iteration. Labels hold a search's costs at its source, border nodes, targets and paused frontier."""
    visit_key = [*_SEARCH, "region"]
    upper_bound = F.when(F.count("best") == F.count("*"), F.max("best"))
    searches = goals.groupBy(*_SEARCH).agg(
        F.count("*").alias("goals"), upper_bound.alias("bound")
    )
    visits = (
        labels.filter("is_new").select(*visit_key).distinct().join(searches, _SEARCH)
    )
    salt_counts = visits.groupBy("region").agg(
        F.ceil(F.count("*") / batch_size).alias("lanes")
    )
    visits = join_aggregate(visits, salt_counts, "region").withColumn(
        "lane", F.pmod(F.xxhash64(*_SEARCH), F.col("lanes"))
    )

    targets = goals.join(node_regions, "node").select(*visit_key, "node")
    inputs = labels.unionByName(targets, allowMissingColumns=True).join(
        visits, visit_key
    )
    inputs = inputs.withColumns(limits)
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_links = join_aggregate(links, salt_counts, "region").withColumn("lane", salt)
    reached = apply_packed_kernel(
        inputs, salted_links, ["region", "lane"], kernels.search_region, _REACHED
    )
    arrivals = reached.withColumnRenamed("region", "found_in").join(
        node_regions, "node"
    )

    active_labels = labels.join(searches, _SEARCH, "left_semi").withColumn(
        "found_in", F.col("region")
    )
    min_cost = F.min("cost")
    region_min = F.min(F.when(F.col("found_in") == F.col("region"), F.col("cost")))
    pending_min = F.min(
        F.when(
            F.col("is_pending") & (F.col("found_in") == F.col("region")), F.col("cost")
        )
    )
    candidates = arrivals.unionByName(
        active_labels.drop("is_new"), allowMissingColumns=True
    ).groupBy(*visit_key, "node")
    return candidates.agg(
        min_cost.alias("cost"),
        (~min_cost.eqNullSafe(region_min) | min_cost.eqNullSafe(pending_min)).alias(
            "is_new"
        ),
    )


def _resolve_trips(trips: DataFrame, labels: DataFrame) -> DataFrame:
    def can_improve(lower_bound: Column, best_cost: Column) -> Column:
        return F.coalesce(lower_bound < best_cost, lower_bound.isNotNull())

    frontiers = (
        labels.filter("is_new").groupBy(*_SEARCH).agg(F.min("cost").alias("least_news"))
    )
    best_cost = F.min("cost")
    lower_bound = F.when(F.count("least_news") == F.count("*"), F.max("least_news"))
    updated = (
        join_aggregate(_build_search_targets(trips), frontiers, _SEARCH, "left")
        .join(labels, [*_SEARCH, "node"], "left")
        .groupBy(*_TRIP)
        .agg(
            best_cost.alias("best"),
            can_improve(lower_bound, best_cost).alias("is_open"),
        )
    )
    return trips.filter(~F.col("is_open")).unionByName(updated)

"""Corridor detection: contiguous segment sequences shared by multiple saved routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage


def find_shared_corridors(
    legs: DataFrame, min_legs: int = 3, min_routes: int = 3
) -> DataFrame:
    """Find closed contiguous segment sequences of at least ``min_legs`` legs shared by at least ``min_routes`` routes.

    A sequence is closed if no extension has the same routes. Checking one-leg extensions is enough, as any longer one
    contains one. Each occurrence therefore counts toward the sequence and its backward and forward one-leg extensions.
    """
    extensions = F.posexplode(
        F.array(F.lit(0).cast("bigint"), "before", "after")
    ).alias("side", "added")
    is_unextended = F.col("side") == 0
    return (
        _find_corridor_candidates(legs, min_legs, min_routes)
        .select("*", extensions)
        .filter(F.col("added").isNotNull())
        .groupBy("segment_ids", "side", "added", "route_id")
        .agg(F.min("leg_no").alias("leg_no"))
        .groupBy("segment_ids", "side", "added")
        .agg(
            F.count("*").alias("routes"),
            F.min(F.struct("route_id", "leg_no")).alias("first"),
        )
        .groupBy("segment_ids")
        .agg(
            F.min("first").alias("first"),
            F.max("routes").alias("routes"),
            F.max(F.when(is_unextended, 0).otherwise(F.col("routes"))).alias(
                "routes_of_longer"
            ),
        )
        .filter(
            (F.col("routes") >= min_routes)
            & (F.col("routes") > F.col("routes_of_longer"))
        )
        .select(
            F.col("first.route_id").alias("first_route_id"),
            F.col("first.leg_no").cast("int").alias("first_leg_no"),
            F.size("segment_ids").alias("legs"),
            "segment_ids",
            "routes",
        )
    )


def _find_corridor_candidates(
    legs: DataFrame, min_legs: int, min_routes: int
) -> DataFrame:
    """Return every occurrence of a candidate corridor, with the segments ``before`` and ``after`` it.

    Segment n-grams of length ``min_legs`` are counted first to prune the search. A corridor lies within a run of
    frequent n-grams and cannot start with one that is always preceded by the same segment.
    """
    position = F.col("place")
    offset_segments = [
        F.max(F.when(position == offset, F.col("segment_id")))
        for offset in range(-1, min_legs)
    ]
    ngrams = stage(
        legs.filter(F.col("segment_id").isNotNull())
        .withColumn("place", F.explode(F.sequence(F.lit(-1), F.lit(min_legs - 1))))
        .groupBy(
            "route_id", (F.col("leg_no").cast("bigint") - position).alias("leg_no")
        )
        .agg(
            offset_segments[0].alias("before"),
            F.array_compact(F.array(*offset_segments[1:])).alias("opening"),
        )
        .filter(F.size("opening") == min_legs),
        "shortest-stretches",
    )
    has_same_predecessor = (F.count("before") == F.count("*")) & (
        F.min("before") == F.max("before")
    )
    frequent_ngrams = (
        ngrams.groupBy("opening")
        .agg(
            F.count_distinct("route_id").alias("routes"),
            (~has_same_predecessor).alias("may_start"),
        )
        .filter(F.col("routes") >= min_routes)
    )
    run_id = F.col("leg_no") - F.row_number().over(
        Window.partitionBy("route_id").orderBy("leg_no")
    )
    steps = F.col("steps")
    suffix = F.col("rest")
    length = F.col("length")
    next_segments = F.transform(
        F.slice(steps, position + 2, F.size(steps)),
        lambda step: step["opening"][min_legs - 1],
    )
    return (
        join_aggregate(ngrams, frequent_ngrams, "opening")
        .withColumn("run", run_id)
        .groupBy("route_id", "run")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("leg_no", "before", "opening", "may_start"))
            ).alias("steps")
        )
        .select("route_id", steps, F.posexplode(steps).alias("place", "step"))
        .filter("step.may_start")
        .select(
            "route_id",
            "step.leg_no",
            "step.before",
            F.concat("step.opening", next_segments).alias("rest"),
        )
        .withColumn("length", F.explode(F.sequence(F.lit(min_legs), F.size(suffix))))
        .withColumns(
            {"segment_ids": F.slice(suffix, 1, length), "after": F.get(suffix, length)}
        )
    )

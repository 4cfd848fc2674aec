"""Weakly and strongly connected components of a graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.network import graph, kernels
from roadbeat.network.propagation import as_seeds, least_values, with_regions
from roadbeat.operators.iteration import iterate_until_converged
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage

LINKS_PER_MERGE = 1_000_000


def connected_components(
    nodes: DataFrame, links: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Add a ``component`` column holding the smallest ``node`` id in each node's weakly connected component.

    Each task first merges components within its own partition, then the large-star/small-star algorithm of Kiveris
    et al. (2014) combines them. Its iteration count grows with the logarithm of component size, not with diameter.
    """
    merge_partition = partial(kernels.merge_chunks, chunk_size=links_per_merge)
    arcs = links.select("src", "dst").mapInArrow(
        merge_partition, "child bigint, parent bigint"
    )
    stars = iterate_until_converged(stage(arcs, "arcs"), _star_pass).select(
        F.col("child").alias("node"), "parent"
    )
    return (
        nodes.join(stars, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def strong_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component``, identified by its smallest node id.

    Most roads are two-way, so contracting them into blocks first leaves a much smaller graph. Each block gets a random
    priority, and blocks in the same component share the minimum priority of both their ancestors and descendants.
    Links whose endpoints differ in these labels are pruned. A component is resolved once its two labels are equal.
    """
    blocks = stage(
        connected_components(nodes, graph.bidirectional_pairs(links)), "two-way-blocks"
    )
    arcs = (
        graph.contract_components(links, blocks)
        .groupBy("src", "dst")
        .agg(
            F.min("map_order").alias("map_order"),
            F.lit(None).cast("bigint").alias("pivot"),
        )
    )
    cycle_arcs = iterate_until_converged(arcs, _prune_and_label_arcs)
    block_pivots = cycle_arcs.select(
        F.col("src").alias("component"), "pivot"
    ).distinct()
    merged_blocks = join_aggregate(
        block_pivots,
        block_pivots.groupBy("pivot").agg(F.min("component").alias("smallest")),
        "pivot",
    )
    component = F.coalesce("smallest", "component").alias("component")
    return blocks.join(merged_blocks, "component", "left").select("node", component)


def network_pieces(junctions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each junction with the id and size of its weakly connected component."""
    membership = connected_components(
        graph.nodes_of(junctions), graph.links_of(junctions, segments)
    )
    sizes = membership.groupBy("component").agg(F.count("*").alias("component_size"))
    return join_aggregate(membership, sizes, "component").select(
        F.col("node").alias("junction_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def find_sink_components(junctions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each junction's strongly connected component, flagging those with incoming but no outgoing links."""
    links = stage(
        graph.links_of(junctions, segments).select("src", "dst", "map_order"), "links"
    )
    membership = stage(
        strong_components(graph.nodes_of(junctions), links), "strong-groups"
    )
    cross_component_links = graph.add_reverse_links(
        graph.contract_components(links, membership)
    )
    component_stats = (
        membership.select("component", F.lit(None).cast("boolean").alias("leaves"))
        .unionByName(
            cross_component_links.select(
                F.col("src").alias("component"), F.col("forward").alias("leaves")
            )
        )
        .groupBy("component")
        .agg(
            F.count_if(F.col("leaves").isNull()).alias("group_size"),
            F.max("leaves").eqNullSafe(False).alias("is_trap"),
        )
    )
    return join_aggregate(membership, component_stats, "component").select(
        F.col("node").alias("junction_id"),
        F.col("component").alias("group_id"),
        "group_size",
        "is_trap",
    )


def _prune_and_label_arcs(arcs: DataFrame) -> DataFrame:
    """Drop arcs shown to be on no cycle and set ``pivot`` on arcs of resolved components, leaving the rest null."""
    unresolved_arcs = with_regions(
        arcs.filter(F.col("pivot").isNull()).select("src", "dst", "map_order")
    )
    layered_arcs = graph.add_reverse_links(unresolved_arcs).withColumns(
        {"layer": F.col("forward").cast("int"), "cost": F.lit(0)}
    )
    endpoints = layered_arcs.select(
        "layer", F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    # xxhash64 is collision-free on a single long, so every block gets a unique priority.
    min_priorities = least_values(
        as_seeds(endpoints, F.xxhash64("node"), layer=F.col("layer")), layered_arcs
    )
    labels = min_priorities.groupBy("node").agg(
        F.array(
            *(
                F.min(F.when(F.col("layer") == layer, F.col("value")))
                for layer in (0, 1)
            )
        ).alias("sides")
    )
    with_src_labels = join_aggregate(
        unresolved_arcs, labels.withColumnRenamed("node", "src"), "src"
    )
    matching_arcs = with_src_labels.join(
        labels.withColumnRenamed("node", "dst"), ["dst", "sides"]
    )
    backward_label = F.col("sides")[0]
    forward_label = F.col("sides")[1]
    labeled_arcs = matching_arcs.select(
        "src",
        "dst",
        "map_order",
        F.when(forward_label == backward_label, forward_label).alias("pivot"),
    )
    resolved_arcs = arcs.filter(F.col("pivot").isNotNull()).select(
        *labeled_arcs.columns
    )
    return resolved_arcs.unionByName(labeled_arcs).withColumn(
        "changed", F.col("pivot").isNull()
    )


def _star_pass(arcs: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration on arcs that point from a child to a parent with a smaller id.

    The arcs converge once they all point to the smallest node in their component.
    """

    def get_min_parents(df: DataFrame, key_column: str) -> DataFrame:
        return df.groupBy(F.col("child").alias(key_column)).agg(
            F.min("parent").alias("lowest")
        )

    parent = F.col("parent")
    min_parent = F.col("lowest")
    reparented_arcs = join_aggregate(
        arcs, get_min_parents(arcs, "parent"), "parent", "left"
    ).select(
        "child",
        F.coalesce(min_parent, parent).alias("parent"),
        min_parent.isNotNull().alias("changed"),
    )
    return (
        join_aggregate(
            reparented_arcs, get_min_parents(reparented_arcs, "child"), "child"
        )
        .select(
            F.when(parent == min_parent, F.col("child"))
            .otherwise(parent)
            .alias("child"),
            min_parent.alias("parent"),
            (F.col("changed") | (parent != min_parent)).alias("changed"),
        )
        .groupBy("child", "parent")
        .agg(F.max("changed").alias("changed"))
    )

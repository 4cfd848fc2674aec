"""Graph kernels that run within a single task on a subgraph of bounded size.

This module is pickled by value for the executors, so it must not import from the rest of the package.
"""

from __future__ import annotations

import heapq
import math
import sys
from bisect import bisect, bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCH_KEY = ("forward", "source", "at")
# Path costs are packed into one integer: seconds in the high bits, link count in the low 32 bits.
_SECOND = 2**32
# A frontier of at most this size indicates a search that is following a road rather than expanding over an area.
_SMALL_FRONTIER_SIZE = 8


def merge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk of links, an arc from each ``child`` to the smallest node (``parent``) in its component."""
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk, n_rows = [], 0
    if n_rows:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def relax_region(seeds: pa.Table, links: pa.Table) -> pa.Table:
    """Compute, per search, the minimum seed value plus path cost at every reachable node in the region."""
    searches = _distinct_values(seeds["search"])
    nodes = _distinct_values(seeds["node"], links["src"], links["dst"])
    links = links.sort_by("src")
    src, dst = (nodes.searchsorted(links[endpoint]) for endpoint in ("src", "dst"))
    cost = np.asarray(links["cost"])

    frontier = _cell_indices(searches, nodes, seeds, "node")
    unreached = np.iinfo(np.int64).max
    min_costs = np.full(len(searches) * len(nodes), unreached)
    np.minimum.at(min_costs, frontier, np.asarray(seeds["value"]))
    while len(frontier):
        frontier_idx, link_idx = _outgoing_links(src, frontier % len(nodes))
        dst_cells = frontier[frontier_idx] - src[link_idx] + dst[link_idx]
        new_costs = min_costs[frontier[frontier_idx]] + cost[link_idx]
        frontier = np.unique(dst_cells[new_costs < min_costs[dst_cells]])
        np.minimum.at(min_costs, dst_cells, new_costs)
    return _build_result_table(seeds, searches, nodes, min_costs, min_costs < unreached)


def claim_region(seeds: pa.Table, links: pa.Table) -> pa.Table:
    """Run :func:`relax_region` for one search with (``cost``, ``origin``) values. Ties go to the lowest origin."""

    def replace_column(
        table: pa.Table, name: str, values: pa.Array | np.ndarray
    ) -> pa.Table:
        return table.drop_columns(name).append_column(name, [values])

    costs, origins = seeds["value"].combine_chunks().flatten()
    min_costs = relax_region(replace_column(seeds, "value", costs), links)
    links = links.filter(np.isin(links["src"], min_costs["node"]))
    min_seed_costs, src_costs, dst_costs = (
        np.asarray(min_costs["value"])[
            np.asarray(min_costs["node"]).searchsorted(nodes)
        ]
        for nodes in (seeds["node"], links["src"], links["dst"])
    )
    shortest_path_links = replace_column(links, "cost", 0 * dst_costs).filter(
        src_costs + np.asarray(links["cost"]) == dst_costs
    )
    nearest_origins = relax_region(
        replace_column(seeds, "value", origins).filter(
            min_seed_costs == np.asarray(costs)
        ),
        shortest_path_links,
    )
    values = [table["value"].combine_chunks() for table in (min_costs, nearest_origins)]
    return replace_column(
        min_costs, "value", pa.StructArray.from_arrays(values, ["cost", "origin"])
    )


def sum_region(seeds: pa.Table, links: pa.Table) -> pa.Table:
    """Compute each node's inflow per search by propagating seed values along all paths of its weighted links."""
    searches = _distinct_values(seeds["search"], links["search"])
    nodes = _distinct_values(seeds["node"], links["src"], links["dst"])
    links = links.sort_by([("search", "ascending"), ("src", "ascending")])
    src, dst = (
        _cell_indices(searches, nodes, links, endpoint) for endpoint in ("src", "dst")
    )
    n_cells = len(searches) * len(nodes)
    weight = np.asarray(links["weight"])

    seed_values = np.bincount(
        _cell_indices(searches, nodes, seeds, "node"),
        np.asarray(seeds["value"]),
        n_cells,
    )
    inflow = np.zeros(n_cells)
    in_degree = np.bincount(dst, minlength=n_cells)
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        _, link_idx = _outgoing_links(src, frontier)
        np.add.at(
            inflow,
            dst[link_idx],
            weight[link_idx] * (seed_values[src[link_idx]] + inflow[src[link_idx]]),
        )
        np.subtract.at(in_degree, dst[link_idx], 1)
        frontier = np.unique(dst[link_idx][in_degree[dst[link_idx]] == 0])
    return _build_result_table(seeds, searches, nodes, inflow, inflow > 0)


def search_region(labels: pa.Table, links: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from each search's new labels and return the improved labels at border and goal nodes.

    A search pauses and returns its frontier as ``is_pending`` once the frontier has grown by more than ``width``. It
    also pauses after settling ``steps`` nodes since reaching a border or resuming, unless the frontier is small. A
    shared search may first settle ``width`` nodes per additional goal, as it replaces a separate search for each.
    """
    adjacency = {
        True: _AdjacencyList(links, "src", "dst"),
        False: _AdjacencyList(links, "dst", "src"),
    }
    borders = set(
        _distinct_values(
            *(
                links[endpoint].filter(links[f"{endpoint}_is_border"])
                for endpoint in ("src", "dst")
            )
        ).tolist()
    )
    labels = labels.sort_by([(name, "ascending") for name in _SEARCH_KEY])
    key_changed = np.any(
        [np.diff(np.asarray(labels[name])) != 0 for name in _SEARCH_KEY], axis=0
    )
    search_offsets = np.flatnonzero(np.append(True, key_changed)[: labels.num_rows])
    flat_labels = labels.flatten()
    columns = [
        np.asarray(flat_labels[name].fill_null(-1))
        for name in ("node", "cost.seconds", "cost.links")
    ]
    columns.append(np.asarray(flat_labels["is_new"].fill_null(False)))

    results = [np.empty((0, 5), np.int64)]
    for search, start, end in zip(
        labels.take(search_offsets).to_pylist(),
        search_offsets.tolist(),
        [*search_offsets[1:], labels.num_rows],
    ):
        search_labels = list(zip(*(column[start:end].tolist() for column in columns)))
        improved = _iter_improved_labels(
            search, search_labels, adjacency[search["forward"]], borders
        )
        rows = [
            (start, node, *divmod(cost, _SECOND), is_pending)
            for node, cost, is_pending in improved
        ]
        results.append(np.array(rows, np.int64).reshape(-1, 5))
    label_idx, node, seconds, hops, is_pending = np.concatenate(results).T
    cost = pa.StructArray.from_arrays(
        [pa.array(seconds), pa.array(hops, pa.int32())], ["seconds", "links"]
    )
    key_columns = {
        name: labels[name].take(label_idx) for name in (*_SEARCH_KEY, "region")
    }
    return pa.table(
        {**key_columns, "node": node, "cost": cost, "is_pending": is_pending == 1}
    )


class _AdjacencyList(dict):
    """Mapping from node to (neighbor, cost, closure intervals) tuples, populated lazily on first access."""

    def __init__(self, links: pa.Table, node_column: str, neighbor_column: str) -> None:
        links = links.sort_by(node_column)
        self._near, self._far, self._seconds = (
            np.asarray(links[name]).tolist()
            for name in (node_column, neighbor_column, "seconds")
        )
        closed_link_idx = np.flatnonzero(links["shut"].is_valid())
        self._shut = {
            link_idx: [(interval["start"], interval["end"]) for interval in intervals]
            for link_idx, intervals in zip(
                closed_link_idx.tolist(),
                links["shut"].take(closed_link_idx).to_pylist(),
            )
        }

    def __missing__(self, node: int) -> list[tuple]:
        link_range = range(bisect_left(self._near, node), bisect(self._near, node))
        self[node] = [
            (self._far[i], self._seconds[i] * _SECOND + 1, self._shut.get(i))
            for i in link_range
        ]
        return self[node]


def _iter_improved_labels(
    search: dict, labels: list[tuple], adjacency: _AdjacencyList, borders: set[int]
) -> Iterator[tuple[int, int, bool]]:
    """Yield (node, cost, is_pending) for one search, stopping at its cost bound or once all goals are settled."""
    goals = {node for node, seconds, _, _ in labels if seconds < 0}
    min_costs = {
        node: seconds * _SECOND + hops
        for node, seconds, hops, _ in labels
        if seconds >= 0
    }
    bound = (
        search["bound"]["seconds"] * _SECOND + search["bound"]["links"]
        if search["bound"]
        else math.inf
    )
    queue = sorted((min_costs[node], node) for node, _, _, is_new in labels if is_new)
    query_time = search["at"]
    remaining_goals = search["goals"]
    max_frontier_size = len(queue) + search["width"]
    remaining_steps = math.inf if len(min_costs) == 1 else search["steps"]
    guaranteed_steps = (remaining_goals - 1) * search["width"]
    while queue and remaining_goals and queue[0][0] < bound:
        if guaranteed_steps <= 0 and len(queue) > (
            max_frontier_size if remaining_steps > 0 else _SMALL_FRONTIER_SIZE
        ):
            yield from (
                (node, cost, True)
                for cost, node in queue
                if cost == min_costs[node] and cost < bound
            )
            return
        cost, node = heapq.heappop(queue)
        if cost > min_costs[node]:
            continue
        guaranteed_steps -= 1
        remaining_steps = (
            min(remaining_steps - 1, search["steps"])
            if node in borders
            else remaining_steps - 1
        )
        if node in goals or node in borders:
            remaining_goals -= node in goals
            yield node, cost, False
        for neighbor, link_cost, closures in adjacency[node]:
            if (
                closures
                and (n_started := bisect(closures, (query_time, math.inf)))
                and query_time <= closures[n_started - 1][1]
            ):
                continue
            new_cost = cost + link_cost
            if new_cost < min_costs.get(neighbor, bound):
                min_costs[neighbor] = new_cost
                heapq.heappush(queue, (new_cost, neighbor))


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    nodes = _distinct_values(links["src"], links["dst"])
    endpoints = np.array(
        [nodes.searchsorted(links[endpoint]) for endpoint in ("src", "dst")]
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root][is_child]})


def _distinct_values(*columns: pa.ChunkedArray) -> np.ndarray:
    return np.unique(
        np.concatenate([np.asarray(column.unique()) for column in columns])
    )


def _cell_indices(
    searches: np.ndarray, nodes: np.ndarray, table: pa.Table, node_column: str
) -> np.ndarray:
    """Return each row's index into a flattened array with one cell per (search, node) pair."""
    return searches.searchsorted(table["search"]) * len(nodes) + nodes.searchsorted(
        table[node_column]
    )


def _outgoing_links(
    sorted_src: np.ndarray, frontier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frontier index and link index of every link whose source is in the frontier."""
    offsets = sorted_src.searchsorted(frontier)
    out_degree = sorted_src.searchsorted(frontier, side="right") - offsets
    frontier_idx = np.repeat(np.arange(len(frontier)), out_degree)
    return (
        frontier_idx,
        np.arange(len(frontier_idx))
        + (offsets - out_degree.cumsum() + out_degree)[frontier_idx],
    )


def _build_result_table(
    seeds: pa.Table,
    searches: np.ndarray,
    nodes: np.ndarray,
    values: np.ndarray,
    mask: np.ndarray,
) -> pa.Table:
    search_idx, node_idx = np.divmod(np.flatnonzero(mask), len(nodes))
    key_columns = {
        name: pa.repeat(seeds[name][0], len(node_idx)) for name in ("layer", "region")
    }
    return pa.table(
        {
            **key_columns,
            "search": searches[search_idx],
            "node": nodes[node_idx],
            "value": values[mask],
        }
    )

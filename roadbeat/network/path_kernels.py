"""Forward and backward passes of Brandes' algorithm over the shortest paths within one region.

Each entry holds the number (``value``) and ``cost`` of a search's paths that enter the region at a ``node``. This
module is pickled by value for the executors, so it must not import from the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_BATCH = 300_000
_UNREACHED = 2**62


def count_paths(entries: pa.Table, links: pa.Table) -> pa.Table:
    """Propagate path counts from new entries to border nodes, counting only paths that are shortest overall."""
    region, results = _RegionGraph(links), []
    for batch in region.batches(entries):
        dag = _ShortestPathDag(region, batch)
        _, inflow = dag.count(batch.filter(batch["is_new"]))
        results.append(dag.at_borders(inflow))
    return _build_task_result(pa.concat_tables(results), entries)


def load_links(entries: pa.Table, links: pa.Table) -> pa.Table:
    """Propagate demand back toward the origins, returning the demand per border node and the load per ``segment_id``.

    Rows with a null ``cost`` represent demand. If ``node`` is set, ``value`` is the downstream demand from outside the
    region per path to that node. Otherwise, it is the demand per target, split evenly across the target's paths.
    """
    region = _RegionGraph(links)
    results = []
    loads = np.zeros(links.num_rows)
    for batch in region.batches(entries):
        path_entries = batch.filter(batch["cost"].is_valid())
        demand = batch.filter(batch["cost"].is_null())
        border_demand = demand.filter(demand["node"].is_valid())
        uniform_demand = demand.filter(demand["node"].is_null())
        dag = _ShortestPathDag(region, path_entries)
        path_counts = np.add(*dag.count(path_entries))
        demand_per_target = np.zeros(len(dag.searches))
        demand_per_target[dag.searches.searchsorted(uniform_demand["search"])] = (
            np.asarray(uniform_demand["value"])
        )
        demand_per_path = np.repeat(demand_per_target, len(region.nodes)) / np.maximum(
            path_counts, 1
        )
        np.add.at(
            demand_per_path,
            dag.cells(border_demand),
            np.asarray(border_demand["value"]),
        )
        downstream_demand = _propagate_by_level(
            demand_per_path, [(dst, src) for src, dst in reversed(dag.levels)]
        )
        np.add.at(
            loads,
            dag.link,
            path_counts[dag.start] * (demand_per_path + downstream_demand)[dag.end],
        )
        results.append(dag.at_borders(downstream_demand))
    results.append(
        pa.table({"segment_id": region.segment_ids, "value": loads}).filter(loads != 0)
    )
    return _build_task_result(
        pa.concat_tables(results, promote_options="default"), entries
    )


class _RegionGraph:
    """A region's links sorted by source, with endpoints mapped to zero-based node indices."""

    def __init__(self, links: pa.Table) -> None:
        links = links.sort_by("src")
        self.nodes, endpoints = np.unique(
            np.concatenate([links["src"], links["dst"]]), return_inverse=True
        )
        self.src, self.dst = endpoints.reshape(2, -1)
        self.cost = np.asarray(links["cost"]).astype(np.int64)
        self.segment_ids = links["segment_id"]
        self.degree = np.bincount(self.src, minlength=len(self.nodes))
        self.is_border = np.zeros(len(self.nodes), bool)
        self.is_border[endpoints] = np.concatenate(
            [links["src_is_border"], links["dst_is_border"]]
        )

    def batches(self, entries: pa.Table) -> Iterator[pa.Table]:
        """Split the entries into batches of whole searches, sized by ``_CELLS_PER_BATCH``."""
        entries = entries.sort_by("search")
        _, search_offsets = np.unique(entries["search"], return_index=True)
        batch_offsets = [
            *search_offsets[:: max(1, _CELLS_PER_BATCH // len(self.nodes))],
            entries.num_rows,
        ]
        return (
            entries.slice(start, end - start)
            for start, end in zip(batch_offsets, batch_offsets[1:])
        )

    def relax(self, min_costs: np.ndarray) -> None:
        """Relax every cell to its minimum cost in place, processing low-cost cells first to limit repeated updates."""
        end_offsets = self.degree.cumsum()
        bucket_width = int(2 * self.cost.mean())
        frontier = np.flatnonzero(min_costs < _UNREACHED)
        scratch = np.empty(len(min_costs), np.int64)
        while len(frontier):
            costs = min_costs[frontier]
            in_bucket = costs <= costs.min() + bucket_width
            src_cells = frontier[in_bucket]
            node_idx = src_cells % len(self.nodes)
            src_idx, link_idx = _expand_ranges(
                end_offsets[node_idx], self.degree[node_idx]
            )
            dst_cells = (src_cells - node_idx)[src_idx] + self.dst[link_idx]
            new_costs = costs[in_bucket][src_idx] + self.cost[link_idx]
            improved = np.flatnonzero(new_costs < min_costs[dst_cells])
            np.minimum.at(min_costs, dst_cells[improved], new_costs[improved])
            frontier = _deduplicate_cells(
                np.concatenate([frontier[~in_bucket], dst_cells[improved]]), scratch
            )


class _ShortestPathDag:
    """DAG of the shortest paths from a set of entries, with one vertex (cell) per (search, node) pair."""

    def __init__(self, region: _RegionGraph, entries: pa.Table) -> None:
        self.region, (self.searches, search_idx) = region, np.unique(
            entries["search"], return_inverse=True
        )
        n_nodes = len(region.nodes)
        costs = np.asarray(entries["cost"])
        # Store costs relative to each search's lowest-cost entry so that all searches advance together.
        self.base = np.full(len(self.searches), _UNREACHED)
        np.minimum.at(self.base, search_idx, costs)
        self.least = np.full(len(self.searches) * n_nodes, _UNREACHED)
        np.minimum.at(self.least, self.cells(entries), costs - self.base[search_idx])
        region.relax(self.least)

        cost_matrix = self.least.reshape(-1, n_nodes)
        row, self.link = np.nonzero(
            cost_matrix.take(region.src, axis=1) + region.cost
            == cost_matrix.take(region.dst, axis=1)
        )
        self.start, self.end = (
            row * n_nodes + region.src[self.link],
            row * n_nodes + region.dst[self.link],
        )
        self.levels = list(self._levels())

    def cells(self, table: pa.Table) -> np.ndarray:
        nodes = self.region.nodes
        return self.searches.searchsorted(table["search"]) * len(
            nodes
        ) + nodes.searchsorted(table["node"])

    def count(self, entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Count, per cell, the shortest paths from ``entries`` that enter there and those that arrive via a link."""
        cells = self.cells(entries)
        entry_counts = np.zeros(len(self.least))
        is_shortest = np.asarray(entries["cost"]) == self._costs(cells)
        np.add.at(
            entry_counts, cells[is_shortest], np.asarray(entries["value"])[is_shortest]
        )
        return entry_counts, _propagate_by_level(entry_counts, self.levels)

    def at_borders(self, values: np.ndarray) -> pa.Table:
        cells = np.flatnonzero(
            (values > 0) & np.tile(self.region.is_border, len(self.searches))
        )
        search_idx, node_idx = np.divmod(cells, len(self.region.nodes))
        key_columns = {
            "search": self.searches[search_idx],
            "node": self.region.nodes[node_idx],
        }
        return pa.table(
            {**key_columns, "cost": self._costs(cells), "value": values[cells]}
        )

    def _costs(self, cells: np.ndarray) -> np.ndarray:
        return self.least[cells] + self.base[cells // len(self.region.nodes)]

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the links' source and destination cells level by level, in topological order."""
        out_degree, in_degree = (
            np.bincount(cells, minlength=len(self.least))
            for cells in (self.start, self.end)
        )
        end_offsets = out_degree.cumsum()
        scratch = np.empty(len(out_degree), np.int64)
        frontier = np.flatnonzero((in_degree == 0) & (out_degree > 0))
        while len(frontier):
            frontier_idx, link_idx = _expand_ranges(
                end_offsets[frontier], out_degree[frontier]
            )
            dst_cells = self.end[link_idx]
            yield frontier[frontier_idx], dst_cells
            np.subtract.at(in_degree, dst_cells, 1)
            frontier = _deduplicate_cells(dst_cells[in_degree[dst_cells] == 0], scratch)


def _propagate_by_level(
    seed_values: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Propagate ``seed_values`` along every path and return each cell's total inflow."""
    inflow = np.zeros(len(seed_values))
    for src, dst in levels:
        np.add.at(inflow, dst, seed_values[src] + inflow[src])
    return inflow


def _expand_ranges(
    end_offsets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[end - length, end)``, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(end_offsets)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (end_offsets - lengths.cumsum())[range_idx],
    )


def _deduplicate_cells(cells: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Deduplicate cells without sorting. The ``scratch`` buffer must have a slot for every cell index."""
    positions = np.arange(len(cells))
    scratch[cells] = positions
    return cells[scratch[cells] == positions]


def _build_task_result(results: pa.Table, entries: pa.Table) -> pa.Table:
    for name in ("layer", "region"):
        results = results.append_column(
            name, pa.repeat(entries[name][0], results.num_rows)
        )
    return results.combine_chunks()

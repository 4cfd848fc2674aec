"""Brute-force reference implementations of the network analyses, in plain Python."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta
from statistics import fmean
from typing import NamedTuple

from roadbeat.plans import shared_sql as sql
from roadbeat.plans.conditions import CLOSURES_SQL
from tests.comparison import collect_tuples, run_sql

WINDOW = timedelta(minutes=10)


class Segment(NamedTuple):
    id: int
    point: str
    src: int
    dst: int
    length: int | None
    seconds: int | None

    def touches(self, other: Segment) -> bool:
        return bool({self.src, self.dst} & {other.src, other.dst})


def find_reachable(
    sources: Iterable[Hashable],
    get_neighbours: Callable[[Hashable], Iterable[Hashable]],
) -> set:
    visited = set(sources)
    frontier = list(visited)
    while frontier:
        unvisited = set(get_neighbours(frontier.pop())) - visited
        visited |= unvisited
        frontier += unvisited
    return visited


def find_components(
    nodes: Iterable[Hashable], get_neighbours: Callable[[Hashable], Iterable[Hashable]]
) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        components.append(find_reachable([next(iter(unvisited))], get_neighbours))
        unvisited -= components[-1]
    return components


def build_neighbour_lookup(links: Iterable[Segment]) -> Callable[[int], list[int]]:
    adjacency = defaultdict(list)
    for link in links:
        adjacency[link.src].append(link.dst)
    return adjacency.__getitem__


def shortest_paths_from(
    origin: int, links: list[Segment]
) -> dict[int, tuple[int, int]]:
    """Return ``(seconds, hops)`` for every reachable node, nearest first, using Dijkstra's algorithm."""
    costs, queue = {}, [(0, 0, origin)]
    while queue:
        seconds, hops, node = heapq.heappop(queue)
        if node not in costs:
            costs[node] = (seconds, hops)
            for link in links:
                if link.src == node:
                    heapq.heappush(queue, (seconds + link.seconds, hops + 1, link.dst))
    return costs


class ReferenceNetwork:
    """A road network loaded from a data folder, with one method per analysis that returns the expected rows."""

    def __init__(self, data_dir: str) -> None:
        self.query = lambda statement: collect_tuples(run_sql(data_dir, statement))
        hub_flags = dict(self.query("SELECT junction_id, is_hub FROM road_junctions"))
        self.nodes = set(hub_flags)
        self.hubs = [node for node, is_hub in hub_flags.items() if is_hub]
        columns = (
            "segment_id, point, from_junction, to_junction, length_m, base_seconds"
        )
        self.segments = [
            Segment(*row) for row in self.query(f"SELECT {columns} FROM road_segments")
        ]
        self.links = [
            link for link in self.segments if {link.src, link.dst} <= self.nodes
        ]

    def network_pieces(self) -> list[tuple]:
        undirected_lookup = build_neighbour_lookup(
            self.links
            + [link._replace(src=link.dst, dst=link.src) for link in self.links]
        )
        return [
            (node, min(component), len(component))
            for component in find_components(self.nodes, undirected_lookup)
            for node in component
        ]

    def traps(self) -> list[tuple]:
        reachable_from = {
            node: find_reachable([node], build_neighbour_lookup(self.links))
            for node in self.nodes
        }
        rows = []
        for node in self.nodes:
            component = {
                other for other in reachable_from[node] if node in reachable_from[other]
            }
            has_incoming_link = any(
                link.dst in component and link.src not in component
                for link in self.links
            )
            rows.append(
                (
                    node,
                    min(component),
                    len(component),
                    has_incoming_link and reachable_from[node] == component,
                )
            )
        return rows

    def junction_ranks(self) -> list[tuple]:
        num_nodes = len(self.nodes)
        out_degree = Counter(link.src for link in self.links)
        in_degree = Counter(link.dst for link in self.links)
        ranks = dict.fromkeys(self.nodes, 1 / num_nodes)
        for _ in range(20):
            contributions = dict.fromkeys(
                self.nodes,
                sum(ranks[node] for node in self.nodes if not out_degree[node])
                / num_nodes,
            )
            for link in self.links:
                contributions[link.dst] += ranks[link.src] / out_degree[link.src]
            ranks = {
                node: 0.15 / num_nodes + 0.85 * contribution
                for node, contribution in contributions.items()
            }
        return [
            (node, in_degree[node], out_degree[node], ranks[node])
            for node in self.nodes
        ]

    def segment_betweenness(self) -> list[tuple]:
        links = [link for link in self.links if (link.seconds or 0) > 0]
        travel_times, path_counts = {}, {}
        for origin in self.nodes:
            travel_times[origin] = {
                node: cost[0]
                for node, cost in shortest_paths_from(origin, links).items()
            }
            path_counts[origin] = Counter({origin: 1})
            for link in sorted(
                links, key=lambda link: travel_times[origin].get(link.src, math.inf)
            ):
                if travel_times[origin].get(
                    link.src, math.inf
                ) + link.seconds == travel_times[origin].get(link.dst):
                    path_counts[origin][link.dst] += path_counts[origin][link.src]

        def compute_betweenness(link: Segment) -> float:
            return sum(
                path_counts[origin][link.src]
                * path_counts[link.dst][target]
                / path_counts[origin][target]
                for origin in self.nodes
                if link.src in travel_times[origin]
                for target, remaining_seconds in travel_times[link.dst].items()
                if travel_times[origin][link.src] + link.seconds + remaining_seconds
                == travel_times[origin][target]
            )

        return [
            (
                link.id,
                compute_betweenness(link) / (len(self.nodes) * (len(self.nodes) - 1)),
            )
            for link in links
        ]

    def nearest_hubs(self) -> list[tuple]:
        links = self._peak_links()
        costs = {hub: shortest_paths_from(hub, links) for hub in self.hubs}
        candidates = {
            node: [
                (costs[hub][node][0], hub) for hub in self.hubs if node in costs[hub]
            ]
            for node in self.nodes
        }
        return [
            (node, *reversed(min(candidates[node], default=(None, None))))
            for node in self.nodes
        ]

    def fastest_routes(self) -> list[tuple]:
        links = self._peak_links()
        costs = {node: shortest_paths_from(node, links) for node in self.nodes}
        routes = self.query(
            "SELECT route_id, origin_junction, destination_junction FROM commute_routes"
        )
        return [
            (route_id, *costs.get(origin, {}).get(target, (None, None)))
            for route_id, origin, target in routes
        ]

    def route_savings(self) -> list[tuple]:
        links_by_id = {link.id: link for link in self._peak_links()}
        fastest_seconds = {
            route_id: seconds for route_id, seconds, _ in self.fastest_routes()
        }
        rows = []
        for route_id, origin, target, segment_ids in self.query(
            "SELECT route_id, origin_junction, destination_junction, list(segment_id ORDER BY leg_no) "
            "FROM commute_routes JOIN route_legs USING (route_id) GROUP BY 1, 2, 3"
        ):
            legs = [links_by_id.get(segment_id) for segment_id in segment_ids]
            if all(legs) and [origin, *(leg.dst for leg in legs)] == [
                *(leg.src for leg in legs),
                target,
            ]:
                route_seconds = sum(leg.seconds for leg in legs)
                rows.append(
                    (
                        route_id,
                        route_seconds,
                        fastest_seconds[route_id],
                        route_seconds - fastest_seconds[route_id],
                    )
                )
        return rows

    def closure_detours(self) -> list[tuple]:
        closures = self.query(
            f"SELECT first_reading_id, point, closed_from, last_closed_at FROM ({CLOSURES_SQL})"
        )
        rows = []
        for first_reading_id, point, closed_from, _ in closures:
            closed_points = {
                other_point
                for _, other_point, start, end in closures
                if start <= closed_from <= end
            }
            open_links = [
                link
                for link in self.links
                if (link.seconds or 0) > 0 and link.point not in closed_points
            ]
            for link in self.links:
                if link.point == point:
                    cost = shortest_paths_from(link.src, open_links).get(
                        link.dst, (None, None)
                    )
                    rows.append((first_reading_id, link.id, closed_from, *cost))
        return rows

    def cut_off_junctions(self) -> list[tuple]:
        daily_closures = self.query(
            f"SELECT event_time::DATE, list(DISTINCT trim(point, ' ')) FROM {sql.READINGS} "
            "WHERE road_closure AND event_time IS NOT NULL GROUP BY 1"
        )
        reachable_from_hubs = find_reachable(
            self.hubs, build_neighbour_lookup(self.links)
        )
        return [
            (day, node)
            for day, closed_points in daily_closures
            for node in reachable_from_hubs
            - find_reachable(
                self.hubs,
                build_neighbour_lookup(
                    link for link in self.links if link.point not in closed_points
                ),
            )
        ]

    def jam_clusters(self) -> list[tuple]:
        rows = []
        for cluster in self._congested_groups(through_time=False):
            windows, segments = zip(*cluster)
            total_length = sum(max(segment.length or 0, 0) for segment in segments)
            rows.append(
                (
                    windows[0],
                    min(segment.id for segment in segments),
                    len(segments),
                    total_length,
                )
            )
        return rows

    def jam_life_cycles(self) -> list[tuple]:
        rows = []
        for cluster in self._congested_groups(through_time=True):
            windows, segments = zip(*cluster)
            start, origin_segment_id = min(
                (window, segment.id) for window, segment in cluster
            )
            peak_size = max(Counter(windows).values())
            rows.append(
                (
                    start,
                    origin_segment_id,
                    max(windows) + WINDOW,
                    len(set(segments)),
                    len(cluster),
                    peak_size,
                )
            )
        return rows

    def spread_ratios(self) -> list[tuple]:
        observed_ratios = dict(
            self.query(
                f"SELECT point, avg(congestion_ratio) FROM {sql.VALID_READINGS} GROUP BY 1"
            )
        )
        frontier = {
            segment: observed_ratios[segment.point]
            for segment in self.segments
            if segment.point in observed_ratios
        }
        estimates, hops = {}, 0
        while frontier:
            estimates |= {segment: (hops, ratio) for segment, ratio in frontier.items()}
            neighbour_ratios = {
                segment: [
                    ratio for other, ratio in frontier.items() if other.touches(segment)
                ]
                for segment in self.segments
                if segment not in estimates
            }
            frontier, hops = {
                segment: fmean(ratios)
                for segment, ratios in neighbour_ratios.items()
                if ratios
            }, hops + 1
        return [
            (segment.id, *estimates.get(segment, (None, None)))
            for segment in self.segments
        ]

    def _peak_links(self) -> list[Segment]:
        observed_seconds = dict(
            self.query(
                f"SELECT point, ceil(sum(current_travel_time) / count(*))::BIGINT FROM {sql.VALID_READINGS} "
                "WHERE hour IN (7, 8) AND NOT closed GROUP BY 1"
            )
        )
        weighted_links = [
            link._replace(seconds=observed_seconds.get(link.point, link.seconds))
            for link in self.links
        ]
        return [link for link in weighted_links if (link.seconds or 0) > 0]

    def _congested_groups(self, through_time: bool) -> list[set]:
        congested = defaultdict(set)
        for point, window in self.query(
            f"SELECT point, window_start FROM {sql.VALID_READINGS} GROUP BY 1, 2 HAVING avg((congestion_ratio < 0.6)::INT) > 0.5"
        ):
            congested[window] |= {
                segment for segment in self.segments if segment.point == point
            }

        def get_neighbours(node: tuple) -> list[tuple]:
            window, segment = node
            adjacent_windows = (
                (window - WINDOW, window + WINDOW) if through_time else ()
            )
            temporal_neighbours = [
                (other, segment)
                for other in adjacent_windows
                if segment in congested.get(other, ())
            ]
            return [
                (window, other) for other in congested[window] if other.touches(segment)
            ] + temporal_neighbours

        return find_components(
            [
                (window, segment)
                for window in congested
                for segment in congested[window]
            ],
            get_neighbours,
        )

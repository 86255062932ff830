"""Compare the graph jobs with pure Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from railmill.clock import DEFAULT_NOW
from railmill.network.account_links import linked_account_groups
from railmill.network.journeys import (
    earliest_arrivals,
    fewest_trains_between_stations,
    shortest_rail_distances,
)
from railmill.operators.components import connected_components
from railmill.operators.paths import shortest_paths
from tests import builders as make
from tests.support import query, collect_tuples

KNOWN_RUNS_SQL = """
    select distinct source_station_id, destination_station_id, starting_ts, ending_ts from schedules
    where source_station_id in (select station_id from stations)
      and destination_station_id in (select station_id from stations)"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def dijkstra(edges, initial_cost, cost_fn):
    """Yield (origin, node, minimum cost) for every other node reachable from each origin.

    ``cost_fn(cost, *edge_attrs)`` returns the total cost after traversing an edge, or None if
    the edge cannot be traversed.
    """
    adjacency = defaultdict(list)
    for source, target, *edge_attrs in edges:
        adjacency[source].append((target, edge_attrs))
    for origin in list(adjacency):
        visited, queue = set(), [(initial_cost, origin)]
        while queue:
            cost, node = heapq.heappop(queue)
            if node in visited:
                continue
            visited.add(node)
            if node != origin:
                yield origin, node, cost
            for target, edge_attrs in adjacency[node]:
                if (new_cost := cost_fn(cost, *edge_attrs)) is not None:
                    heapq.heappush(queue, (new_cost, target))


def reference_components(edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_fewest_trains(spark, folder):
    edges = {run[:2] for run in query(folder, KNOWN_RUNS_SQL)}
    expected = sorted(dijkstra(edges, 0, lambda num_trains: num_trains + 1))
    assert max(num_trains for *_, num_trains in expected) > 2
    assert (
        sorted(collect_tuples(fewest_trains_between_stations(spark, folder)))
        == expected
    )


def test_earliest_arrivals(spark, folder):
    def get_arrival_time(ready_ts, start_ts, end_ts):
        return end_ts if end_ts is not None and ready_ts <= start_ts < end_ts else None

    expected = sorted(
        dijkstra(query(folder, KNOWN_RUNS_SQL), DEFAULT_NOW, get_arrival_time)
    )
    assert sorted(collect_tuples(earliest_arrivals(spark, folder))) == expected != []


def test_shortest_distances(spark, folder):
    required_fields, edges = (
        "station_id",
        "visiting_order",
        "distance_from_source",
    ), []
    for (stops,) in query(folder, "select stops from routes"):
        valid_stops = [
            stop
            for stop in stops
            if stop and None not in map(stop.get, required_fields)
        ]
        for a, b in pairwise(
            sorted(valid_stops, key=lambda stop: stop["visiting_order"])
        ):
            if (km := b["distance_from_source"] - a["distance_from_source"]) > 0:
                endpoints = a["station_id"], b["station_id"]
                edges += [(*endpoints, km), (*reversed(endpoints), km)]
    expected = sorted(
        row for row in dijkstra(edges, 0, lambda a, b: a + b) if row[0] < row[1]
    )
    assert (
        sorted(collect_tuples(shortest_rail_distances(spark, folder))) == expected != []
    )


def test_shortest_paths_through_high_degree_node(spark):
    spokes = [(f"S{i}", i) for i in range(1, 200)]
    edges = [("hub", spoke, weight) for spoke, weight in spokes]
    edges += [(spoke, "hub", weight) for spoke, weight in spokes]
    edges += [("S9", "S8", 1), ("S9", "S8", 5), ("S1", "S1", 0), ("S1", "S2", 99)]
    result = shortest_paths(spark.createDataFrame(edges, ["source", "target", "value"]))
    assert sorted(collect_tuples(result)) == sorted(
        dijkstra(edges, 0, lambda a, b: a + b)
    )


def test_shortest_distances_from_selected_origins(spark, make_railway):
    stops = [make.stop(station_id, i, 10 * i) for i, station_id in enumerate("ABC")]
    folder = make_railway(routes=[make.route(stops=stops)])
    result = shortest_rail_distances(spark, folder, origins=["C"])
    assert sorted(collect_tuples(result)) == [("C", "A", 20), ("C", "B", 10)]


def test_linked_accounts(spark, folder):
    pairs_sql = """
        with booked as (
            select distinct passenger_name, dob, user_id from passengers join tickets using (pnr)
            where passenger_name <> 'Name To Follow')
        select a.user_id, b.user_id from booked a join booked b using (passenger_name, dob)
        where a.user_id < b.user_id"""
    groups = reference_components(query(folder, pairs_sql))
    group_sizes = Counter(groups.values())
    expected = sorted(
        (user, group, group_sizes[group]) for user, group in groups.items()
    )
    assert (
        sorted(collect_tuples(linked_account_groups(spark, folder))) == expected != []
    )


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    shuffled = random.Random(4).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled),
        *((5000, n) for n in range(4000, 4100)),
    ]
    ignored_edges = [(9000, 9000), (9001, None)]
    result = connected_components(
        spark.createDataFrame(edges * 2 + ignored_edges, "a int, b int")
    )
    assert sorted(collect_tuples(result)) == sorted(reference_components(edges).items())

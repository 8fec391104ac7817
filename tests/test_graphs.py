"""Tests comparing graph algorithms with brute-force reference implementations."""

import random

import numpy as np
import pytest

from skytally.network.queries import airport_pagerank
from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.earliest_arrival import earliest_arrival
from skytally.operators.graphs.fewest_hops import fewest_hops
from skytally.operators.graphs.pagerank import pagerank
from skytally.sources.tables import literal_table
from tests.comparing import rows, run_sql

EDGE_SCHEMA = {"graph": "string", "src": "bigint", "dst": "bigint"}


def build_sample_edges() -> list[tuple[str, int, int]]:
    """Return edges for three graphs: a random graph, a shuffled path plus a disconnected edge, and a single edge."""
    rng = random.Random(3)
    path_nodes = rng.sample(range(1, 9), 8)
    random_edges = {tuple(rng.sample(range(12), 2)) for _ in range(30)}
    return [
        *(("tangle", *edge) for edge in sorted(random_edges)),
        *(
            ("chain", *edge)
            for edge in [
                *zip(path_nodes, path_nodes[1:]),
                (7_000_000_001, 7_000_000_000),
            ]
        ),
        ("pair", 1, 0),
    ]


def compute_exact_pagerank(edges: list[tuple], damping: float) -> dict[tuple, float]:
    scores = {}
    for graph in {edge[0] for edge in edges}:
        nodes = sorted(
            {node for edge in edges if edge[0] == graph for node in edge[1:3]}
        )
        weights = np.zeros((len(nodes), len(nodes)))
        for _, src, dst, weight in (edge for edge in edges if edge[0] == graph):
            weights[nodes.index(dst), nodes.index(src)] = weight
        weights[:, weights.sum(axis=0) == 0] = 1
        system_matrix = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
        solution = np.linalg.solve(
            system_matrix, np.full(len(nodes), (1 - damping) / len(nodes))
        )
        scores |= {(graph, node): score for node, score in zip(nodes, solution)}
    return scores


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    edges = [(*edge, 1 + index % 5) for index, edge in enumerate(build_sample_edges())]
    edges_df = literal_table(spark, edges, EDGE_SCHEMA | {"weight": "bigint"})
    result = rows(pagerank(edges_df, ["graph"], damping=0.5, tolerance=1e-3))
    assert {row[:2]: row[3] for row in result} == pytest.approx(
        compute_exact_pagerank(edges, 0.5), rel=1e-3
    )
    assert all(
        row[2] == sum(edge[3] for edge in edges if edge[:2] == row[:2])
        for row in result
    )


def test_airport_pagerank_matches_exact_solution(spark, data_dir):
    routes_sql = """SELECT "Year", OriginAirportID, DestAirportID, count(*) AS n FROM flights
        WHERE "Year" IS NOT NULL AND OriginAirportID <> DestAirportID AND Cancelled IS DISTINCT FROM 1 GROUP BY ALL"""
    edges = [
        tuple(route.values()) for route in run_sql(routes_sql, data_dir).to_pylist()
    ]
    scores = {row[:2]: row[3] for row in rows(airport_pagerank(spark, data_dir))}
    assert scores == pytest.approx(compute_exact_pagerank(edges, 0.85), rel=1e-4)


def test_pagerank_meets_tight_tolerance_with_many_dangling_nodes(spark):
    edges = [("star", 0, leaf, leaf) for leaf in range(1, 200)]
    result = rows(
        pagerank(
            literal_table(spark, edges, EDGE_SCHEMA | {"weight": "bigint"}),
            ["graph"],
            tolerance=1e-7,
        )
    )
    assert {row[:2]: row[3] for row in result} == pytest.approx(
        compute_exact_pagerank(edges, 0.85), rel=1e-7
    )


def test_connected_components_match_brute_force(spark):
    components = {
        (graph, node): {node}
        for graph, *endpoints in build_sample_edges()
        for node in endpoints
    }
    for graph, src, dst in build_sample_edges():
        merged = components[graph, src] | components[graph, dst]
        components |= {(graph, node): merged for node in merged}
    result_df = connected_components(
        literal_table(spark, build_sample_edges(), EDGE_SCHEMA), ["graph"]
    )
    assert rows(result_df) == sorted(
        (*node, min(component), len(component))
        for node, component in components.items()
    )


@pytest.mark.parametrize("n_blocks", [1, 3, 50])
def test_fewest_hops_minimizes_hops_then_distance(spark, n_blocks):
    edges = [
        (*edge, float(index * 37 % 50 + 1))
        for index, edge in enumerate(build_sample_edges())
    ]
    min_costs = {(graph, src, src): (0, 0.0) for graph, src, _, _ in edges}
    for _ in range(12):
        for (graph, source, node), (hops, distance) in list(min_costs.items()):
            for _, _, dst, length in (
                edge for edge in edges if edge[:2] == (graph, node)
            ):
                min_costs[graph, source, dst] = min(
                    min_costs.get((graph, source, dst), (99, 0)),
                    (hops + 1, distance + length),
                )
    result_df = fewest_hops(
        literal_table(spark, edges, EDGE_SCHEMA | {"length": "double"}),
        ["graph"],
        n_blocks,
    )
    assert rows(result_df) == sorted(
        (*pair, *cost) for pair, cost in min_costs.items() if cost[0]
    )


def test_earliest_arrival_may_take_more_legs(spark):
    timetable = [
        ("busy", 1, 2, 0, 500),
        ("busy", 1, 3, 0, 50),
        ("busy", 3, 2, 79, 90),
        ("busy", 3, 2, 80, 100),
        ("busy", 2, 4, 130, 1500),
        ("busy", 2, 1, 130, 140),
        ("busy", 5, 6, 900, 950),
        ("quiet", 1, 2, 10, 20),
        ("cut off", 2, 3, 10, 20),
    ]
    edges_df = literal_table(
        spark, timetable, EDGE_SCHEMA | {"leaves": "bigint", "lands": "bigint"}
    )
    result_df = earliest_arrival(edges_df, ["graph"], start=1, change_time=30)
    assert rows(result_df) == [
        ("busy", 2, 100),
        ("busy", 3, 50),
        ("busy", 4, 1500),
        ("quiet", 2, 20),
    ]

"""Test the graph and spatial operators against brute-force Python implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from courselake.operators import graphs
from courselake.operators.graphs import (
    connected_components,
    breadth_first_search,
    team_pagerank,
)
from courselake.operators.spatial import cluster_by_distance, find_nearest_sites
from tests.support import assert_same_rows, create_df, rows_of

POSITION = "position struct<latitude: double, longitude: double>"


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def grouped(df, member_col: str, label_col: str) -> set[frozenset]:
    return {
        frozenset(row[1])
        for row in df.groupBy(label_col).agg(F.collect_list(member_col)).collect()
    }


def memberships(spark, teams):
    return create_df(
        spark,
        "team int, member int",
        [(team, member) for team, members in enumerate(teams) for member in members],
    )


def haversine_metres(point_a, point_b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine)))


def generate_coordinates(seed: int) -> list[tuple[float, float]]:
    """Generate sparse and dense clusters, duplicates, points near the antimeridian and a pole, and an outlier."""
    uniform = random.Random(seed).uniform
    sparse_points = [
        (1.3 + uniform(0, 0.08), 103.8 + uniform(0, 0.08)) for _ in range(150)
    ]
    dense_points = [
        (1.33 + uniform(0, 0.0002), 103.83 + uniform(0, 0.0002)) for _ in range(80)
    ]
    antimeridian_points = [
        (uniform(-0.01, 0.01), (180 + uniform(-0.01, 0.01) + 180) % 360 - 180)
        for _ in range(20)
    ]
    polar_points = [(90 - uniform(0, 0.01), uniform(-180, 180)) for _ in range(20)]
    return [
        *sparse_points,
        *dense_points,
        *sparse_points[:5],
        *antimeridian_points,
        *polar_points,
        (-40.0, -70.0),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(120)] + [
        (200, node) for node in range(201, 400)
    ]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(50)] + [
        (1, 0),
        (1, 1),
    ]
    labels_df = connected_components(
        create_df(spark, "first int, second int", [*edges, (999, 999), (5, None)])
    )
    assert grouped(labels_df, "node", "component") == components(
        {node for edge in edges for node in edge}, edges
    )


def test_bfs_finds_shortest_paths_and_breaks_ties_by_smallest_neighbour(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_LEVELS_PER_UNION", 3)
    teams = [[0, 7, 3], [7, 4], [3, 4], [4, 5], [5, 6], [6, 1], [8, 9], [2]]
    visited_df = breadth_first_search(
        create_df(spark, "member int", [(0,)]),
        memberships(spark, teams),
        "team",
        "member",
    )
    assert rows_of(visited_df) == [
        (0, 0, None),
        (1, 5, 6),
        (3, 1, 0),
        (4, 2, 3),
        (5, 3, 4),
        (6, 4, 5),
        (7, 1, 0),
    ]


@pytest.mark.parametrize("largest_team", [1, 4, 100])
def test_pagerank_with_aggregated_large_teams_matches_pairwise_edges(
    spark, largest_team
):
    rng = random.Random(2)
    teams = [range(30), range(20, 45), [70], [71, 72]]
    teams += [rng.sample(range(60), rng.randint(2, 6)) for _ in range(40)]
    weights = defaultdict(Counter)
    for src, dst in (pair for members in teams for pair in permutations(members, 2)):
        weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        scores = {
            node: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[neighbour] * weight / weights[neighbour].total()
                for neighbour, weight in neighbours.items()
            )
            for node, neighbours in weights.items()
        }
    ranks_df = team_pagerank(
        memberships(spark, teams),
        "team",
        "member",
        iterations=3,
        damping=0.85,
        largest_team=largest_team,
    )
    assert_same_rows(
        rows_of(ranks_df),
        [(node, len(weights[node]), score) for node, score in scores.items()],
    )


def test_clusters_match_brute_force(spark):
    points = generate_coordinates(3)
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_metres(points[a], points[b]) <= 500
    ]
    clusters_df = cluster_by_distance(
        create_df(spark, f"id int, {POSITION}", list(enumerate(points))), 500
    )
    assert grouped(clusters_df, "id", "cluster") == components(
        range(len(points)), edges
    )


@pytest.mark.parametrize("fan_out", [4, 32, 1000])
def test_nearest_sites_match_brute_force(spark, fan_out):
    points = generate_coordinates(4)
    sites = [
        (site, "common", point, site % 3 + 1)
        for site, point in enumerate(points[:-1])
        if site % 4
    ]
    sites += [(7, "rare", points[7], 5)]
    queries = [
        (origin, kind, point)
        for origin, point in enumerate(points)
        for kind in ("common", "rare", "absent")
    ]

    expected = []
    for origin, kind, point in queries:
        candidates = [
            (math.floor(haversine_metres(point, site_point) + 0.5), site, weight)
            for site, site_kind, site_point, weight in sites
            if site_kind == kind
        ]
        if candidates:
            min_distance, site, _ = min(candidates)
            expected.append(
                (
                    origin,
                    kind,
                    site,
                    min_distance,
                    sum(
                        weight for distance, _, weight in candidates if distance <= 2000
                    ),
                )
            )
    result_df = find_nearest_sites(
        create_df(spark, f"origin int, kind string, {POSITION}", queries),
        create_df(spark, f"site int, kind string, {POSITION}, weight int", sites),
        radius_m=2000,
        fan_out=fan_out,
    )
    assert rows_of(result_df) == sorted(expected)

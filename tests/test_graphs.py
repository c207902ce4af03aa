"""Test the graph operators against brute-force reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tallywalk.operators.graphs import (
    connected_components,
    count_reachable_nodes,
    compute_dependency_levels,
    find_reachable_leaves,
    shortest_paths,
)
from tallywalk.workspace import materialize
from tests.helpers import assert_same_rows, frame

EDGE_SCHEMA = "scope int, src int, dst int"


def generate_edges(seed):
    """Generate a chain, a self-loop, a cycle with a dependent node, and random edges mostly pointing to lower IDs."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    pairs = [pair if rng.random() < 0.1 else (max(pair), min(pair)) for pair in pairs]
    return [
        *pairs,
        *((i + 1, i) for i in range(60, 95)),
        (96, 96),
        (97, 98),
        (98, 97),
        (99, 97),
        (99, 60),
        (99, 60),
    ]


def compute_shortest_distances(edges, start):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def levels(edges, nodes):
    node_levels = {}
    for _ in nodes:
        for node in nodes:
            targets = [dst for src, dst in edges if src == node]
            if all(target in node_levels for target in targets):
                node_levels[node] = 1 + max(
                    (node_levels[target] for target in targets), default=0
                )
    return node_levels


@pytest.fixture(scope="module")
def graphs():
    return {seed: generate_edges(seed) for seed in range(3)}


@pytest.fixture
def edges(spark, graphs):
    return frame(
        spark,
        [(scope, *edge) for scope, graph in graphs.items() for edge in graph],
        EDGE_SCHEMA,
    )


def test_shortest_paths(graphs, edges):
    expected = [
        (scope, src, dst, depth)
        for scope, graph in graphs.items()
        for src in range(100)
        for dst, depth in compute_shortest_distances(graph, src).items()
    ]
    assert_same_rows(shortest_paths(edges, ["scope"]), expected)


def test_weighted_shortest_path_can_use_more_edges(spark):
    rows = [(0, 1, 1), (1, 2, 1), (2, 3, 1), (0, 3, 9), (0, 2, 5), (0, 2, 7), (3, 4, 2)]
    paths = shortest_paths(
        frame(spark, rows, "src int, dst int, length int"), length=col("length")
    )
    assert_same_rows(
        paths.filter("src = 0"), [(0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 5)]
    )


def test_finds_all_paths_through_high_degree_node(spark):
    hub_edges = [(node, 0) for node in range(1, 602)] + [
        (0, node) for node in range(1000, 1502)
    ]
    paths = shortest_paths(frame(spark, hub_edges, "src int, dst int"))
    assert_same_rows(paths.groupBy("depth").count(), [(1, 601 + 502), (2, 601 * 502)])


def test_count_reachable_nodes(graphs, edges):
    expected = []
    for scope, graph in graphs.items():
        for src in range(100):
            if depths := [
                depth
                for dst, depth in compute_shortest_distances(graph, src).items()
                if dst != src
            ]:
                expected.append((scope, src, depths.count(1), len(depths), max(depths)))
    assert_same_rows(count_reachable_nodes(edges, ["scope"]), expected)


def test_counts_long_chain_without_materializing_transitive_closure(spark):
    last_node = 10_000
    chain = spark.range(last_node).selectExpr("id AS src", "id + 1 AS dst")
    root_edges = spark.range(last_node + 1).selectExpr("-1L AS src", "id AS dst")
    expected = [
        (node, 1, last_node - node, last_node - node) for node in range(last_node)
    ] + [(-1, last_node + 1, last_node + 1, 1)]
    assert_same_rows(count_reachable_nodes(chain.union(root_edges)), expected)


def test_dependency_levels(spark, graphs, edges):
    nodes = frame(
        spark,
        [(scope, node) for scope in graphs for node in range(101)],
        "scope int, node int",
    )
    expected = [
        (scope, *item)
        for scope, graph in graphs.items()
        for item in levels(graph, range(101)).items()
    ]
    assert_same_rows(compute_dependency_levels(nodes, edges, ["scope"]), expected)


def test_dependency_levels_have_no_depth_limit(spark):
    nodes = spark.range(3_000).toDF("node")
    chain = nodes.filter("node > 0").selectExpr("node AS src", "node - 1 AS dst")
    assert_same_rows(
        compute_dependency_levels(nodes, chain),
        [(node, node + 1) for node in range(3_000)],
    )


def test_connected_components(spark):
    shuffled = random.Random(1).sample(range(100, 400), 300)
    graph = generate_edges(5) + list(zip(shuffled, shuffled[1:]))
    undirected_edges = graph + [(dst, src) for src, dst in graph]
    component_ids = {
        node: min(compute_shortest_distances(undirected_edges, node), default=node)
        for node in range(100)
    } | dict.fromkeys(shuffled, 100)
    components = connected_components(frame(spark, graph, "src long, dst long"))
    assert_same_rows(
        components,
        [(node, min_id) for node, min_id in component_ids.items() if min_id < node],
    )


def test_connected_components_size_estimate_does_not_grow_with_iterations(spark):
    components = connected_components(
        spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert_same_rows(components, [(node, 0) for node in range(1, 41)])
    assert (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20
    )


def test_reachable_leaves_match_brute_force(spark):
    graph = generate_edges(3)
    leaf_edges = [(node, 1_000 + node % 7) for node in range(0, 100, 5)]
    edges = [
        (src, dst, dst >= 1_000, (src + dst) % 4 == 0)
        for src, dst in graph + leaf_edges
    ]
    certain_edges = [
        (src, dst) for src, dst, _, is_doubtful in edges if not is_doubtful
    ]
    expected = [
        (node, leaf, leaf not in compute_shortest_distances(certain_edges, node))
        for node in {src for src, *_ in edges if src % 3}
        for leaf in compute_shortest_distances(graph + leaf_edges, node)
        if leaf >= 1_000
    ]
    edges_df = frame(
        spark, edges, "src int, dst int, is_leaf boolean, is_doubtful boolean"
    )
    assert_same_rows(
        find_reachable_leaves(edges_df, starts=col("src") % 3 != 0), expected
    )


def test_long_chain_does_not_rematerialize_leaves_of_other_nodes(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        "tallywalk.operators.graphs.materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    monkeypatch.setattr(
        "tallywalk.operators.graphs.stored",
        lambda df, _: materialized.append(materialize(df)) or materialized[-1],
    )
    edges = spark.range(1, 5_001).selectExpr(
        "id AS src", "IF(id <= 16, id - 1, 0) AS dst", "false AS is_doubtful"
    )
    assert (
        find_reachable_leaves(edges.withColumn("is_leaf", col("dst") == 0)).count()
        == 5_000
    )
    assert sum(df.count() for df in materialized) < 6_000

"""Tests comparing the graph operators with pure Python reference results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from stargauge import scratch
from stargauge.operators import graph
from tests.support import NO_BROADCAST, assert_rows_equal, create_df, settings

EDGES_SCHEMA = "a long, b long"


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the labels of the intermediate tables that the graph operators materialize."""
    labels = []
    original_scratch_path = scratch.scratch_path

    def record_scratch_path(spark, label):
        labels.append(label)
        return original_scratch_path(spark, label)

    monkeypatch.setattr(scratch, "scratch_path", record_scratch_path)
    return labels


def test_connected_components_of_long_chain_star_and_clique(spark, stored_steps):
    chain = random.Random(4).sample(range(200), 200)
    star_edges = [(399, leaf) for leaf in range(300, 399)]
    edges = [
        *pairwise(chain),
        *star_edges,
        *combinations(range(500, 505), 2),
        (501, 500),
        (600, 600),
    ]
    components = (range(200), range(300, 400), range(500, 505))
    assert_rows_equal(
        graph.connected_components(create_df(spark, edges, EDGES_SCHEMA)),
        [(node, component[0]) for component in components for node in component],
    )
    assert len(stored_steps) < 25


def test_k_core_prunes_long_chain_in_few_iterations(spark, stored_steps):
    cycle_edges = [*pairwise(range(10)), (9, 0)]
    chain_edges = [(0, 100), *pairwise(range(100, 160))]
    core_df = graph.k_core(create_df(spark, cycle_edges + chain_edges, EDGES_SCHEMA), 2)
    assert_rows_equal(core_df, [(node, 2) for node in range(10)])
    assert stored_steps.count("degrees") < 10


def test_k_core_matches_reference_on_random_graph(spark):
    edges = random.Random(5).sample(list(combinations(range(60), 2)), 115)
    core = build_adjacency(edges)
    while low_degree_nodes := {
        node for node, neighbours in core.items() if len(neighbours) < 3
    }:
        core = {
            node: neighbours - low_degree_nodes
            for node, neighbours in core.items()
            if node not in low_degree_nodes
        }
    assert 0 < len(core) < 50
    assert_rows_equal(
        graph.k_core(create_df(spark, edges, EDGES_SCHEMA), 3),
        [(node, len(neighbours)) for node, neighbours in core.items()],
    )


def test_k_core_avoids_edge_shuffle_when_pruning_few_nodes(spark, monkeypatch, capsys):
    cycle_df = spark.range(50_000).selectExpr("id AS a", "(id + 1) % 50000 AS b")
    edges_df = scratch.materialize(
        cycle_df.union(create_df(spark, [(0, -1), (-1, -2)], EDGES_SCHEMA)), "edges"
    )
    original_lookup = graph.lookup

    def lookup_and_explain(*args):
        joined_df = original_lookup(*args)
        joined_df.explain()
        return joined_df

    monkeypatch.setattr(graph, "lookup", lookup_and_explain)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert graph.k_core(edges_df, 2).count() == 50_000
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plans


def test_k_core_rematerializes_edges_after_pruning_many_nodes(spark, stored_steps):
    leaf_edges = [(3, leaf) for leaf in range(10, 60)]
    core_df = graph.k_core(
        create_df(
            spark, [*combinations(range(3), 2), (0, 3), *leaf_edges], EDGES_SCHEMA
        ),
        2,
    )
    assert_rows_equal(core_df, [(node, 2) for node in range(3)])
    assert stored_steps.count("edges") == 1


def test_page_rank_on_skewed_graph_without_broadcast(spark):
    edges = [*((0, leaf) for leaf in range(1, 3000)), *pairwise(range(1, 40))]
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(3):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            graph.page_rank(
                create_df(spark, edges, EDGES_SCHEMA), iterations=3, damping=0.85
            ),
            [(node, len(adjacency[node]), score) for node, score in scores.items()],
        )

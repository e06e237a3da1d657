"""Test graph algorithms against naive implementations on graphs with a long chain, a hub, cycles and self-loops."""

import random
from collections import Counter
from unittest import mock

import pytest

from tenorbook.operators import graph
from tenorbook.sources import workspace
from tests.helpers import rows, table

NODE_COUNT = 120


def generate_random_edges(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    node_ids = rng.sample(range(NODE_COUNT), NODE_COUNT)
    chain = [(node, node + 1) for node in range(40)]
    hub = [(spoke, 41) for spoke in range(42, 70)]
    cycles = [(70, 71), (71, 72), (72, 70), (73, 72), (74, 74)]
    extra = [
        (rng.randrange(75, NODE_COUNT), rng.randrange(35, NODE_COUNT))
        for _ in range(45)
    ]
    return [
        (node_ids[source], node_ids[target])
        for source, target in chain + hub + cycles + extra + extra[:5]
    ]


def shortest_distances(edges, origin) -> dict[int, int]:
    distances, frontier = {origin: 0}, [origin]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


def get_ancestor_path(parents, node) -> list[int] | None:
    path = [node]
    while path[-1] in parents and len(path) <= NODE_COUNT:
        path.append(parents[path[-1]])
    return path if len(path) <= NODE_COUNT else None


@pytest.mark.parametrize("edges_per_chunk", [1, 7, 1_000])
def test_connected_components_are_independent_of_chunk_size(spark, edges_per_chunk):
    edges = generate_random_edges(edges_per_chunk)
    undirected = edges + [(target, source) for source, target in edges]
    expected = {
        frozenset(shortest_distances(undirected, source))
        for source, target in edges
        if source != target
    }
    labels = rows(
        graph.connected_components(
            table(spark, "source int, target int", edges), edges_per_chunk
        )
    )
    assert {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    } == expected
    assert len(labels) == sum(map(len, expected))


def test_roots_depths_and_subtree_totals(spark):
    parents = dict(generate_random_edges(1))
    paths = {
        node: path
        for node in range(NODE_COUNT)
        if (path := get_ancestor_path(parents, node))
    }
    ancestry = graph.resolve_ancestry(
        table(spark, "node int, parent int", parents.items())
    )
    assert sorted(rows(ancestry.roots)) == [
        (
            (node, paths[node][-1], len(paths[node]) - 1)
            if node in paths
            else (node, None, None)
        )
        for node in sorted(parents)
    ]

    totals = Counter()
    for node, path in paths.items():
        totals.update(dict.fromkeys(path, node))
    weights = table(spark, "node int, weight bigint", [(node, node) for node in paths])
    assert sorted(rows(graph.subtree_totals(weights, ancestry))) == sorted(
        totals.items()
    )


def test_ancestry_iterations_are_logarithmic_in_chain_length(spark):
    ancestry = graph.resolve_ancestry(
        spark.range(1, 1_001).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert sorted(rows(ancestry.roots)) == [(node, 0, node) for node in range(1, 1_001)]
    assert len(ancestry.jumps) == 10


def check_nearest_origins(spark, edges, origins) -> None:
    routes = [
        (node, hops, origin)
        for origin in origins
        for node, hops in shortest_distances(edges, origin).items()
    ]
    expected = {route[0]: route for route in sorted(routes, reverse=True)}
    origins_df = table(spark, "node int", [[origin] for origin in origins])
    result = graph.nearest_origins(
        table(spark, "source int, target int", edges), origins_df
    )
    assert sorted(rows(result)) == sorted(expected.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_origins_breaks_ties_by_lowest_id(spark, seed):
    check_nearest_origins(
        spark,
        generate_random_edges(seed),
        random.Random(seed).choices(range(NODE_COUNT), k=12),
    )


def make_bidirectional_chain(nodes: range) -> list[tuple[int, int]]:
    return [
        edge for node in nodes[:-1] for edge in ((node, node + 1), (node + 1, node))
    ]


def test_chain_with_many_branch_nodes_converges_in_few_iterations(spark):
    shortcuts = [(node, node + 2) for node in range(0, 400, 7)]
    with mock.patch.object(
        graph, "materialise_and_count", wraps=graph.materialise_and_count
    ) as materialise_spy:
        check_nearest_origins(
            spark, make_bidirectional_chain(range(601)) + shortcuts, [600, 0, 500]
        )
    assert materialise_spy.call_count < 30


def test_16x_longer_bidirectional_chain_takes_four_more_iterations(spark):
    write_counts = []
    for length in (17, 257):
        with mock.patch.object(
            workspace, "new_folder", wraps=workspace.new_folder
        ) as new_folder_spy:
            check_nearest_origins(spark, make_bidirectional_chain(range(length)), [0])
        write_counts.append(new_folder_spy.call_count)
    assert write_counts[1] == write_counts[0] + 4

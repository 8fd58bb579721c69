"""Test graph operators against plain Python, on complex graphs and chains too long to traverse edge by edge."""

import random
from collections import defaultdict

import pytest

from evenkeel import ForeignKey, Twin
from evenkeel.operators import graph
from evenkeel.operators.integrity import assign_commit_groups, assign_insert_waves
from evenkeel.sources.scratch import IterationCheckpoint
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
    session_settings,
)

EDGE_SCHEMA = "child int, parent int"


def build_complex_graph():
    """Build a random DAG with a hub, plus a diamond, a self-loop, a duplicate edge and a cycle with descendants."""
    rng = random.Random(3)
    node_ids = rng.sample(range(100, 400), 150)
    edges = [
        (node_ids[n], node_ids[rng.randrange(max(0, n - 12), n)])
        for n in rng.choices(range(1, 150), k=130)
    ]
    edges += [(node_id, node_ids[0]) for node_id in node_ids[100:]]
    edges += [(2, 1), (3, 1), (4, 2), (4, 3), (4, 1), (5, 5), (6, 5), (8, 7), (8, 7)]
    edges += [
        (10, 11),
        (11, 12),
        (12, 10),
        (12, 1),
        (13, 12),
        (14, 13),
        (14, 4),
        (15, 14),
    ]
    return sorted({0, *node_ids, *(node for edge in edges for node in edge)}), edges


def build_shuffled_chain(length=2000):
    """Build a chain with node IDs in random order."""
    node_ids = random.Random(5).sample(range(1, length + 1), length)
    return node_ids, list(zip(node_ids[1:], node_ids))


def compute_distances(start, neighbours, limit=None):
    distances, frontier = {start: 0}, [start]
    while frontier and distances[frontier[0]] != limit:
        depth = distances[frontier[0]] + 1
        frontier = list(
            {
                neighbour
                for node in frontier
                for neighbour in neighbours[node]
                if neighbour not in distances
            }
        )
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
    return neighbours


def compute_expected_levels(nodes, edges):
    parents, levels = build_adjacency_list(edges), {}
    while ready := [
        node for node in nodes if node not in levels and parents[node] <= levels.keys()
    ]:
        levels.update(
            {
                node: 1 + max((levels[parent] for parent in parents[node]), default=-1)
                for node in ready
            }
        )
    return [(node, levels.get(node)) for node in nodes]


def create_nodes_df(spark, nodes):
    return create_df(spark, "node int", [(node,) for node in nodes])


@pytest.fixture
def steps(monkeypatch):
    """Count iterations per checkpoint, and fail the test if any count exceeds 25."""
    iteration_counts = defaultdict(int)
    original_advance = IterationCheckpoint.advance

    def count_and_advance(checkpoint, *args):
        iteration_counts[checkpoint] += 1
        assert (
            iteration_counts[checkpoint] <= 25
        ), "the iteration is walking link by link"
        return original_advance(checkpoint, *args)

    monkeypatch.setattr(IterationCheckpoint, "advance", count_and_advance)
    return iteration_counts


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_components_match_brute_force(spark, settings):
    nodes, edges = build_complex_graph()
    neighbours = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    with session_settings(spark, settings):
        components_df = graph.connected_components(
            create_nodes_df(spark, nodes),
            create_df(spark, EDGE_SCHEMA, [*edges, (0, None)]),
        )
        assert_same_rows(
            components_df,
            [(node, min(compute_distances(node, neighbours))) for node in nodes],
        )


def test_converged_components_are_excluded_from_later_iterations(
    spark, as_if_large, monkeypatch
):
    row_counts = []
    original_lower_labels = graph._lower_labels
    monkeypatch.setattr(
        graph,
        "_lower_labels",
        lambda df, *args: row_counts.append(df.count())
        or original_lower_labels(df, *args),
    )
    nodes, edges = build_shuffled_chain(30)
    star_edges = [(node, node // 10 * 10) for node in range(100, 1000)]
    nodes_df = create_nodes_df(spark, [*nodes, *range(100, 1000)])
    components_df = graph.connected_components(
        nodes_df, create_df(spark, EDGE_SCHEMA, edges + star_edges)
    )
    assert_same_rows(components_df, [(node, 1) for node in nodes] + star_edges)
    assert row_counts[0] == 930 and set(row_counts[1:]) == {30}


def test_small_graph_iterations_need_no_exchange(spark, monkeypatch):
    original_advance = IterationCheckpoint.advance
    plans = []

    def record_plan_and_advance(checkpoint, df, unconverged):
        plans.append(get_executed_plan(df))
        return original_advance(checkpoint, df, unconverged)

    monkeypatch.setattr(IterationCheckpoint, "advance", record_plan_and_advance)
    nodes_df = create_df(spark, "node int", [(1,), (2,), (3,)])
    edges_df = create_df(spark, EDGE_SCHEMA, [(1, 2), (2, 3)])
    for algorithm in (graph.connected_components, graph.load_levels, graph.ancestors):
        algorithm(nodes_df, edges_df)
    assert plans and not [plan for plan in plans if "Exchange" in plan]


def test_levels_match_brute_force(spark):
    nodes, edges = build_complex_graph()
    levels_df = graph.load_levels(
        create_nodes_df(spark, nodes),
        create_df(spark, EDGE_SCHEMA, [*edges, (0, None)]),
    )
    assert_same_rows(levels_df, compute_expected_levels(nodes, edges))


@pytest.mark.parametrize("limit", [None, 3])
def test_ancestors_match_brute_force(spark, limit):
    nodes, edges = build_complex_graph()
    start_nodes_df = create_df(
        spark, "search int, node int", [(node, node) for node in nodes]
    )
    parents = build_adjacency_list(edges)
    expected = [
        (start, *node_distance)
        for start in nodes
        for node_distance in compute_distances(start, parents, limit).items()
    ]
    assert_same_rows(
        graph.ancestors(start_nodes_df, create_df(spark, EDGE_SCHEMA, edges), limit),
        expected,
    )


def test_graph_without_edges(spark):
    nodes_df = create_nodes_df(spark, [1])
    edges_df = create_df(spark, EDGE_SCHEMA)
    assert_same_rows(graph.connected_components(nodes_df, edges_df), [(1, 1)])
    assert_same_rows(graph.load_levels(nodes_df, edges_df), [(1, 0)])
    assert_same_rows(graph.ancestors(nodes_df, edges_df), [(1, 0)])


def test_components_converge_quickly_on_long_chain(spark, steps):
    nodes, edges = build_shuffled_chain()
    components_df = graph.connected_components(
        create_nodes_df(spark, nodes), create_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(components_df, [(node, 1) for node in nodes])


def test_levels_converge_quickly_on_long_chain_with_hub(spark, steps):
    nodes, edges = build_shuffled_chain()
    cyclic_chain_edges = [(-node, -parent) for node, parent in edges] + [
        (-nodes[0], -nodes[5])
    ]
    edges = create_df(
        spark,
        EDGE_SCHEMA,
        edges
        + cyclic_chain_edges
        + [(sign * node, 0) for node in nodes for sign in (1, -1)],
    )
    levels_df = graph.load_levels(
        create_nodes_df(spark, nodes + [-node for node in nodes]), edges
    )
    assert_same_rows(
        levels_df,
        [row for n, node in enumerate(nodes) for row in [(node, n + 1), (-node, None)]],
    )


def test_ancestors_converge_quickly_on_long_chain_with_hub(spark, steps):
    nodes, edges = build_shuffled_chain()
    edges = create_df(spark, EDGE_SCHEMA, edges + [(node, 0) for node in nodes])
    ancestors_df = graph.ancestors(create_nodes_df(spark, nodes[-1:]), edges)
    assert_same_rows(
        ancestors_df, [(0, 1), *((node, n) for n, node in enumerate(reversed(nodes)))]
    )


def test_insert_waves_and_commit_groups_with_composite_key(spark):
    schema = "site int, no int, boss_site int, boss_no int"
    rows = [
        (1, 1, None, None),
        (1, 2, 1, 1),
        (2, 1, 1, 2),
        (2, 2, 2, 2),
        (3, 1, 3, 2),
        (3, 2, 3, 1),
        (4, 1, 1, None),
    ]
    twin = Twin(
        "STAFF",
        create_df(spark, schema, rows),
        create_df(spark, schema, rows[:1]),
        ("site", "no"),
    )
    boss_fk = ForeignKey(["boss_site", "boss_no"], "STAFF")
    expected_waves = [
        (1, 2, 0),
        (2, 1, 1),
        (2, 2, 0),
        (3, 1, None),
        (3, 2, None),
        (4, 1, 0),
    ]
    assert_same_rows(
        assign_insert_waves(twin, boss_fk).drop("needs_deferral"), expected_waves
    )
    expected_groups = [((1, 1), 3, 2), ((2, 2), 1, 1), ((3, 1), 2, 2), ((4, 1), 1, 1)]
    assert_same_rows(
        assign_commit_groups(twin, boss_fk).drop("site", "no").distinct(),
        expected_groups,
    )

"""Test the graph algorithms against a reference breadth-first search."""

import random
from collections import defaultdict, deque

import pyarrow as pa
import pytest

from fieldatlas.operators.graph import components, bfs_distances, shortest_paths
from fieldatlas.operators.lineage import find_removable_fields
from tests.builders import make_df, stored
from tests.comparing import collect_tuples


def _make_edges_df(spark, edges):
    sources, targets = zip(*edges, strict=True)
    return spark.createDataFrame(pa.table({"source": sources, "target": targets}))


def _shortest_path_lengths(edges, start):
    """Return the length of the shortest non-empty path from `start` to each reachable node."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {}, deque([(start, 0)])
    while queue:
        node, depth = queue.popleft()
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = depth + 1
                queue.append((target, depth + 1))
    return distances


def _make_ring_with_shortcuts(length, n_shortcuts):
    """Build a shuffled ring with shortcuts, duplicate edges, a self-loop and a disconnected path."""
    rng = random.Random(length)
    nodes = [f"n{i}" for i in range(length)]
    rng.shuffle(nodes)
    ring = list(zip(nodes, nodes[1:] + nodes[:1], strict=True))
    starts = rng.sample(range(length - 4), n_shortcuts)
    shortcuts = [(nodes[start], nodes[start + rng.randrange(2, 5)]) for start in starts]
    return [
        *ring,
        *shortcuts,
        *ring[:2],
        ("loop", "loop"),
        ("é", ""),
        ("𠮷", "é"),
        ("ｚ", "𠮷"),
    ]


def test_shortest_paths(spark):
    edges = _make_ring_with_shortcuts(70, 8)
    expected = {
        (s, t, depth)
        for s, _ in edges
        for t, depth in _shortest_path_lengths(edges, s).items()
    }
    assert collect_tuples(shortest_paths(_make_edges_df(spark, edges))) == sorted(
        expected
    )


@pytest.mark.parametrize(("length", "budget"), [(400, 10**6), (30, 60), (14, -1)])
def test_bfs_distances_with_and_without_multi_hop_steps(spark, length, budget):
    edges = _make_ring_with_shortcuts(length, length // 8)
    expected = {
        node: depth
        for node, depth in _shortest_path_lengths(edges, "n0").items()
        if node != "n0"
    }
    assert collect_tuples(
        bfs_distances("n0", _make_edges_df(spark, edges), budget)
    ) == sorted(expected.items())


def test_connected_components_of_ring_star_and_disconnected_subgraphs(spark):
    edges = _make_ring_with_shortcuts(60, 5) + [
        (f"spoke{i}", "the hub") for i in range(40)
    ]
    undirected_edges = edges + [(target, source) for source, target in edges]
    roots = {
        node: min(_shortest_path_lengths(undirected_edges, node))
        for node, _ in undirected_edges
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_tuples(components(_make_edges_df(spark, edges))) == expected


def test_unused_fields_in_dependency_cycle_are_removable(spark):
    rows = [
        stored("m", "e", "v.used", sql="${needed} + ${TABLE}.x", times_used=1),
        stored("m", "other", "v.needed", sql="${w.deep}"),
        stored("m", "e", "w.deep"),
        stored("m", "e", "v.ping", sql="${pong}"),
        stored("m", "e", "v.pong", sql="${ping} ${used}"),
        stored("m", "e", "", sql="${v.ping}"),
    ]
    assert collect_tuples(
        find_removable_fields(make_df(spark, "stored_fields", rows))
    ) == [
        ("", True, None),
        ("v.needed", False, 1),
        ("v.ping", True, None),
        ("v.pong", True, None),
        ("w.deep", False, 2),
    ]

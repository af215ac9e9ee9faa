import random

import pytest

from postsieve.operators.components import connected_components

GRAPHS = {
    "chain": [(node, node + 1) for node in range(200)],
    "stars": [(hub, leaf) for leaf in range(2, 300) for hub in [leaf % 2]],
    "sparse": [tuple(random.Random(seed).sample(range(400), 2)) for seed in range(220)],
}


def brute_force_components(edges):
    groups = []
    for edge in map(set, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


@pytest.mark.parametrize("task_edges", [40, 10_000])
@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force(spark, shape, task_edges):
    edges = [(str(a), str(b)) for a, b in GRAPHS[shape]] + [
        ("alone", "alone"),
        ("", "ü"),
        ("ü", ""),
    ]
    nodes_by_component = {}
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, component in connected_components(edges_df, task_edges).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())

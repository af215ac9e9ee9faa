"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each step merges every node
into the neighbour with the lowest hash, which shrinks any graph, long chains included, by a constant factor on
average. The number of steps therefore grows with the logarithm of the graph's size, not with its diameter.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postsieve.operators.skew import salted_lookup
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_EDGES_PER_TASK = 200_000

Node = str | int


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) rows for an edge list with string or bigint columns ``a`` and ``b``.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded. The graph is contracted
    until at most ``max_edges_per_task`` edges remain, then a single task finishes with union-find.
    """
    mappings: list[DataFrame] = []
    while True:
        edges = materialize(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.count() <= max_edges_per_task:
            break
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        edges = _contract_edges(edges, mappings[-1])

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _union_find, edges.toDF("node", "component").schema
        )
    )
    for mapping in reversed(mappings):
        labelled = salted_lookup(
            mapping,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "node",
            "left",
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the node with the lowest hash among itself and its neighbours."""
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS rank, a AS node), struct(xxhash64({seed}, b) AS rank, b AS node))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS lowest"
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        with_leader = salted_lookup(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            other_endpoint,
        )
        edges = with_leader.select(
            col("leader").alias(endpoint), other_endpoint
        ).distinct()
    return edges


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if nodes := list(parents):
        yield pa.record_batch(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )

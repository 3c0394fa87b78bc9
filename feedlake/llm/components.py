"""Distributed connected components for graphs too large for a single machine.

Each iteration co-locates a node's edges in one task, which contracts its edges into stars rooted
at their smallest nodes. Pointer jumping then redirects every edge to its grandparent. Edges are
partitioned by their larger endpoint, so the centre of a huge star never becomes a hot key. This is
the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond", 2014,
with larger local steps.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.operators.tasks import map_partitions, iter_rows
from feedlake.storage.scratch import stage

EDGE_SCHEMA = "node BIGINT, parent BIGINT"


def _bounded_union_find(
    edges: Iterable[tuple[int, int]], max_nodes: int
) -> Iterator[tuple[int, int]]:
    """Run union-find in bounded memory, flushing state only when the source node changes."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    previous_node = None
    for node, neighbour in edges:
        if len(parents) >= max_nodes and node != previous_node:
            yield from ((child, find_root(child)) for child in parents)
            parents.clear()
        min_root, max_root = sorted((find_root(node), find_root(neighbour)))
        if min_root != max_root:
            parents[max_root] = min_root
        previous_node = node
    yield from ((child, find_root(child)) for child in parents)


def connected_components(edges: DataFrame, nodes_per_task: int = 500_000) -> DataFrame:
    """Compute connected components from undirected (`node`, `parent`) edges.

    Returns one row per `node`, with the smallest node of its component as `parent`. The smallest
    node itself has no row.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        return _bounded_union_find(iter_rows(batches), nodes_per_task)

    edges = stage(edges.select("node", "parent"), "links")
    # Larger partitions contract more edges, so coalesce to full-size tasks for the first iteration.
    partitioned = edges.coalesce(edges.count() // nodes_per_task + 1)
    while True:
        edges = stage(
            map_partitions(partitioned, contract_partition, EDGE_SCHEMA), "stars"
        )
        endpoints = edges.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        parent_bounds = F.min("parent").alias("least"), F.max("parent").alias("most")
        nodes = stage(endpoints.groupBy("node").agg(*parent_bounds), "nodes")
        unconverged = nodes.filter("least < most").selectExpr("node AS parent", "least")
        if unconverged.isEmpty():
            return nodes.filter("least < node").selectExpr("node", "least AS parent")
        reparented = join_lookup(edges, unconverged, ["parent"], ["node"], "left")
        reparented = reparented.selectExpr("node", "coalesce(least, parent) AS parent")
        partitioned = reparented.repartition("node").sortWithinPartitions("node")

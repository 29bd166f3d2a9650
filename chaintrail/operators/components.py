"""Connected components of a large graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It needs a logarithmic number of iterations regardless
of path length. Neighbourhood minima use aggregations, so no task collects all edges of a
high-degree node. Each task also contracts its local edges between iterations to converge faster.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.functions.workers import register_module_by_value
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.scratch import Scratch

register_module_by_value(__name__)

# A task flushes its contracted edges once it has buffered this many nodes.
NODES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the columns `node` and `root`, both string or both bigint, with `root` less than
    `node`. Each iteration is checkpointed to scratch storage and deleted once the next is saved.
    """

    def contract_and_save(graph: DataFrame) -> tuple[DataFrame, Scratch]:
        stars = graph.mapInArrow(
            lambda batches: _contract_local_edges(batches, nodes_per_task), graph.schema
        )
        scratch = Scratch(graph.sparkSession)
        return scratch.save(stars), scratch

    edges, checkpoint = contract_and_save(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        with checkpoint:
            edges, checkpoint = contract_and_save(_small_star(_large_star(edges)))
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = splittable_join(edges, min_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (
        splittable_join(edges, _min_roots(edges), ["node"])
        .selectExpr("explode(array(node, root)) AS node", "least AS root")
        .filter("node != root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (vertex, leaf)")
    degrees = endpoints.groupBy("vertex").agg(
        F.expr("count(*) AS edges"), F.expr("any(leaf) AS leaf")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace a partition's edges with stars that have the same components."""
    parents: dict[str, str] = {}

    def find(node: str) -> str:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        stars = pa.record_batch({"node": nodes, "root": [find(node) for node in nodes]})
        parents.clear()
        return stars

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield flush()
    if parents:
        yield flush()

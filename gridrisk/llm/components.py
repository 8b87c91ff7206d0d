"""Distributed connected components over an edge list.

Each node keeps edges only to nodes that precede it in a random order. Each task merges the edges in
its partition, and nodes left with several parents are resolved in the next round. The result is a
forest, which is flattened by pointer jumping. To avoid skew, a high-degree node is never used as
the shuffle key for its children.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridrisk.llm.bagminhash import mix64
from gridrisk.llm.scratch import ScratchSpace
from gridrisk.operators.joins import lookup

FOREST_SCHEMA = "node BIGINT, parent BIGINT, unsettled BOOLEAN"


def _merge_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the lowest-ranked node of its component within the partition."""
    edge_batches = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    edges = np.concatenate(edge_batches, axis=1)
    _, first_idx, ranks = np.unique(mix64(edges.view(np.uint64)), True, True)
    nodes = edges.ravel()[first_idx]
    ranks = ranks.reshape(edges.shape)
    unresolved = np.any(ranks[0] <= ranks[1]) or np.bincount(ranks[0]).max() > 1
    root = np.arange(len(nodes))
    while np.any((edge_roots := root[ranks])[0] != edge_roots[1]):
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    columns = [
        nodes[non_roots],
        nodes[root[non_roots]],
        np.full(len(non_roots), unresolved),
    ]
    yield pa.record_batch(columns, names=["node", "parent", "unsettled"])


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root endpoint of the ``(node, parent)`` edges."""
    forest = edges.select("node", "parent").mapInArrow(
        _merge_partition_components, FOREST_SCHEMA
    )
    while True:
        repartitioned = forest.select("node", "parent").repartition("node").distinct()
        forest = scratch.table(
            repartitioned.mapInArrow(_merge_partition_components, FOREST_SCHEMA)
        )
        if forest.filter("unsettled").isEmpty():
            break
    while True:
        grandparents = forest.selectExpr("node AS parent", "parent AS grandparent")
        forest = scratch.table(
            lookup(forest, grandparents, ["parent"], ["node"]).selectExpr(
                "node",
                "nvl(grandparent, parent) AS parent",
                "grandparent IS NOT NULL AS moved",
            )
        )
        if forest.filter("moved").isEmpty():
            return forest.selectExpr("node", "parent AS root")

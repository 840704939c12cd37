"""Compute connected components over a distributed edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.frames import salted_join, materialize

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 1 << 20

Edges = tuple[np.ndarray, np.ndarray]


def contract_edges(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to a smaller set with the same connectivity, using a bounded buffer.

    Each node is linked to the smallest node reachable from it, so a clique becomes a star.
    """
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += len(edges[0])
        if n_buffered >= EDGE_BATCH_SIZE:
            buffer = [_to_star_edges(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered >= EDGE_BATCH_SIZE // 2:
                yield pa.record_batch(list(buffer.pop()), names=["node", "parent"])
                n_buffered = 0
    if buffer:
        yield pa.record_batch(list(_to_star_edges(buffer)), names=["node", "parent"])


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``, omitting the roots.

    Every edge must point from a ``node`` to a smaller ``parent``. In each iteration a node keeps
    its smallest parent, links its other parents to that one, and jumps to its grandparent. This
    halves path lengths, so even long chains converge in a few iterations. Joins are salted to
    handle skew from nodes with many parents or many children.
    """
    while True:
        edges = edges.select("node", "parent")
        by_node = edges.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("n_rows")
        )
        min_parents = by_node.selectExpr("node", "lowest AS parent")
        parent_edges = (
            salted_join(edges, by_node.filter("n_rows > 1"), ["node"], F.col("parent"))
            .filter("parent != lowest")
            .selectExpr("parent AS node", "lowest AS parent")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        grandparents = (
            edges.selectExpr("stack(2, node, parent, 0, parent, NULL, 1)")
            .toDF("parent", "grandparent", "children")
            .groupBy("parent")
            .agg(
                F.min("grandparent").alias("grandparent"),
                F.sum("children").alias("n_rows"),
            )
            .filter("n_rows > 0")
        )
        shortcut_edges = salted_join(
            min_parents, grandparents, ["parent"], F.col("node"), "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        edges = materialize(
            shortcut_edges.unionByName(parent_edges.withColumn("moved", F.lit(True))),
            "links",
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _to_star_edges(edge_batches: list[Edges]) -> Edges:
    lefts, rights = zip(*edge_batches)
    nodes, node_indices = np.unique(
        np.concatenate([*lefts, *rights]), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]

"""Connected components of a similarity graph, both task-local and distributed."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from tenantlens.operators.joins import lookup
from tenantlens.scratch import Scratch


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to `num_nodes` - 1.

    Tasks emit these roots instead of edges, so n duplicates produce n rows rather than n squared.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node in the (node, root) edges with its `component`, the smallest reachable node.

    The smallest node of each component is omitted. Each iteration picks a node's smallest
    neighbour as its parent, points the node at its grandparent, and rewires all other edges to
    the parents of their endpoints. Path lengths halve until only star graphs remain. A node's
    edges are only aggregated or joined, so a high-degree node is spread over many tasks.
    """
    current_edges = scratch.write(
        _canonicalize_edges(edges.select("node", "root", lit(True).alias("moved")))
    )
    while not current_edges.where("moved").isEmpty():
        parents = current_edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = lookup(
            lookup(current_edges, parents, ["node"]),
            parents.toDF("root", "above"),
            ["root"],
        )
        is_parent = col("root") == col("parent")
        rewired_edges = with_parents.select(
            when(is_parent, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "root").alias("root"),
            (~is_parent | isnotnull("above")).alias("moved"),
        )
        previous_edges = current_edges
        current_edges = scratch.write(_canonicalize_edges(rewired_edges))
        scratch.release(previous_edges)
    return current_edges.select("node", col("root").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, point each edge at its smaller endpoint, and deduplicate."""
    return (
        edges.where("node != root")
        .groupBy(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        .agg(F.max("moved").alias("moved"))
    )

"""Connected components, with an iteration count logarithmic in the path length.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Between steps, each task contracts its local edges, similar to a
partial aggregation. No step collects an adjacency list, so a high-degree node is just a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.skew import hot_keys, salted_join
from trendlift.sources.scratch import materialize, drop_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to its component's ``root``.

    The root is the smallest node in the component.
    """
    edges = _contract_edges(edge_list.dropna().toDF("node", "root"))
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = _large_star(edges)
        edges = _small_star(large_star_edges)
        drop_materialized(previous_edges, large_star_edges)
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def local_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph.

    Nodes are numbered from 0. ``edges`` has two rows and one column per edge.
    """
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_join(
        edges, min_roots, "root", "left", hot_left=hot_keys(edges, "root")
    )
    return _contract_edges(
        joined.select("node", F.coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = salted_join(edges, min_roots, "node", hot_left=hot_keys(edges, "node"))
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _contract_edges(
        joined.select(source.alias("node"), F.col("smallest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("role") == "node").alias("as_node"),
    )
    return degrees.where("as_node > 0 AND edges > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInPandas(_contract_batches, edges.schema).distinct())


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rewrite each batch's edges so nodes point to the smallest node in their local component."""
    for batch in batches:
        nodes, codes = np.unique(
            pd.concat([batch["node"], batch["root"]]), return_inverse=True
        )
        root = local_connected_components(len(nodes), codes.reshape(2, -1))
        is_child = root != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_child], "root": nodes[root[is_child]]})

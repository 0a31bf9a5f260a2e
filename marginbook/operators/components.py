"""Connected components for graphs that may have long paths and high-degree nodes.

Edges are rewired by the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), whose iteration count grows with the
logarithm of the component size. Before each iteration, every task also contracts its local edges,
which resolves most small components without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each ``node`` connected to another with the smallest node in its ``component``."""
    pairs = edges.select(col(source_col).alias("node"), col(target_col).alias("parent"))
    parent_edges = materialize(_contract_locally(pairs.where("node != parent")))
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(
            _contract_locally(_small_star(materialize(_large_star(parent_edges))))
        )
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.union(roots).withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, is_child)"
    )
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("links"), F.max("is_child").alias("child")
    )
    return degrees.where("child AND links > 1").isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min(edges["parent"]).alias("lowest")
    )
    return join_skewed(edges, materialize(min_parents), [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    new_parent = coalesce("lowest", "parent").alias("parent")
    return _with_min_parent(edges, "parent").select("node", new_parent).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    edge_exprs = ["IF(parent = lowest, node, parent) AS node", "lowest AS parent"]
    return _with_min_parent(edges, "node").selectExpr(*edge_exprs).distinct()


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch of edges into an equivalent star forest using union-find."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(
                batch[["node", "parent"]].to_numpy().ravel(), sort=True
            )
            left, right = codes[0::2], codes[1::2]
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                root_pairs = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, root_pairs[1], root_pairs[0])
                while (root != root[root]).any():
                    root = root[root]
            has_parent = root != np.arange(len(nodes))
            yield pd.DataFrame(
                {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
            )

    return edges.mapInPandas(contract, edges.schema)

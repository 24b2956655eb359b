"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common.documents import Workspace


def connected_components(edges_df: DataFrame, checkpoint: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two integer columns. In each iteration, every node takes its smallest neighbour as its
    parent. Leaves, which have no other neighbour, are pruned. Each remaining node is linked to its grandparent,
    and its other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019). The edge count never
    grows, path lengths halve in each iteration, and high-degree nodes only appear in a partial aggregation and
    in joins where Spark can split skewed partitions. Finally, roots are propagated to the leaves in reverse
    pruning order.
    """
    leaf_dfs, edges_df = [], _orient_edges(edges_df)
    while True:
        edges_df = checkpoint(edges_df)
        nodes_df = checkpoint(_find_parents(edges_df))
        leaf_dfs.append(nodes_df.where("is_leaf").select("node", "parent"))
        parents_df = nodes_df.where("NOT is_leaf").select("node", "parent")
        if parents_df.isEmpty():
            break
        parent_lookup_df = parents_df.toDF("other", "above")
        parent_edges_df = parents_df.toDF("node", "other")
        rewired_edges_df = (
            edges_df.join(parents_df, "node")
            .where("other != parent")
            .select("parent", "other")
        )
        next_edges_df = parent_edges_df.union(rewired_edges_df).join(
            parent_lookup_df, "other", "left"
        )
        edges_df = _orient_edges(
            next_edges_df.select("node", F.coalesce("above", "other"))
        )

    roots_df = leaf_dfs.pop()
    while leaf_dfs:
        resolved_df = checkpoint(roots_df).toDF("parent", "root")
        joined_df = leaf_dfs.pop().join(resolved_df, "parent", "left")
        roots_df = joined_df.selectExpr("node", "coalesce(root, parent) AS root").union(
            resolved_df
        )
    return roots_df.toDF("node", "root")


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its smallest neighbour and whether that is its only one."""
    return (
        edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(
            F.min("other").alias("parent"), F.expr("min(other) = max(other) AS is_leaf")
        )
        .where("parent < node")
    )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, dropping self-loops."""
    endpoints_df = edges_df.toDF("a", "b").where("a != b")
    return endpoints_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )

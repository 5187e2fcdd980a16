"""Connected components with DataFrame joins.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Path lengths shrink geometrically, the edge count never grows, and
the only per-node aggregate is a minimum, so no task has to hold an entire component in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize


def group_by_shared_values(
    df: DataFrame, node_col: str, value_col: str, component_col: str
) -> DataFrame:
    """Group nodes that share a value, directly or transitively, into connected components.

    Nodes that share a value are each linked to the smallest of them rather than pairwise.

    Args:
        df: Rows that associate a node in ``node_col`` with a value in ``value_col``.
        component_col: Name of the output column, which holds the component's smallest node.

    Returns:
        One row per node, excluding the smallest node of each component.
    """
    df = materialize(df.select(node_col, value_col).dropna().distinct())
    parents = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("parent"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return connected_components(
        join_lookup(df, parents, [value_col]).select(node_col, "parent"),
        node_col,
        component_col,
    )


def connected_components(
    pairs: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Find the connected components of the graph given by the two-column edge list ``pairs``.

    Returns:
        The columns ``node_col`` and ``component_col`` for every node except the smallest of each component.
    """
    directed = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = materialize(directed.filter(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(
        F.col("node").alias(node_col), F.col("parent").alias(component_col)
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent. Edges always point from a ``node`` to a smaller ``parent``."""
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparent = join_lookup(edges, grandparents, ["parent"], "left")
    return with_grandparent.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = join_lookup(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("side") == 0).alias("has_parent")
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()

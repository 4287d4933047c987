"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from splitline.llm.workspace import Workspace


def find_connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. These root nodes get no row.

    ``edges`` has the endpoints ``a`` and ``b``. In each iteration, a node with smaller neighbours takes the smallest
    as its parent. The edge to the parent is redirected to the grandparent, and all other edges to their endpoints'
    parents, so chain lengths halve and the edge count never grows (based on Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019).
    """
    edges = _orient_edges(edges)
    while True:
        parents = work.lookup(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("component"))
        )
        with_parents = edges.join(parents.toDF("a", "above_a"), "a").join(
            parents.toDF("b", "above_b"), "b", "left"
        )
        is_parent_edge = col("b") == col("above_a")
        if with_parents.filter(~is_parent_edge | col("above_b").isNotNull()).isEmpty():
            return parents
        redirected_edges = with_parents.select(
            when(is_parent_edge, col("a")).otherwise(col("above_a")).alias("a"),
            coalesce("above_b", "b").alias("b"),
        )
        edges = work.stage(_orient_edges(redirected_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )

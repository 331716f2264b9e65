"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``, ``b`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each step is a per-node minimum followed by a join, so adjacency lists are never
    collected and the edge count never grows. A path graph converges in a logarithmic number of steps.
    """
    directed_edges = undirected_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpointed(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        expr("stack(2, node, true, root, false) AS (node, points)")
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )

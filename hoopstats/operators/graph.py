"""Shortest paths between members connected by shared group membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed


def nearest_sources(
    memberships: DataFrame, id_col: str, group_cols: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Find each reachable member's nearest source and its ``distance`` in hops. Ties go to the lowest source ID.

    Runs a multi-source breadth-first search on the bipartite member-group graph until the frontier is empty,
    without materialising member pairs. Visited members and groups are pruned, so each iteration reads only the
    remaining edges. Neither DataFrame may contain nulls.

    Returns:
        The column named by ``id_col``, ``distance`` and ``nearest_id``.
    """
    min_source_id = F.min("nearest_id").alias("nearest_id")
    is_reached = col("nearest_id").isNotNull()
    edges = checkpointed(memberships.select(id_col, *group_cols).distinct())
    frontier = checkpointed(
        sources.select(id_col, col(id_col).alias("nearest_id")).distinct()
    )
    visited = frontier.withColumn("distance", lit(0).cast("bigint"))
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        new_groups = (
            lookup_join(edges, frontier, [id_col], "inner")
            .groupBy(*group_cols)
            .agg(min_source_id)
        )
        joined = checkpointed(
            lookup_join(
                lookup_join(edges, frontier, [id_col], "left_anti"),
                new_groups,
                group_cols,
            )
        )
        frontier = checkpointed(
            joined.filter(is_reached).groupBy(id_col).agg(min_source_id)
        )
        edges = joined.filter(~is_reached).drop("nearest_id")
        visited = visited.unionByName(
            frontier.withColumn("distance", lit(distance).cast("bigint"))
        )
    return visited.select(id_col, "distance", "nearest_id")

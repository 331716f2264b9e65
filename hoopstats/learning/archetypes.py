"""Cluster player seasons into playing-style archetypes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, sqrt

from hoopstats.models.base import PROFILE_STATS, season_profiles
from hoopstats.runtime import checkpointed
from hoopstats.sources.catalog import publish_table
from hoopstats.sources.warehouse import Warehouse

_MIN_TASKS = 8
_PROFILES_PER_TASK = 500_000
# Floating-point error can give a constant statistic a standard deviation this small.
_EPSILON = 1e-12
_PROFILE_KEY = ("player_id", "season_id")


def player_archetypes(
    player_games: DataFrame, warehouse: Warehouse, k: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each season profile to one of ``k`` archetypes using k-means on its standardised statistics.

    ``distance`` is the Euclidean distance from the profile to its centroid. Publishes ``archetype_scaling`` (each
    statistic's mean and standard deviation) and ``archetype_centres`` so that new seasons can be assigned.
    """
    profiles = checkpointed(season_profiles(player_games))
    moments = profiles.selectExpr(
        "count(*) AS profiles",
        *(
            f"struct(avg({stat}) AS mean, stddev_pop({stat}) AS deviation) AS {stat}"
            for stat in PROFILE_STATS
        ),
    )
    scaling = publish_table(warehouse, "archetype_scaling", moments).first()
    z_scores = {
        stat: (col(stat) - scaling[stat].mean) / scaling[stat].deviation
        for stat in PROFILE_STATS
        if scaling.profiles and scaling[stat].deviation > _EPSILON
    }
    scaled = profiles.withColumns(
        {stat: z_scores.get(stat, lit(0.0)) for stat in PROFILE_STATS}
    )

    # K-means needs at least two distinct points.
    clustered = (
        _cluster(scaled, scaling.profiles, k, seed)
        if z_scores
        else scaled.withColumn("prediction", lit(0))
    )
    assigned = clustered.withColumn("archetype", col("prediction").cast("bigint"))
    means = assigned.groupBy("archetype").agg(
        *(avg(stat).alias(f"centre_{stat}") for stat in PROFILE_STATS)
    )
    centroids = publish_table(warehouse, "archetype_centres", means)
    distance = sqrt(
        sum((col(stat) - col(f"centre_{stat}")) ** 2 for stat in PROFILE_STATS)
    )
    return assigned.join(centroids, "archetype").select(
        *_PROFILE_KEY, "total_min", "archetype", distance.alias("distance")
    )


def _cluster(scaled: DataFrame, num_profiles: int, k: int, seed: int) -> DataFrame:
    vectors = VectorAssembler(
        inputCols=list(PROFILE_STATS), outputCol="features"
    ).transform(scaled)
    # K-means samples its initial centroids per partition, so partition and sort deterministically for reproducibility.
    num_partitions = max(_MIN_TASKS, num_profiles // _PROFILES_PER_TASK)
    repartitioned = vectors.repartition(
        num_partitions, *_PROFILE_KEY
    ).sortWithinPartitions(*_PROFILE_KEY)
    return KMeans(k=k, seed=seed, tol=1e-2).fit(repartitioned).transform(vectors)

"""An exact k-nearest-neighbour self-join for low-dimensional points."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pandas_udf, struct, xxhash64

from hoopstats.operators.ranking import top_k_rows
from hoopstats.runtime import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_POINTS = 100_000
_LEAF_POINTS = 128
# Together these cap the sample at about two million points and the grid serialised to each task at one megabyte.
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 32
# Maximum offset added to each search coordinate, so that duplicate points can still be split across cells.
_JITTER = 1e-10


class KDTreeGrid:
    """The top levels of a k-d tree, partitioning space into ``2 ** depth`` cells with equal shares of a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axes = np.zeros(2**depth, int)
        self.cuts = np.zeros(2**depth)
        subsets = {1: sample}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            if len(subset):
                self.axes[node] = subset.var(axis=0).argmax()
                self.cuts[node] = np.median(subset[:, self.axes[node]])
            right_mask = subset[:, self.axes[node]] > self.cuts[node]
            subsets[2 * node], subsets[2 * node + 1] = (
                subset[~right_mask],
                subset[right_mask],
            )

    def within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell IDs for a radius query.

        The cells containing the points come first, followed by all other cells strictly within each point's radius.
        """
        idx = np.arange(len(points))
        node = np.ones(len(points), int)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            offset = points[idx, self.axes[node]] - self.cuts[node]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(idx)), self.axes[node]] = offset**2
            visit_far = far_sq_offsets.sum(axis=1) < sq_radius[idx]
            near_child = 2 * node + (offset > 0)
            idx = np.concatenate([idx, idx[visit_far]])
            node = np.concatenate([near_child, near_child[visit_far] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[visit_far]])
        return idx, node

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        return self.within(points, np.zeros(len(points)))[1]


def _search_nearest(
    queries: pd.DataFrame, points: pd.DataFrame, axes: list[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and row indices of each query's ``k`` nearest points with a different owner.

    Distances are padded with infinity if fewer than ``k`` points are found.
    """
    query_coords = queries[axes].to_numpy()
    point_coords = points[axes].to_numpy()
    query_owners = queries["owner"].to_numpy()
    point_owners = points["owner"].to_numpy()
    tree = KDTreeGrid(point_coords, int(math.log2(max(1, len(points) // _LEAF_POINTS))))
    indices_by_leaf = points.groupby(tree.cell_of(point_coords)).indices
    knn_sq_dists = np.full((len(queries), k), np.inf)
    knn_idx = np.zeros((len(queries), k), int)

    def search_leaves(query_idx: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf_id, leaf_queries in pd.Series(query_idx).groupby(leaf_ids):
            rows, idx = leaf_queries.to_numpy(), indices_by_leaf.get(
                leaf_id, np.zeros(0, int)
            )
            sq_dists = sum(
                (query_coords[rows, axis, None] - point_coords[idx, axis]) ** 2
                for axis in range(len(axes))
            )
            sq_dists[query_owners[rows, None] == point_owners[idx]] = np.inf
            sq_dists = np.hstack([knn_sq_dists[rows], sq_dists])
            top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
            knn_sq_dists[rows] = np.take_along_axis(sq_dists, top_k, axis=1)
            knn_idx[rows] = np.take_along_axis(
                np.hstack([knn_idx[rows], np.tile(idx, (len(rows), 1))]), top_k, axis=1
            )

    search_leaves(np.arange(len(queries)), tree.cell_of(query_coords))
    query_idx, leaf_ids = tree.within(
        query_coords,
        np.minimum(knn_sq_dists.max(axis=1), queries["square_radius"].to_numpy()),
    )
    search_leaves(query_idx[len(queries) :], leaf_ids[len(queries) :])
    return knn_sq_dists, knn_idx


def _fit_grid(points: DataFrame, axes: list[str], cell_points: int) -> KDTreeGrid:
    n_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_cells = max(1, n_points / cell_points, min(parallelism, n_points // _LEAF_POINTS))
    depth = min(_MAX_DEPTH, math.ceil(math.log2(n_cells)))
    sample_size = _SAMPLE_PER_CELL * 2**depth
    sample = (
        points.select(*axes)
        .sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
        .toArrow()
    )
    return KDTreeGrid(sample.to_pandas().to_numpy(float), depth)


def nearest_neighbours(
    points: DataFrame, features: Sequence[str], k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each point by Euclidean distance, excluding points with the same owner.

    Space is partitioned into cells of about ``cell_points`` points. Searching a point's own cell gives an upper bound
    on its neighbour distances, and the point is then replicated only to cells within that radius. Distance ties (to
    nine decimal places) are broken arbitrarily but deterministically.

    Args:
        points: One row per ``owner`` and ``item``, with the numeric ``features``. Must not contain nulls.

    Returns:
        ``owner, item, place, near_owner, near_item, distance``.
    """
    features, axes = list(features), [f"_at_{name}" for name in features]
    jittered_coords = {
        axis: col(name) + xxhash64("owner", "item", lit(name)) / 2.0**63 * _JITTER
        for axis, name in zip(axes, features)
    }
    points = checkpointed(
        points.select("owner", "item", *features).withColumns(jittered_coords)
    )
    grid = _fit_grid(points, axes, cell_points)

    @pandas_udf("bigint")
    def get_cell_id(coords: pd.DataFrame) -> pd.Series:
        return pd.Series(grid.cell_of(coords.to_numpy()))

    def generate_probes(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        sq_radius = _search_nearest(
            cell_pdf.assign(square_radius=np.inf), cell_pdf, axes, k
        )[0].max(axis=1)
        point_idx, cell_ids = grid.within(cell_pdf[axes].to_numpy(), sq_radius)
        return cell_pdf.iloc[point_idx].assign(
            cell=cell_ids, square_radius=sq_radius[point_idx]
        )

    def search_cell(queries: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        sq_dists, knn_idx = _search_nearest(queries, cell_pdf, axes, k)
        query_idx, slot = np.nonzero(
            np.isfinite(sq_dists) & (sq_dists <= queries[["square_radius"]].to_numpy())
        )
        query = queries.iloc[query_idx]
        neighbour = cell_pdf.iloc[knn_idx[query_idx, slot]]
        return query[["owner", "item"]].assign(
            near_owner=neighbour["owner"].to_numpy(),
            near_item=neighbour["item"].to_numpy(),
            distance=np.linalg.norm(
                query[features].to_numpy(float) - neighbour[features].to_numpy(float),
                axis=1,
            ),
        )

    # The search is CPU-bound, so set the partition count explicitly to stop Spark coalescing small partitions.
    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(2**grid.depth, "cell").groupBy("cell")

    def assign_cells() -> DataFrame:
        return points.withColumn("cell", get_cell_id(struct(*axes)))

    probe_schema = assign_cells().withColumn("square_radius", lit(0.0)).schema
    pairs = points.selectExpr(
        "owner", "item", "owner AS near_owner", "item AS near_item", "0D AS distance"
    )
    probes = group_by_cell(assign_cells()).applyInPandas(generate_probes, probe_schema)
    candidates = (
        group_by_cell(probes)
        .cogroup(group_by_cell(assign_cells()))
        .applyInPandas(search_cell, pairs.schema)
    )
    neighbours = top_k_rows(
        candidates, ["owner", "item"], ["distance", "near_owner", "near_item"], k
    )
    return neighbours.select(
        "owner", "item", "place", "near_owner", "near_item", "distance"
    )

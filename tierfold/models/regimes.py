"""K-means clustering of series into temperature regimes, such as freezers, rooms and outdoors.

The result is deterministic, with no dependence on random initialization or partitioning,
and has no empty clusters. Spark ML's k-means guarantees neither.
"""

from math import dist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import round_half_up
from tierfold.operators.days import get_latest_daily_summaries
from tierfold.workspace import materialise_with_metrics

Point = tuple[float, float]
FEATURE_COLUMNS = ("level", "spread")

# Bins per axis in the histogram used to initialize the centroids.
GRID_STEPS = 128

# Iteration stops when no centroid moves further than this, in degrees.
CONVERGENCE_TOLERANCE = 0.004

# Features have two decimal places, so summing them as whole hundredths is exact in any order.
EXACT_MEANS = {
    axis: f"sum(rint({axis} * 100)) / count(*) / 100" for axis in FEATURE_COLUMNS
}


class RegimeClusters(NamedTuple):
    """Each series' features and cluster (``members``), and each cluster's centroid and size (``centres``)."""

    members: DataFrame
    centres: DataFrame


def cluster_regimes(
    summaries: DataFrame, num_clusters: int = 5, min_days: int = 14
) -> RegimeClusters:
    """Cluster series by ``level`` and ``spread``: the mean and standard deviation of their daily averages.

    Clusters are numbered from coldest to warmest. Fewer than ``num_clusters`` are returned only if
    there are too few distinct points.
    """
    features_df = aggregate(
        get_latest_daily_summaries(summaries),
        ["id"],
        days="count(*)",
        level=round_half_up("avg(average)", 2),
        spread=round_half_up("stddev_pop(average)", 2),
    )
    points_df, feature_ranges = materialise_with_metrics(
        features_df.filter(f"days >= {min_days}").drop("days"),
        **{axis: f"max({axis}) - min({axis})" for axis in FEATURE_COLUMNS},
    )
    centroids = [(0.0, 0.0)]
    if feature_ranges["level"] is not None:
        centroids = _refine_centroids(
            points_df,
            _initialize_centroids(points_df, feature_ranges, num_clusters),
            num_clusters,
        )

    centroid_exprs = {
        f"centre_{axis}": f"array({', '.join(f'{value}D' for value in values)})[cluster]"
        for axis, values in zip(
            FEATURE_COLUMNS, zip(*centroids, strict=True), strict=True
        )
    }
    members_df = with_columns(_assign_clusters(points_df, centroids), **centroid_exprs)
    return RegimeClusters(
        members_df,
        aggregate(members_df, ["cluster", *centroid_exprs], series="count(*)"),
    )


def _assign_clusters(points_df: DataFrame, centroids: list[Point]) -> DataFrame:
    distance_structs = ", ".join(
        f"struct(pow(level - {level}D, 2) + pow(spread - {spread}D, 2) AS distance, {cluster_id} AS cluster)"
        for cluster_id, (level, spread) in enumerate(centroids)
    )
    return with_columns(
        points_df, cluster=f"array_min(array({distance_structs})).cluster"
    )


def _initialize_centroids(
    points_df: DataFrame, feature_ranges: dict[str, float], num_clusters: int
) -> list[Point]:
    """Cluster a fixed-size histogram on the driver, so that only a few iterations over the full data are needed."""
    bin_exprs = {
        f"{axis}_cell": f"floor({axis} / {(feature_ranges[axis] or 1.0) / GRID_STEPS}D)"
        for axis in FEATURE_COLUMNS
    }
    histogram_df = aggregate(
        with_columns(points_df, **bin_exprs),
        list(bin_exprs),
        **EXACT_MEANS,
        weight="count(*)",
    )
    bins = np.array(sorted(histogram_df.select(*FEATURE_COLUMNS, "weight").collect()))
    means, weights = bins[:, :2], bins[:, 2]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    centroids = means[[weights.argmax()]]
    while len(centroids) < min(num_clusters, len(means)):
        centroids = np.vstack(
            [
                centroids,
                means[(squared_distances(centroids).min(axis=1) * weights).argmax()],
            ]
        )
    while True:
        assignments = squared_distances(centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                np.average(means, axis=0, weights=weights * (assignments == i))
                for i in np.unique(assignments)
            ]
        )
        if new_centroids.shape == centroids.shape and np.allclose(
            new_centroids, centroids
        ):
            return sorted(map(tuple, new_centroids.tolist()))
        centroids = new_centroids


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Run Lloyd's algorithm on all points. While there are too few clusters, split those with distinct points."""
    while True:
        cluster_stats = aggregate(
            _assign_clusters(points_df, centroids),
            ["cluster"],
            **EXACT_MEANS,
            lowest="min(struct(level, spread))",
            highest="max(struct(level, spread))",
        ).collect()
        means = {row.cluster: (row.level, row.spread) for row in cluster_stats}
        split_candidates = sorted(
            tuple(row.highest) for row in cluster_stats if row.lowest != row.highest
        )
        added_centroids = split_candidates[: num_clusters - len(means)]
        converged = len(means) == len(centroids) and all(
            dist(centroids[i], mean) <= CONVERGENCE_TOLERANCE
            for i, mean in means.items()
        )
        if converged and not added_centroids:
            return centroids
        centroids = sorted([*means.values(), *added_centroids])

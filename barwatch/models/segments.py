"""K-means segmentation of tickers by volatility, range, drift and liquidity."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

SEGMENT_FEATURES = {
    "mean_volatility": "avg(volatility_20d)",
    "mean_range": "avg(high_low_range)",
    "mean_abs_premium": "avg(abs(vwap_premium))",
    "log_volume": "log1p(greatest(avg(volume), 0))",
}
NUM_SEGMENTS = 4
MIN_BARS = 20

_CENTROID_EXPR = (
    f"array({', '.join(f'avg(point[{i}])' for i in range(len(SEGMENT_FEATURES)))})"
)
_FINE_CLUSTERS_PER_SEGMENT = 12
_NUM_RESTARTS = 60
# Refinement stops once at most this fraction of the tickers would be reassigned to another segment.
_REASSIGNMENT_TOLERANCE = 0.004


@dataclass(frozen=True)
class Segmentation:
    """Per-feature ``scaling`` statistics, the standardised ``centres``, and segment ``members``."""

    scaling: DataFrame
    centres: DataFrame
    members: DataFrame


def ticker_traits(featured: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Aggregate the segmentation features of each ticker with at least ``min_bars`` bars."""
    features = featured.groupBy("ticker").agg(
        *named(bars="count(*)", **SEGMENT_FEATURES)
    )
    return features.where(f"bars >= {min_bars}").drop("bars")


def fit_segments(
    features: DataFrame, k: int = NUM_SEGMENTS, seed: int = 42
) -> Segmentation:
    """Cluster tickers into ``k`` segments using k-means on the standardised features.

    Fewer segments are returned only if there are fewer than ``k`` distinct points.

    A few outliers can trap k-means in a local minimum, and restarts on the full data are expensive.
    The tickers are therefore first reduced to a few dozen fine-grained clusters, the restarts run
    on those, and the best result is refined on all tickers.
    """
    features = stage(features)
    stddev_expr = "IF(min(value) < max(value), stddev_samp(value), 0)"
    values = features.unpivot([], list(SEGMENT_FEATURES), "trait", "value")
    scaling = stage(
        values.groupBy("trait").agg(*named(mean="avg(value)", deviation=stddev_expr))
    )
    z_scores = dict.fromkeys(SEGMENT_FEATURES, "0D")
    non_constant = scaling.where("deviation > 0").collect()
    for feature, mean, stddev in non_constant:
        z_scores[feature] = f"({feature} - {double(mean)}) / {double(stddev)}"
    points = derive(features, point=f"array({', '.join(z_scores.values())})")

    segment = (
        _refine_centroids(points, _init_centroids(points, k, seed))
        if non_constant
        else "1"
    )
    assigned = derive(points, segment=segment)
    centroids = assigned.groupBy("segment").agg(
        *named(tickers="count(*)", centre=_CENTROID_EXPR)
    )
    distance = f"sqrt({_squared_distance_expr(f'centre[{i}]' for i in range(len(SEGMENT_FEATURES)))})"
    members = join_lookup(assigned, centroids, ["segment"])
    return Segmentation(
        scaling,
        centroids,
        members.selectExpr(*features.columns, "segment", f"{distance} AS distance"),
    )


def _squared_distance_expr(centroid: Iterable[str]) -> str:
    return " + ".join(
        f"pow(point[{i}] - {value}, 2)" for i, value in enumerate(centroid)
    )


def _centroid_distances_expr(centroids: np.ndarray) -> str:
    return (
        f"array({', '.join(_squared_distance_expr(map(double, c)) for c in centroids)})"
    )


def _nearest_centroid_expr(centroids: np.ndarray) -> str:
    """Return a SQL expression for the 1-based index of the centroid nearest to ``point``."""
    return f"int(array_position({_centroid_distances_expr(centroids)}, array_min({_centroid_distances_expr(centroids)})))"


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    kmeans = KMeans(k=_FINE_CLUSTERS_PER_SEGMENT * k, maxIter=5, seed=seed)
    fine_model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    fine_centroids = np.array(fine_model.clusterCenters())
    weights = np.array(
        fine_model.summary.clusterSizes[: len(fine_centroids)], dtype=float
    )
    fine_centroids, weights = fine_centroids[weights > 0], weights[weights > 0]
    num_clusters = min(k, len(fine_centroids))
    rng = np.random.default_rng(seed)
    runs = (
        _fit_weighted_kmeans(fine_centroids, weights, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    return centroids[np.lexsort(centroids.T[::-1])]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on a small set of weighted points and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(points, size=1, p=weights / weights.sum())
    while len(centroids) < k:
        point_costs = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=point_costs / point_costs.sum())]
        )
    cost = np.inf
    while (
        new_cost := float(weights @ squared_distances(centroids).min(axis=1))
    ) < cost:
        cost = new_cost
        member_weights = (
            np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
        )
        totals = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points, totals, out=centroids, where=totals > 0
        )
    return cost, centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> str:
    """Run Lloyd's algorithm and return a SQL expression that assigns each point to a segment.

    Each pass takes one aggregation and lowers the cost, so the loop terminates. It stops only once
    all segments are non-empty and almost no ticker would be reassigned.
    """
    prev_expr = "0"
    while True:
        nearest_expr = _nearest_centroid_expr(centroids)
        clusters = (
            derive(
                points,
                segment=nearest_expr,
                gap=f"array_min({_centroid_distances_expr(centroids)})",
            )
            .groupBy("segment")
            .agg(
                *named(
                    centre=_CENTROID_EXPR,
                    tickers="count(*)",
                    moved=f"count_if(segment <> {prev_expr})",
                    farthest="max(struct(gap, point))",
                )
            )
            .collect()
        )
        if sum(c.moved for c in clusters) <= _REASSIGNMENT_TOLERANCE * sum(
            c.tickers for c in clusters
        ):
            return prev_expr
        prev_expr = nearest_expr if len(clusters) == len(centroids) else "0"
        # Reinitialise empty segments at the point farthest from its centroid.
        farthest = max(c.farthest for c in clusters)
        if farthest.gap == 0:
            return nearest_expr
        centroids = np.tile(farthest.point, (len(centroids), 1))
        for cluster in clusters:
            centroids[cluster.segment - 1] = cluster.centre

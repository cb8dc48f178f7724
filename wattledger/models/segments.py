"""Cluster sites into peer groups by size and intensity using k-means, ignoring declared labels."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.functions.numbers import clamp, is_finite
from wattledger.operators.kpi import filter_positive_rows
from wattledger.schema import CONSUMPTION, RUN_DATE, SITE, SURFACE
from wattledger.sources.scratch import materialize

_FEATURES = {"x": "log_surface", "y": "log_intensity"}

# Centroids are initialised from a histogram of at most 49 x 49 bins. Width and limit are in standard deviations.
_HISTOGRAM_BIN_WIDTH = 0.25
_HISTOGRAM_LIMIT = 6.0
_RESTARTS = 20


def site_profiles(declarations: DataFrame) -> DataFrame:
    """Return each site's mean ``log_surface`` and ``log_intensity`` in its latest snapshot with positive measures."""
    return (
        filter_positive_rows(declarations, SITE)
        .groupBy(SITE, RUN_DATE)
        .agg(
            F.avg(F.log(SURFACE)).alias("log_surface"),
            F.avg(F.log(CONSUMPTION) - F.log(SURFACE)).alias("log_intensity"),
        )
        .groupBy(SITE)
        .agg(*(F.max_by(name, RUN_DATE).alias(name) for name in _FEATURES.values()))
    )


def segment_sites(
    declarations: DataFrame,
    k: int = 6,
    max_iterations: int = 20,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return :func:`site_profiles` with a ``segment`` from 1 to ``k``, numbered by ascending mean intensity.

    Both features are standardised. Each iteration of Lloyd's algorithm is one aggregation over all sites
    that returns ``k`` rows. The algorithm converges once no centroid moves by more than ``tolerance``,
    and good initial centroids keep the iteration count low. There are fewer than ``k`` segments only
    if there are fewer than ``k`` distinct points.
    """
    sites = _standardise_features(materialize(site_profiles(declarations)))
    centroids = _init_centroids(sites, k, np.random.default_rng(seed))
    for iteration in itertools.count(1):
        clusters = _compute_cluster_means(sites, centroids)
        active_centroids = centroids[[cluster.centre for cluster in clusters]]
        means = np.array([(cluster.x, cluster.y) for cluster in clusters]).reshape(
            -1, 2
        )
        new_centroid = (
            _find_farthest_point(sites, centroids) if len(clusters) < k else None
        )
        if new_centroid is not None:
            centroids = np.vstack([active_centroids, new_centroid])
        elif iteration >= max_iterations or np.allclose(
            means, active_centroids, rtol=0, atol=tolerance
        ):
            break
        else:
            centroids = means
    ids_by_intensity = [
        cluster.centre
        for cluster in sorted(clusters, key=lambda cluster: (cluster.y, cluster.x))
    ]
    segment = F.array_position(
        F.lit(ids_by_intensity).cast("array<int>"),
        _nearest_centroid(centroids)["centre"],
    )
    return sites.select(SITE, *_FEATURES.values(), segment.cast("int").alias("segment"))


def _standardise_features(sites: DataFrame) -> DataFrame:
    """Add the features' z-scores as ``x`` and ``y``. Constant features and non-finite values become 0."""
    finite_features = {
        axis: F.when(is_finite(name), F.col(name)) for axis, name in _FEATURES.items()
    }
    stats = sites.agg(
        *(
            F.array(F.avg(value), F.stddev_pop(value))
            for value in finite_features.values()
        )
    ).first()
    for (axis, value), (mean, stddev) in zip(finite_features.items(), stats):
        is_constant = stddev is None or stddev < 1e-12
        sites = sites.withColumn(
            axis, F.lit(0.0) if is_constant else F.zeroifnull((value - mean) / stddev)
        )
    return sites


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``centre``."""
    candidates = [
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(index).alias("centre"),
        )
        for index, (x, y) in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))


def _compute_cluster_means(sites: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Assign sites to their nearest centroid and return the mean of each non-empty cluster."""
    clusters = sites.groupBy(_nearest_centroid(centroids)["centre"].alias("centre"))
    return sorted(clusters.agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect())


def _find_farthest_point(sites: DataFrame, centroids: np.ndarray) -> list[float] | None:
    """Return the point farthest from its centroid, to seed a new cluster.

    Only clusters with at least two distinct points are considered. Return ``None`` if there are none.
    """
    nearest = _nearest_centroid(centroids)
    point = F.array("x", "y")
    clusters = sites.groupBy(nearest["centre"]).agg(
        F.max(
            F.struct(nearest["distance"].alias("distance"), point.alias("point"))
        ).alias("farthest"),
        (F.min(point) != F.max(point)).alias("can_split"),
    )
    splittable = clusters.filter(F.col("can_split") & (F.col("farthest.distance") > 0))
    return splittable.agg(F.max("farthest")["point"]).first()[0]


def _init_centroids(sites: DataFrame, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on a bounded histogram of the sites."""
    bin_cols = [
        F.floor(
            clamp(F.col(axis), -_HISTOGRAM_LIMIT, _HISTOGRAM_LIMIT)
            / _HISTOGRAM_BIN_WIDTH
        )
        for axis in _FEATURES
    ]
    histogram = sorted(
        sites.groupBy(*bin_cols).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    )
    if not histogram:
        return np.zeros((1, 2))
    bins = np.array(histogram)
    points, weights = bins[:, 2:4], bins[:, 4]
    runs = [
        _weighted_k_means(points, weights, min(k, len(points)), rng)
        for _ in range(_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centroids) < k:
        costs = weights * _squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
        )
    for _ in range(100):
        membership = (
            np.eye(k)[_squared_distances(points, centroids).argmin(axis=1)].T * weights
        )
        sizes = membership.sum(axis=1, keepdims=True)
        previous = centroids
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
        if np.array_equal(previous, centroids):
            break
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)

"""K-means warm-started from an existing cluster assignment, so the result is never worse than the input.

MLlib's k-means chooses its own initial centroids and cannot give that guarantee.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    struct,
    var_pop,
    when,
)

Centroids = dict[int, list[float]]

MAX_PASSES = 20
MIN_IMPROVEMENT = 1e-3


class NotConvergedWarning(RuntimeWarning):
    """K-means reached the iteration limit before converging."""


def refine_clusters(
    points: DataFrame, features: Sequence[str], k: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Refine the ``cluster`` column (0 to k - 1) and add each point's squared ``distance`` to its centroid.

    Each iteration is one aggregation that returns k centroids. Iteration stops when the relative
    decrease in cost falls below `MIN_IMPROVEMENT`, or with a `NotConvergedWarning` after ``max_passes``.
    ``points`` should be materialized. Identical points are assigned to the same cluster.
    """
    assigned = points
    centroids, cost = _compute_centroids(points, features)
    for _ in range(max_passes if centroids else 0):
        for empty_cluster in set(range(k)) - set(centroids):
            farthest = points.orderBy(
                _nearest_centroid(features, centroids)["distance"].desc(), *features
            ).first()
            centroids[empty_cluster] = [farthest[feature] for feature in features]
        assigned = points.withColumn(
            "cluster", _nearest_centroid(features, centroids)["cluster"]
        )
        previous_cost, (centroids, cost) = cost, _compute_centroids(assigned, features)
        if cost >= previous_cost * (1 - MIN_IMPROVEMENT):
            break
    else:
        if centroids:
            warnings.warn(
                f"K-means had not converged after {max_passes} passes.",
                NotConvergedWarning,
                stacklevel=2,
            )
    distance = lit(None).cast("double")
    for cluster, centroid in centroids.items():
        distance = when(
            col("cluster") == cluster, _distance(features, centroid)
        ).otherwise(distance)
    return assigned.withColumn("distance", distance)


def _compute_centroids(
    points: DataFrame, features: Sequence[str]
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the total within-cluster sum of squared distances."""
    cluster_cost = count("*") * sum(var_pop(feature) for feature in features)
    rows = (
        points.groupBy("cluster")
        .agg(array(*map(avg, features)).alias("mean"), cluster_cost.alias("cost"))
        .collect()
    )
    return {row["cluster"]: row["mean"] for row in rows}, sum(
        row["cost"] for row in rows
    )


def _distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"pow(`{feature}` - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    candidates = [
        struct(
            _distance(features, centroid).alias("distance"),
            lit(cluster).alias("cluster"),
        )
        for cluster, centroid in centroids.items()
    ]
    return array_min(array(*candidates))

"""2D k-means with explicit initial centroids, which ``pyspark.ml`` does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.rows import cached, last_per_key, create_local_table

Point = tuple[float, float]


def k_means(
    points: DataFrame, centroids: Sequence[Point], iterations: int, x_scale: float = 1.0
) -> DataFrame:
    """Run k-means on ``points`` (``x``, ``y``), starting from ``centroids``.

    Returns ``cluster_id``, ``x``, ``y`` and ``n_points`` from the last iteration. Differences in
    ``x`` are multiplied by ``x_scale``, ties go to the lower id, and an empty cluster keeps its
    centroid. Each iteration is one scan aggregated by cluster; the points are never shuffled.
    """
    points = points.select("x", "y")
    if not centroids:
        return _empty_clusters(points, centroids)
    with cached(points):
        for _ in range(iterations - 1):
            means = _compute_centroids(points, centroids, x_scale).collect()
            updated = {row.cluster_id: (row.x, row.y) for row in means}
            centroids = [
                updated.get(i, centroid) for i, centroid in enumerate(centroids)
            ]
    clusters = _empty_clusters(points, centroids).unionByName(
        _compute_centroids(points, centroids, x_scale)
    )
    return last_per_key(clusters, ["cluster_id"], ["n_points"])


def _compute_centroids(
    points: DataFrame, centroids: Sequence[Point], x_scale: float
) -> DataFrame:
    squared_distances = ", ".join(
        f"pow((x - {x!r}D) * {x_scale!r}D, 2) + pow(y - {y!r}D, 2)"
        for x, y in centroids
    )
    nearest = F.array_position("squares", F.array_min("squares")) - 1
    return (
        points.withColumn("squares", F.expr(f"array({squared_distances})"))
        .groupBy(nearest.cast("int").alias("cluster_id"))
        .agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n_points")
        )
    )


def _empty_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    return create_local_table(
        points.sparkSession,
        "cluster_id int, x double, y double, n_points bigint",
        cluster_id=list(range(len(centroids))),
        x=[x for x, _ in centroids],
        y=[y for _, y in centroids],
        n_points=[0] * len(centroids),
    )

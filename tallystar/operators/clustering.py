"""K-means from a given initial cluster assignment, using one aggregation per iteration.

MLlib's DataFrame k-means only supports random initialization. Lloyd's algorithm never increases
the within-cluster sum of squares, so starting from a known assignment gives a reproducible result
that is no worse than that assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]

# Rounding can offset the mean of identical points, so treat squared distances this small as zero.
_DISTANCE_EPSILON = 1e-12


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    start: Column,
    k: int,
    tolerance: float = 0.01,
    max_steps: int = 1000,
) -> Column:
    """Run k-means from the assignment ``start`` and return a cluster ID column (0 to ``k - 1``).

    Converges when the fraction of points closer to another centroid than to their own is at most
    ``tolerance``. Each iteration scans ``points`` and collects ``k`` rows, so materialize
    ``points`` first. Raises ``RuntimeError`` if it has not converged after ``max_steps``.
    """
    cluster_stats = _summarize_clusters(points, features, start, start)
    if not cluster_stats:
        return start
    assignment = _reassign_clusters(points, features, cluster_stats, k)
    cluster_stats = _summarize_clusters(points, features, assignment, assignment)
    for _ in range(max_steps):
        next_assignment = _reassign_clusters(points, features, cluster_stats, k)
        cluster_stats = _summarize_clusters(
            points, features, next_assignment, assignment
        )
        if sum(c.moved for c in cluster_stats) <= tolerance * sum(
            c.members for c in cluster_stats
        ):
            return assignment
        assignment = next_assignment
    raise RuntimeError(f"the clusters have not settled after {max_steps} steps")


def _summarize_clusters(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> list[Row]:
    """Collect each cluster's centroid, size and number of newly assigned points."""
    stats_df = points.groupBy(assignment.alias("cluster")).agg(
        F.array(*(F.avg(name) for name in features)).alias("centre"),
        F.count("*").alias("members"),
        F.count_if(assignment != previous_assignment).alias("moved"),
    )
    return stats_df.collect()


def _reassign_clusters(
    points: DataFrame, features: Sequence[str], cluster_stats: list[Row], k: int
) -> Column:
    centroids = {row.cluster: row.centre for row in cluster_stats}
    return _nearest_centroid(
        features, _reseed_empty_clusters(points, features, centroids, k)
    )


def _squared_distances(features: Sequence[str], centroids: Centroids) -> list[Column]:
    """Return the squared Euclidean distance to each centroid, ordered by cluster ID."""
    return [
        sum((F.col(name) - x) ** 2 for name, x in zip(features, centroids[cluster_id]))
        for cluster_id in sorted(centroids)
    ]


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    distances = F.array(*_squared_distances(features, centroids))
    position = F.array_position(distances, F.array_min(distances))
    return F.element_at(F.lit(sorted(centroids)), position.cast("int"))


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid.

    Stops early if every point already coincides with a centroid.
    """
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        min_distance = F.array_min(F.array(*_squared_distances(features, centroids)))
        candidates = points.select(*features).filter(min_distance > _DISTANCE_EPSILON)
        farthest = candidates.orderBy(min_distance.desc(), *features).first()
        if farthest is None:
            break
        centroids[cluster_id] = list(farthest)
    return centroids

"""Refine an initial cluster assignment with Lloyd's algorithm (1982).

Spark ML's k-means uses random initialization, which depends on partitioning. Starting from a known
assignment makes the result reproducible, and its cost never exceeds that of the initial assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    var_pop,
    when,
)

from fuelstats.functions.cells import quoted

# Means are rounded to this many digits so that summation order does not affect cluster assignments.
_SIGNIFICANT_DIGITS = 12

Point = tuple[float, ...]


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column, or 0 if the column is constant."""
    stddevs = (when(F.min(name) < F.max(name), stddev_pop(name)) for name in columns)
    moments = df.agg(array(*map(avg, columns)), array(*stddevs)).first()
    return [
        (
            (col(name) - _round_significant(mean)) / _round_significant(stddev)
            if stddev
            else lit(0.0)
        )
        for name, mean, stddev in zip(columns, *moments, strict=True)
    ]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.002,
) -> Column:
    """Return an expression that assigns each point to one of at most ``k`` clusters.

    ``initial_assignment`` defines up to ``k`` initial clusters. The result has fewer than ``k``
    only if there are fewer distinct points. Each iteration is one aggregation that returns up to
    ``k`` rows. The algorithm converges once reassigning all points to their nearest centroid
    reduces the cost by no more than the fraction ``tolerance``. Any other iteration adds a cluster
    or reduces the cost by more than that fraction, so the loop terminates.
    """
    clusters = _summarize_clusters(points, features, initial_assignment, lit(0.0))
    if not clusters:
        return lit(0)
    assignment = None
    while True:
        centroids = [
            tuple(map(_round_significant, cluster["mean"])) for cluster in clusters
        ]
        if len(centroids) < k and any(cluster["divisible"] for cluster in clusters):
            centroids.append(_farthest_point(points, features, centroids))
        new_assignment, distance = _nearest_centroid(features, centroids)
        new_clusters = _summarize_clusters(points, features, new_assignment, distance)
        cost = sum(cluster["cost"] for cluster in clusters)
        new_cost = sum(cluster["distance"] for cluster in new_clusters)
        converged = (
            len(new_clusters) <= len(clusters) and cost - new_cost <= tolerance * cost
        )
        if assignment is not None and converged:
            return assignment
        assignment, clusters = new_assignment, new_clusters


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Point]
) -> tuple[Column, Column]:
    """Return the nearest centroid's one-based index and squared distance. Ties go to the first."""

    def squared_distance_sql(centroid: Point) -> str:
        diffs = (
            f"({quoted(name)} - ({coord!r}D))"
            for name, coord in zip(features, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = array(*(expr(squared_distance_sql(centroid)) for centroid in centroids))
    return array_position(distances, array_min(distances)).cast("int"), array_min(
        distances
    )


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point:
    _, distance = _nearest_centroid(features, centroids)
    return tuple(points.orderBy(distance.desc(), *features).select(*features).first())


def _summarize_clusters(
    points: DataFrame, features: Sequence[str], assignment: Column, distance: Column
) -> list[Row]:
    """Collect each cluster's mean and its cost around both that mean and its assigned centroid."""
    assigned_df = points.select(
        *features, assignment.alias("cluster"), distance.alias("distance")
    )
    has_variance = array(*(F.min(name) < F.max(name) for name in features))
    clusters = assigned_df.groupBy("cluster").agg(
        array(*map(avg, features)).alias("mean"),
        (count("*") * sum(map(var_pop, features))).alias("cost"),
        F.sum("distance").alias("distance"),
        array_max(has_variance).alias("divisible"),
    )
    return sorted(clusters.collect(), key=lambda row: row["cluster"])

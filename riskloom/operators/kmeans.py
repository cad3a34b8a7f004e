"""Euclidean k-means over rows with a ``point`` array and an integer ``weight``.

Each iteration is one Spark pass over all points that collects only per-cluster sums. Unlike MLlib's
estimator, this accepts explicit initial centers, gives the same clusters regardless of
partitioning, and updates all restarts and all values of k in the same pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.centers import Point
from riskloom.functions.literals import array_literal
from riskloom.operators.seeding import PointTable, init_kmeans_centers

log = logging.getLogger(__name__)

RESTARTS = 16
MAX_ITERATIONS = 300

# Squared distances within this tolerance are a tie, which goes to the lowest cluster index.
_TIE_TOLERANCE = 1e-12
# A center converges once its squared shift is within this fraction of its mean cost per point.
_CONVERGENCE_TOLERANCE = 1e-6
# Stop a restart early if repeating its last improvement this many times would not reach the best cost.
_PATIENCE = 10


@dataclass(frozen=True)
class Cluster:
    """A center, with the total weight, mean and total squared distance of its assigned points.

    ``members`` is a checksum of the cluster's membership.
    """

    center: Point
    size: int
    mean: Point
    cost: float
    members: int

    @property
    def squared_move(self) -> float:
        return math.dist(self.center, self.mean) ** 2

    @property
    def is_settled(self) -> bool:
        return self.squared_move <= max(
            _TIE_TOLERANCE**2, _CONVERGENCE_TOLERANCE * self.cost / max(self.size, 1)
        )


def with_nearest_cluster(
    df: DataFrame,
    coordinates: Sequence[str],
    centers: Sequence[Point],
    tie_tol: float = _TIE_TOLERANCE,
) -> DataFrame:
    """Add each row's nearest ``cluster`` and its ``squared_distance``.

    ``coordinates`` are SQL expressions. Both columns are null if any coordinate is null.
    """
    if not centers:
        return df.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS squared_distance"
        )
    # Replace null with NaN to keep the generated code small enough for the JIT compiler.
    axes = {f"_axis{n}": f"nvl({z}, double('nan'))" for n, z in enumerate(coordinates)}
    distances = {
        f"_to{n}": _squared_distance_expr(axes, center)
        for n, center in enumerate(centers)
    }
    min_distance = (
        f"nanvl(least(NULL, {', '.join(distances)}), NULL) AS squared_distance"
    )
    when_clauses = (
        f"WHEN {name} <= squared_distance + {tie_tol}D THEN {n}"
        for n, name in enumerate(distances)
    )
    return (
        df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in axes.items()))
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in distances.items()))
        .selectExpr("*", min_distance)
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS cluster")
        .drop(*axes, *distances)
    )


def fit(
    points: DataFrame, k_values: Sequence[int], seed: int, restarts: int = RESTARTS
) -> dict[int, list[Cluster]]:
    """Fit each k and return the lowest-cost restart's clusters (at most k), largest first."""
    table = PointTable(points)
    initial_centers = init_kmeans_centers(table, max(k_values), seed, restarts)
    active_runs = {
        (k, restart): centers[:k]
        for k in k_values
        for restart, centers in enumerate(initial_centers)
    }
    runs: dict[tuple[int, int], list[Cluster]] = {}
    for _ in range(MAX_ITERATIONS):
        prev_costs = {run: _cost(clusters) for run, clusters in runs.items()}
        runs.update(_assign_clusters(table, active_runs, _TIE_TOLERANCE))
        best_runs = {
            k: min((_cost(runs[run]), run) for run in runs if run[0] == k)[1]
            for k in k_values
        }
        active_runs = {}
        for run, clusters in runs.items():
            ordered, cost = _sort_by_size_desc(clusters), _cost(clusters)
            projected_cost = cost - _PATIENCE * max(
                prev_costs.get(run, math.inf) - cost, 0
            )
            converged = clusters == ordered and all(
                cluster.is_settled for cluster in clusters
            )
            if not converged and projected_cost <= _cost(runs[best_runs[run[0]]]):
                active_runs[run] = [cluster.mean for cluster in ordered]
        if not active_runs:
            break
    else:
        log.warning("k-means has not settled in %d iterations", MAX_ITERATIONS)
    return {k: runs[run] for k, run in best_runs.items()}


def fit_from_centers(
    points: DataFrame, initial_centers: Sequence[Point], tie_tol: float
) -> tuple[list[Cluster], int]:
    """Iterate until assignments stop changing, and return the clusters and iteration count."""
    table = PointTable(points)
    centers = list(initial_centers)
    assignments = []
    while len(assignments) < MAX_ITERATIONS:
        clusters = _assign_clusters(table, {0: centers}, tie_tol)[0]
        centers = [cluster.mean for cluster in clusters]
        assignments.append([(cluster.size, cluster.members) for cluster in clusters])
        if assignments[-2:-1] == assignments[-1:]:
            break
    return clusters, len(assignments)


def mean_silhouettes(
    points: DataFrame, models: Mapping[int, Sequence[Cluster]]
) -> dict[int, float]:
    """Return the mean squared-Euclidean silhouette of each model with at least two non-empty clusters.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so no pairwise distances are needed.
    """
    scores = [
        _silhouette_scores(points, clusters).withColumn("model", F.lit(model))
        for model, clusters in models.items()
        if sum(cluster.size > 0 for cluster in clusters) > 1
    ]
    if not scores:
        return {}
    mean = F.sum(F.col("weight") * F.col("score")) / F.sum("weight")
    return dict(reduce(DataFrame.union, scores).groupBy("model").agg(mean).collect())


def _silhouette_scores(points: DataFrame, clusters: Sequence[Cluster]) -> DataFrame:
    variances = [
        max(c.cost / c.size - c.squared_move, 0.0) if c.size else None for c in clusters
    ]
    coordinates = _coordinate_exprs(len(clusters[0].mean))
    centroid_dists = F.array(
        *(F.expr(_squared_distance_expr(coordinates, c.mean)) for c in clusters)
    )
    member_dists = F.zip_with(
        centroid_dists, array_literal(variances, "double"), lambda a, b: a + b
    )
    cluster = F.col("cluster")
    size = array_literal((cluster.size for cluster in clusters), "bigint")[cluster]
    intra_dist = F.try_divide(F.col("to_members")[cluster] * size, size - 1)
    inter_dist = F.array_min(F.filter("to_members", lambda _, i: i != cluster))
    score = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    assigned = with_nearest_cluster(
        points, coordinates, [cluster.center for cluster in clusters]
    )
    return assigned.withColumn("to_members", member_dists).select(
        "weight", score.alias("score")
    )


def _assign_clusters[Model](
    points: PointTable, models: Mapping[Model, Sequence[Point]], tie_tol: float
) -> dict[Model, list[Cluster]]:
    """Assign all points for every model in one pass. An empty cluster's mean is its center."""
    clusters = {
        model: [Cluster(center, 0, center, 0.0, 0) for center in centers]
        for model, centers in models.items()
    }
    center_sets = list(models.values())
    sums = points.summarize(
        lambda batch: np.vstack(
            [batch.cluster_sums(centers, tie_tol) for centers in center_sets]
        ),
        np.add,
    )
    if sums is None:
        return clusters
    cluster_keys = [(model, i) for model in models for i in range(len(models[model]))]
    for (model, i), (size, cost, checksum, *totals) in zip(
        cluster_keys, sums.tolist(), strict=True
    ):
        if size:
            center, mean = models[model][i], [total / size for total in totals]
            clusters[model][i] = Cluster(center, int(size), mean, cost, int(checksum))
    return clusters


def _cost(clusters: Sequence[Cluster]) -> float:
    """Return the total cost in single precision, so rounding noise does not break ties between restarts."""
    return float(np.float32(sum(cluster.cost for cluster in clusters)))


def _coordinate_exprs(dimensions: int) -> list[str]:
    return [f"get(point, {axis})" for axis in range(dimensions)]


def _squared_distance_expr(coordinates: Iterable[str], center: Point) -> str:
    return " + ".join(
        f"pow({z} - {x!r}D, 2)" for z, x in zip(coordinates, center, strict=True)
    )


def _sort_by_size_desc(clusters: Sequence[Cluster]) -> list[Cluster]:
    return sorted(clusters, key=lambda cluster: -cluster.size)

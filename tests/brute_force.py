"""Brute-force reference implementations used to verify the Spark clustering jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd


def z_scores(df: pd.DataFrame, features) -> pd.DataFrame:
    """Standardize each feature over its non-null values, then drop rows with missing features."""
    values = df[list(features)].astype(float)
    has_variance = values.max() - values.min() > 1e-12
    return (
        (values - values.mean()) / values.std(ddof=0).where(has_variance, np.inf)
    ).dropna()


def squared_distances(points, centers) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(centers)) ** 2).sum(axis=2)


def run_lloyd(
    points: np.ndarray, init_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, labels and iteration count."""
    centers, labels = np.array(init_centers), None
    for iteration in range(1, 301):
        distances = squared_distances(points, centers)
        previous = labels
        labels = (distances <= distances.min(1, keepdims=True) + 1e-9).argmax(1)
        for cluster in set(labels):
            centers[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(labels, previous):
            return centers, labels, iteration
    return centers, labels, 300


def best_kmeans_cost(points, k: int) -> float:
    """Return the lowest within-cluster sum of squares across ten k-means++ runs."""
    points = np.asarray(points)
    rng = np.random.default_rng(7)
    costs = []
    for _ in range(10):
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (weights := squared_distances(points, centers).min(1)).any()
        ):
            centers.append(rng.choice(points, p=weights / weights.sum()))
        costs.append(
            squared_distances(points, run_lloyd(points, centers)[0]).min(1).sum()
        )
    return min(costs)


def assert_good_clustering(points, labels, k: int) -> None:
    """Check for non-empty clusters, nearest-centroid assignments and a near-reference cost."""
    points, labels = np.asarray(points), np.asarray(labels)
    assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
    centroids = [points[labels == cluster].mean(0) for cluster in sorted(set(labels))]
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.99
    assert assigned_distances.sum() <= 1.05 * best_kmeans_cost(points, k) + 1e-9


def silhouette(points, labels) -> float:
    points = np.asarray(points)
    labels = np.asarray(labels)
    scores = []
    sizes = np.bincount(labels)
    for point, label in zip(points, labels, strict=True):
        totals = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
        intra = totals[label] / max(sizes[label] - 1, 1)
        inter = min(
            totals[n] / size for n, size in enumerate(sizes) if size and n != label
        )
        scores.append((inter - intra) / max(intra, inter) if sizes[label] > 1 else 0.0)
    return float(np.mean(scores))

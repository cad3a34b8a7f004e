"""Per-batch partial aggregates for fitting multiple weighted k-means models at once."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Point = list[float]


class PointBatch:
    """A batch with the columns ``point``, ``weight`` and the point's ``hash``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.weights = batch["weight"].to_numpy().astype(float)
        self.hashes = batch["hash"].to_numpy().view(np.uint64)
        self.axes = batch["point"].flatten().to_numpy().reshape(len(batch), -1).T.copy()

    def squared_distances(self, centers: Sequence[Point]) -> np.ndarray:
        deltas = np.array(centers)[:, :, None] - self.axes
        return np.einsum("cap,cap->cp", deltas, deltas)

    def cluster_sums(
        self, centers: Sequence[Point], tie_tolerance: float
    ) -> np.ndarray:
        """Return each cluster's total weight, cost, checksum and weighted coordinate sums."""
        distances = self.squared_distances(centers)
        min_dist = distances.min(axis=0)
        labels = (distances <= min_dist + tie_tolerance).argmax(axis=0)
        terms = (
            self.weights,
            self.weights * min_dist,
            self.hashes >> 40,
            *(self.weights * self.axes),
        )
        return np.column_stack(
            [np.bincount(labels, term, len(centers)) for term in terms]
        )

    def draws(self, centers: Sequence[Point], salts: Sequence[int]) -> np.ndarray:
        """Return the total cost, minimum sampling key and sampled point for each salt.

        Each point gets an exponentially distributed key with its cost as the rate, so the point
        with the smallest key overall is a k-means++ sample. Keys are derived from hashes, which
        makes them independent of partitioning.
        """
        costs = self.weights * (
            self.squared_distances(centers).min(axis=0) if centers else 1
        )
        mixed = (self.hashes ^ np.array(salts, np.uint64)[:, None]) * 0x9E3779B97F4A7C15
        uniform = (((mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15 >> 12) + 0.5) / 2.0**52
        keys = np.divide(
            -np.log(uniform), costs, np.full_like(uniform, np.inf), where=costs > 0
        )
        samples = self.axes.T[keys.argmin(axis=1)]
        return np.column_stack(
            [np.full(len(salts), costs.sum()), keys.min(axis=1), samples]
        )


def merge_draws(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two batches' ``draws`` by summing costs and keeping the sample with the smaller key."""
    merged = np.where(one[..., 1:2] <= other[..., 1:2], one, other)
    merged[..., 0] = one[..., 0] + other[..., 0]
    return merged

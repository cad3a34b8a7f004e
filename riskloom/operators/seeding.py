"""Greedy k-means++ initialisation over the full dataset (Arthur and Vassilvitskii, 2007).

Each additional centre takes one pass over the data, shared by all restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.centers import Point, PointBatch, merge_draws

_TRIALS_PER_CENTER = 3


class PointTable:
    """Rows of ``point`` and ``weight``, for repeated aggregations that return small arrays."""

    def __init__(self, points: DataFrame) -> None:
        df = points.selectExpr(
            "point", "weight", "xxhash64(CAST(point AS array<float>)) AS hash"
        )
        self._rows = df.coalesce(points.sparkSession.sparkContext.defaultParallelism)

    def summarize(
        self,
        map_fn: Callable[[PointBatch], np.ndarray],
        merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray | None:
        """Map each batch to a matrix and merge the results. Return None if there are no points.

        Each task merges its own batches, so the driver collects at most one matrix per core
        regardless of data size.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (map_fn(PointBatch(batch)) for batch in batches if len(batch))
            if (first := next(matrices, None)) is not None:
                yield pa.record_batch(
                    {"figures": [reduce(merge_fn, matrices, first).tolist()]}
                )

        partials = self._rows.mapInArrow(
            aggregate_partition, "figures array<array<double>>"
        ).collect()
        return (
            reduce(merge_fn, (np.array(row.figures) for row in partials))
            if partials
            else None
        )


def init_kmeans_centers(
    points: PointTable, k: int, seed: int, n_restarts: int
) -> list[list[Point]]:
    """Return ``k`` initial centres per restart, or fewer if there are not enough points.

    Any prefix is a valid initialisation for a smaller ``k``. Each pass computes the cost of the
    trials for the current centre and, for each trial, samples candidates for the next one.
    """
    rng = Random(seed)
    trials_by_restart: list[list[list[Point]]] = [[[]] for _ in range(n_restarts)]
    for _ in range(k + 1):
        trials = [
            centers
            for restart_trials in trials_by_restart
            for centers in restart_trials
        ]
        samples = _sample_candidates(points, trials, rng)
        if samples is None:
            return [[] for _ in range(n_restarts)]
        initial_centers, offset = [], 0
        for restart, restart_trials in enumerate(trials_by_restart):
            # Compare costs in single precision so that rounding error does not break ties.
            best = (
                offset
                + np.float32(
                    samples[offset : offset + len(restart_trials), 0, 0]
                ).argmin()
            )
            offset += len(restart_trials)
            candidates = [
                sample[2:].tolist()
                for sample in samples[best]
                if np.isfinite(sample[1])
            ]
            initial_centers.append(trials[best])
            trials_by_restart[restart] = [
                [*trials[best], point] for point in candidates
            ] or [trials[best]]
    return initial_centers


def _sample_candidates(
    points: PointTable, trials: list[list[Point]], rng: Random
) -> np.ndarray | None:
    salts = [[rng.getrandbits(64) for _ in range(_TRIALS_PER_CENTER)] for _ in trials]
    samples = points.summarize(
        lambda batch: np.vstack([*map(batch.draws, trials, salts)]), merge_draws
    )
    return (
        None
        if samples is None
        else samples.reshape(len(trials), _TRIALS_PER_CENTER, -1)
    )

"""Executor-side NumPy winsorization and rolling statistics. NaN represents a missing value."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826


def from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False).astype(float)
    return np.where(np.isfinite(values), values, np.nan)


def to_arrow(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=~np.isfinite(values))


def clip_outliers(values: np.ndarray, n_mads: float, n_stddevs: float) -> np.ndarray:
    """Clip to median +/- scaled MADs, then to the result's mean +/- sample standard deviations."""
    is_valid = ~np.isnan(values)
    if is_valid.sum() < 2:
        return values

    def clip(center: float, scale: float, threshold: float) -> np.ndarray:
        if scale == 0:
            return values
        return values.clip(center - threshold * scale, center + threshold * scale)

    median = np.median(values[is_valid])
    values = clip(
        median, np.median(abs(values[is_valid] - median)), n_mads * MAD_TO_SIGMA
    )
    return clip(values[is_valid].mean(), values[is_valid].std(ddof=1), n_stddevs)


class TrailingWindows:
    """Rolling statistics over concatenated series; ``depth`` is each row's index in its series.

    Each window is merged from two shorter ones, so the cost is logarithmic in the window length.
    Nothing is subtracted from a running total, so outliers cause no rounding error after they
    leave the window.
    """

    def __init__(self, values: np.ndarray, depth: np.ndarray) -> None:
        self._depth = depth
        self._highs = {1: values}
        self._moments = {1: (values, values * 0)}

    def max(self, length: int) -> np.ndarray:
        if length not in self._highs:
            n_recent, n_older = _split_window_length(length)
            self._highs[length] = np.fmax(
                self.max(n_recent), self._earlier(self.max(n_older), n_recent)
            )
        return self._highs[length]

    def mean(self, length: int) -> np.ndarray:
        return self._mean_and_squares(length)[0]

    def std(self, length: int) -> np.ndarray:
        return np.sqrt(self._mean_and_squares(length)[1] / (length - 1))

    def _mean_and_squares(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling mean and sum of squared deviations (M2).

        Uses the pairwise update of Chan, Golub and LeVeque (1979).
        """
        if length not in self._moments:
            n_recent, n_older = _split_window_length(length)
            mean, m2 = self._mean_and_squares(n_recent)
            older_mean, older_m2 = (
                self._earlier(moment, n_recent)
                for moment in self._mean_and_squares(n_older)
            )
            delta = older_mean - mean
            older_fraction = n_older / length
            correction = delta**2 * n_recent * older_fraction
            self._moments[length] = (
                mean + delta * older_fraction,
                m2 + older_m2 + correction,
            )
        return self._moments[length]

    def _earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        return np.where(self._depth >= lag, np.roll(values, lag), np.nan)


def _split_window_length(length: int) -> tuple[int, int]:
    """Split ``length`` into the largest power of two below it and the remainder.

    Splitting at powers of two lets different window lengths reuse cached results.
    """
    n_recent = 1 << ((length - 1).bit_length() - 1)
    return n_recent, length - n_recent

"""Executor-side position-weighted means of stock values per unit for a single date."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Books:
    """Positions whose ``stk_code`` is in ``stock_codes``, and the ``units`` that hold them.

    A unit's net weight is treated as zero if its magnitude is at most ``tolerance`` times the
    unit's gross short weight.
    """

    def __init__(
        self, positions: pa.Table, stock_codes: pa.ChunkedArray, tolerance: float
    ) -> None:
        unique_codes = pc.unique(stock_codes)
        stock_idx = pc.index_in(positions["stk_code"], unique_codes)
        positions = positions.filter(stock_idx.is_valid())
        self.units = pc.unique(positions["unit_id"])
        self._stock_of_code = pc.index_in(stock_codes, unique_codes).to_numpy()
        self._stock = stock_idx.drop_null().to_numpy()
        self._unit = (
            pc.index_in(positions["unit_id"], self.units).to_numpy().astype(np.intp)
        )
        self._weights = positions["weight"].fill_null(0.0).to_numpy()
        self._slack = -tolerance * np.fmin(self._weights, 0.0)

    def means(self, values: np.ndarray) -> pa.Array:
        """Return each unit's weighted mean of non-NaN values; null if their weights net to zero."""
        is_valid = ~np.isnan(values)
        counts = np.bincount(self._stock_of_code, is_valid)[self._stock]
        sums = np.bincount(self._stock_of_code, np.where(is_valid, values, 0.0))[
            self._stock
        ]
        weights = np.where(counts > 0, self._weights, 0.0)
        with np.errstate(all="ignore"):
            weighted_sum, net_weight, threshold = (
                np.bincount(self._unit, terms)
                for terms in (weights * sums, weights * counts, self._slack * counts)
            )
            return pa.array(
                weighted_sum / net_weight, mask=abs(net_weight) <= threshold
            )

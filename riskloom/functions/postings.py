"""Top-k portfolio overlap search within a block, using an inverted index from stock to holders."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of decimal places used when comparing overlaps.
PLACES = 12


def top_k_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` units in the block with the highest overlap for each query unit.

    A query unit is skipped if its overlap upper bound does not exceed its ``bar`` threshold. Both
    tables contain positions, and every stock in ``queries`` must also appear in ``block``.
    """
    block = block.sort_by("stk_code")
    queries = queries.sort_by("unit_id")
    stock_codes = block["stk_code"].unique()
    block_stocks = pc.index_in(block["stk_code"], stock_codes).to_numpy()
    offsets = np.searchsorted(block_stocks, np.arange(len(stock_codes) + 1))
    block_unit_ids, unit_idx = np.unique(
        block["unit_id"].to_numpy(), return_inverse=True
    )
    weights = block["weight"].to_numpy()

    stocks = pc.index_in(queries["stk_code"], stock_codes).to_numpy()
    query_weights = queries["weight"].to_numpy()
    thresholds = queries["bar"].to_numpy()
    upper_bounds = np.minimum(
        query_weights, np.maximum.reduceat(weights, offsets[:-1])[stocks]
    )
    query_groups = np.unique(
        queries["unit_id"].to_numpy(), return_index=True, return_counts=True
    )

    results = []
    for unit_id, first_row, count in zip(*query_groups, strict=True):
        span = slice(first_row, first_row + count)
        if upper_bounds[span].sum().round(PLACES) <= thresholds[first_row]:
            continue
        starts = offsets[stocks[span]]
        sizes = offsets[stocks[span] + 1] - offsets[stocks[span]]
        rows = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(
            sizes.sum()
        )
        matches = unit_idx[rows]
        n_shared = np.bincount(matches, minlength=len(block_unit_ids))
        overlaps = np.bincount(
            matches, np.minimum(weights[rows], np.repeat(query_weights[span], sizes))
        )
        candidates = np.flatnonzero((n_shared > 0) & (block_unit_ids != unit_id))
        for idx in candidates[_top_k_indices(overlaps[candidates].round(PLACES), k)]:
            results.append((unit_id, block_unit_ids[idx], n_shared[idx], overlaps[idx]))

    fields = dict.fromkeys(["unit_id", "other_unit_id", "n_shared"], pa.int64())
    return pa.Table.from_struct_array(
        pa.array(results, pa.struct(fields | {"overlap": "double"}))
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, breaking ties by lowest index."""
    cutoff = np.partition(values, -k)[-k] if len(values) > k else -np.inf
    indices = np.flatnonzero(values >= cutoff)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]

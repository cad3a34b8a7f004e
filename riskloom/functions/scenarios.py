"""Historical simulation of portfolio losses using executor-side matrix multiplication."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_LOSSES = "date date, unit_id long, losses array<double>, unpriced_weight double"

# Maximum number of a unit's stocks and dates per matrix multiplication.
_BLOCK_STOCKS, _BLOCK_DATES = 2048, 256
# Emit an output batch once at least this many losses are buffered.
_BATCH_LOSSES = 1 << 19

# (dates, unit IDs, scenario counts, flattened losses, unpriced weights)
Block = tuple[np.ndarray, ...]


def compute_partial_losses(
    batches: Iterator[pa.RecordBatch], tail_divisor: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Aggregate consecutive rows with the same ``unit_id`` into ``PARTIAL_LOSSES`` rows.

    Each input row is one stock in a unit, with its ``returns`` over the full date axis and the
    ``days`` on which it is held. Each day has a ``date``, a ``weight`` and a window of ``n``
    scenarios ending at index ``stop`` (exclusive). Missing weights and returns are treated as 0.

    If ``tail_divisor`` is set, rows must be sorted by unit, and ``is_split`` must flag units that
    span tasks. Fully aggregated losses are then truncated to the worst ``ceil(n / tail_divisor)``.
    """
    blocks, n_losses = [], 0
    for batch in batches:
        unit_ids = batch["unit_id"].to_numpy()
        ends = [
            *(np.flatnonzero(unit_ids[1:] != unit_ids[:-1]) + 1).tolist(),
            len(unit_ids),
        ]
        for start, end in zip([0, *ends], ends, strict=False):
            # A unit at a batch boundary may continue in the adjacent batch.
            is_complete = (
                0 < start and end < len(unit_ids) and end - start <= _BLOCK_STOCKS
            )
            can_truncate = (
                tail_divisor and is_complete and not batch["is_split"][start].as_py()
            )
            for offset in range(start, end, _BLOCK_STOCKS):
                stocks = batch[offset : min(offset + _BLOCK_STOCKS, end)]
                for block in _replay_scenarios(
                    stocks, tail_divisor if can_truncate else None
                ):
                    blocks.append(block)
                    if (n_losses := n_losses + len(block[3])) >= _BATCH_LOSSES:
                        yield _to_batch(blocks)
                        blocks, n_losses = [], 0
    if blocks:
        yield _to_batch(blocks)


def _replay_scenarios(
    stocks: pa.RecordBatch, tail_divisor: int | None
) -> Iterator[Block]:
    positions = stocks["days"].flatten()
    histories = stocks["returns"]
    stock_idx = np.repeat(
        np.arange(len(stocks)), stocks["days"].value_lengths().to_numpy()
    )
    weights = positions.field("weight").fill_null(0.0).to_numpy()
    dates = positions.field("date").cast(pa.int32()).to_numpy()
    dates, first_idx, date_idx = np.unique(
        dates, return_index=True, return_inverse=True
    )
    counts, stops = (
        positions.field(name).to_numpy()[first_idx] for name in ("n", "stop")
    )

    has_history = histories.is_valid().to_numpy(zero_copy_only=False)
    returns = np.full((len(stocks), stops[-1]), np.nan)
    if has_history.any():
        values = histories.flatten().to_numpy(zero_copy_only=False)
        returns[has_history] = values.reshape(has_history.sum(), -1)[:, : stops[-1]]
    is_valid = np.isfinite(returns)
    returns[~is_valid] = 0.0
    n_valid = np.zeros((len(stocks), stops[-1] + 1), np.int32)
    np.cumsum(is_valid, axis=1, out=n_valid[:, 1:])

    for offset in range(0, len(dates), _BLOCK_DATES):
        date_slice = slice(offset, offset + _BLOCK_DATES)
        start = stops[date_slice] - counts[date_slice]
        stop = stops[date_slice]
        in_block = (offset <= date_idx) & (date_idx < offset + _BLOCK_DATES)
        holdings = np.zeros((len(stop), len(stocks)))
        np.add.at(
            holdings,
            (date_idx[in_block] - offset, stock_idx[in_block]),
            weights[in_block],
        )
        losses = 0.0 - holdings @ returns[:, start[0] : stop[-1]]
        scenario_idx = np.arange(start[0], stop[-1])
        in_window = (start[:, None] <= scenario_idx) & (scenario_idx < stop[:, None])
        unpriced = (np.abs(holdings) * (n_valid[:, stop] == n_valid[:, start]).T).sum(
            axis=1
        )
        unit_ids = np.full(len(stop), stocks["unit_id"][0].as_py(), np.int64)
        loss_counts = counts[date_slice]
        loss_mask = in_window
        if tail_divisor:
            losses = np.sort(np.where(in_window, losses, -np.inf))[:, ::-1]
            loss_counts = np.ceil(counts[date_slice] / tail_divisor).astype(
                counts.dtype
            )
            loss_mask = np.arange(len(scenario_idx)) < loss_counts[:, None]
        yield dates[date_slice], unit_ids, loss_counts, losses[loss_mask], unpriced


def _to_batch(blocks: list[Block]) -> pa.RecordBatch:
    dates, unit_ids, counts, losses, unpriced = map(
        np.concatenate, zip(*blocks, strict=True)
    )
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.record_batch(
        {
            "date": pa.array(dates, pa.date32()),
            "unit_id": unit_ids,
            "losses": pa.ListArray.from_arrays(offsets, losses),
            "unpriced_weight": unpriced,
        }
    )

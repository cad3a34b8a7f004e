"""Run array functions in Spark tasks on size-bounded slices, regardless of text length."""

from __future__ import annotations

import sys
import typing
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import run_offsets

# Small enough for a slice's arrays to fit in the CPU cache.
_DEFAULT_SLICE_SIZE = 1 << 20
# Fixed overhead added to each row's length, so that slices of short rows are also bounded.
_ROW_SIZE = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    slice_size: int = _DEFAULT_SLICE_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_size`` bytes or list elements in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(batch[column], slice_size)
    )


def apply_in_slices(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in slices sized by the first column."""

    # Spark infers the UDF type from these type hints and only recognises typing.Iterator.
    def apply(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    return F.arrow_udf(apply, return_type)(*columns)


def get_worker_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached across this worker's tasks until the arguments change.

    Each task loads its own copy of this package, so a module global would not outlive the task.
    """
    cache_module = sys.modules.get("_riskloom_worker") or ModuleType("_riskloom_worker")
    cache = vars(sys.modules.setdefault(cache_module.__name__, cache_module))
    cache_key = f"{factory.__module__}.{factory.__name__}"
    if cache_key not in cache or cache[cache_key][0] != args:
        cache[cache_key] = args, factory(*args)
    return cache[cache_key][1]


def _iter_slices(
    column: pa.Array, slice_size: int = _DEFAULT_SLICE_SIZE
) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_sizes = length_fn(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_SIZE
    for start, end in pairwise(
        run_offsets(np.cumsum(row_sizes) // slice_size).tolist()
    ):
        yield slice(start, end)

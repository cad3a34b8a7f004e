"""NumPy helpers and Arrow conversions for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class HashGroups:
    """Elements grouped by unsigned hash, ascending. ``ties`` is a secondary key for collisions."""

    def __init__(self, hashes: np.ndarray, ties: np.ndarray | None = None) -> None:
        self._order = _argsort_hashes(hashes.astype(np.uint64, copy=False))
        sorted_hashes = hashes[self._order]
        offsets = run_offsets(sorted_hashes)
        if ties is not None and len(
            run_offsets(sorted_hashes, ties[self._order])
        ) > len(offsets):
            self._order = np.lexsort((ties, hashes))
            offsets = run_offsets(sorted_hashes, ties[self._order])
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.first = self._order[self._starts]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in their original order."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``hashes``.

    NumPy's ``sort`` is several times faster than ``argsort``, so each index is packed into the low
    bits of its hash. The second sort only has to resolve the few ties caused by this truncation.
    """
    unused_bits = 64 - int(hashes.max(initial=1)).bit_length()
    index_bits = len(hashes).bit_length()
    packed = hashes << unused_bits >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value so Spark can transfer it without decoding elements."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. Nulls become empty rows."""
    blobs = whole(column.cast(pa.large_binary()).fill_null(b""))
    byte_offsets = np.frombuffer(
        blobs.buffers()[1], np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    data = np.frombuffer(blobs.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]
    return (
        data.view(dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

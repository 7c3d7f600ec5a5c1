"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Ragged arrays (many short lists) are stored as one flat array plus offsets, called ``bounds``:
list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 2 * 1024**2


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = sizes_to_bounds(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(find_run_bounds(row_offsets // size)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if combined.num_rows:
            last_group_start = find_run_bounds(combined[key].to_numpy())[-2]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


def take_rows(
    batch: pa.RecordBatch, columns: list[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the selected columns at the given row indices, keyed by column name."""
    return {name: batch[name].take(indices) for name in columns}


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive lists to bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_lists(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. For booleans, count the true values."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    totals = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def sort_unique_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it. Return the values and new bounds."""
    parents = parent_indices(bounds)
    order = np.argsort(values)
    packed_keys = np.sort(parents[order] << 32 | np.arange(len(order)))
    values = values[order[packed_keys & 0xFFFFFFFF]]
    run_starts = find_run_bounds(parents, values)[:-1]
    return values[run_starts], np.searchsorted(run_starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from a flat array and its bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and bounds, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_bounds(sizes)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value, which Spark transfers without per-element work."""
    values = np.ascontiguousarray(values)
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * byte_width, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.ravel())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into flat values and bounds. It must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def row_cells(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into one binary value."""
    return to_binary(matrix, np.arange(len(matrix) + 1))

"""NumPy helpers for ragged arrays: variable-length lists stored in a single flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce every list along the first axis. Empty lists reduce to 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for keys below 2^32. Several times faster than ``argsort``."""
    packed = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def merge_intervals(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent intervals per key, and return them sorted by key and start."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    stops = stops[order]
    key_offsets = np.cumsum(run_start_mask(keys)) << 32
    max_stops = np.maximum.accumulate(stops + key_offsets)
    is_start = starts + key_offsets > np.append(0, max_stops)[:-1]
    return (
        keys[is_start],
        starts[is_start],
        (max_stops - key_offsets)[np.roll(is_start, -1)].astype(stops.dtype),
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed the weight ``limit`` by at most one row."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. The column must not contain nulls."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return flatten_list_array(column)[0].reshape(-1, width)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def release_memory() -> None:
    """Release unused pool memory to the OS. A worker would otherwise retain it for later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()

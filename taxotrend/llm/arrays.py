"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(
    mask: np.ndarray, segment_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of True, split at segment boundaries."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[1:] & mask[:-1]
    same_run[segment_starts] = False
    return (
        np.flatnonzero(mask & ~same_run[:-1]),
        np.flatnonzero(mask & ~same_run[1:]) + 1,
    )


def min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    _, first_indices, inverse = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    group_mins = values[first_indices]
    np.minimum.at(group_mins, inverse, values)
    return group_mins[inverse]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``, to bound task memory usage."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric lists and their offsets. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

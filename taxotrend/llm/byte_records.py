"""Fixed-width records stored as byte matrix rows. Integers are big-endian, so they sort bytewise."""

import numpy as np


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers up to ``max_value``."""
    return max(1, -(-int(max_value).bit_length() // 8))


def to_bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Encode each number as a row of ``width`` big-endian bytes."""
    return _copy_contiguous(
        numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    )


def to_numbers(rows: np.ndarray) -> np.ndarray:
    """Decode each row of bytes as an integer; the inverse of ``to_bytes``."""
    padded = np.zeros((len(rows), 8), np.uint8)
    padded[:, 8 - rows.shape[1] :] = rows
    return padded.view(">u8").ravel().astype(np.uint64)


def gather_windows(rows: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Concatenate ``length`` consecutive rows into a single row for each start index."""
    width = rows.shape[1]
    window_count = max(len(rows) - length + 1, 0)
    windows = np.ndarray(
        window_count, f"V{length * width}", np.ascontiguousarray(rows), strides=width
    )
    return windows[starts].view(np.uint8).reshape(len(starts), length * width)


def dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row in lexicographic order.

    Uses an LSD radix sort. Each pass packs the digit and its row position into one integer and
    sorts those, which is stable and several times faster than an argsort.
    """
    positions = order = np.arange(len(rows))
    position_bits = len(rows).bit_length()
    digits = _pack_sort_keys(rows, 63 - position_bits) if len(rows) else []
    for digit in reversed(digits):
        keys = digit.copy() if order is positions else digit[order]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = keys if order is positions else order[keys]
    is_new_key = np.zeros(len(rows), bool)
    for digit in digits:
        sorted_digit = digit[order]
        is_new_key[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.cumsum(is_new_key)
    return ranks


def _copy_contiguous(rows: np.ndarray) -> np.ndarray:
    """Copy the matrix row by row, which is faster than copying byte by byte."""
    return rows.view(f"V{rows.shape[1]}").copy().view(np.uint8)


def _pack_sort_keys(rows: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pack rows into order-preserving integer keys, using each column's value range as its radix."""
    digits, capacity = [], 0
    for column in np.ascontiguousarray(rows.T):
        min_value = column.min()
        radix = int(column.max() - min_value) + 1
        if radix > capacity:
            digits.append(np.zeros(len(rows), np.int64))
            capacity = 1 << bits
        if radix > 1:
            digits[-1] *= radix
            digits[-1] += column - min_value
            capacity //= radix
    return digits

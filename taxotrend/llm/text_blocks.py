"""Blocks of concatenated document pieces, so that one row represents about a million suffixes.

A block row has its id in ``block`` and its bytes in ``text``. Per-piece arrays hold the
``lengths``, the documents' ``ids`` and ``digests``, and the ``starts`` within those documents.
A window is a fixed-length substring of a single piece. Windows are indexed in text order.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taxotrend.core.scratch import LARGE_VALUE_OPTIONS
from taxotrend.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)

BLOCK_BYTES = 1 << 20
BLOCK_SCHEMA = (
    "block long, text binary, "
    "lengths array<long>, ids array<long>, digests array<long>, starts array<long>"
)
# Parquet write options for blocks. A scan decodes up to 4,096 rows of a row group at once,
# regardless of their compressed size, so only the row count per group bounds its memory.
BLOCK_WRITE_OPTIONS = LARGE_VALUE_OPTIONS | {"parquet.block.row.count.limit": 4}
_BLOCKS_PER_BATCH = 8

# In-memory form of a block row within a task: binary and array columns are NumPy arrays.
Block = dict[str, np.ndarray | int]


def pack_blocks(
    pieces: DataFrame, window: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Pack pieces (``id``, ``digest``, ``start``, ``text``) into blocks.

    Each text must be at least one window long. Long pieces are split with an overlap, so that each
    window falls in exactly one split. Block ids depend on the partitioning, so materialise the
    result before reusing it.
    """
    return pieces.mapInArrow(
        partial(_pack_batches, window=window, block_bytes=block_bytes), BLOCK_SCHEMA
    )


def iter_blocks(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    """Yield each row of an Arrow batch or table as a ``Block``."""

    def from_arrow(value: pa.Scalar) -> np.ndarray | int:
        if pa.types.is_integer(value.type):
            return value.as_py()
        if pa.types.is_list(value.type):
            return value.values.to_numpy()
        return np.frombuffer(value.as_buffer(), np.uint8)

    for row in range(batch.num_rows):
        yield {name: from_arrow(batch[name][row]) for name in batch.column_names}


def block_to_record_batch(block: Block) -> pa.RecordBatch:
    """Convert a block to a single-row record batch; the inverse of ``iter_blocks``.

    Byte arrays become binary columns, and other arrays become list columns.
    """

    def to_arrow(value: np.ndarray | int) -> pa.Array:
        if isinstance(value, int):
            return pa.array([value])
        build_array = binary_array if value.dtype == np.uint8 else list_array
        return build_array(value.ravel(), np.array([0, value.size]))

    return pa.record_batch({name: to_arrow(value) for name, value in block.items()})


def window_offsets(block: Block, window: int) -> np.ndarray:
    """Return the offsets that group a block's windows by piece."""
    return lengths_to_offsets(block["lengths"] - window + 1)


def window_starts(block: Block, window: int) -> np.ndarray:
    """Return the start position of each window in the block's text."""
    return concat_ranges(
        lengths_to_offsets(block["lengths"])[:-1], block["lengths"] - window + 1
    )


def extract_covered_pieces(
    block: Block, run_starts: np.ndarray, run_ends: np.ndarray, window: int
) -> Block:
    """Extract the pieces covered by the half-open window ranges ``[run_starts, run_ends)``."""
    offsets = window_offsets(block, window)
    piece_indices = np.searchsorted(offsets, run_starts, "right") - 1
    relative_starts = run_starts - offsets[piece_indices]
    lengths = run_ends - run_starts + window - 1
    return {
        "text": block["text"][
            concat_ranges(
                lengths_to_offsets(block["lengths"])[piece_indices] + relative_starts,
                lengths,
            )
        ],
        "lengths": lengths,
        "ids": block["ids"][piece_indices],
        "digests": block["digests"][piece_indices],
        "starts": block["starts"][piece_indices] + relative_starts,
    }


def _pack_batches(
    batches: Iterator[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in _coalesce_batches(batches, _BLOCKS_PER_BATCH * block_bytes):
        data, offsets = flatten_binary(batch["text"])
        window_counts = np.diff(offsets) - window + 1
        num_splits = -(-window_counts // block_bytes)
        row_indices, relative_starts = (
            np.repeat(np.arange(len(num_splits)), num_splits),
            concat_ranges(np.zeros_like(num_splits), num_splits) * block_bytes,
        )
        lengths = (
            np.minimum(window_counts[row_indices] - relative_starts, block_bytes)
            + window
            - 1
        )
        ids, digests, starts = (
            batch[name].to_numpy()[row_indices] for name in ("id", "digest", "start")
        )
        positions = offsets[row_indices] + relative_starts
        for chunk in slices_by_size(lengths, block_bytes):
            texts = [
                data[pos : pos + length]
                for pos, length in zip(positions[chunk], lengths[chunk])
            ]
            yield block_to_record_batch(
                {
                    "block": next(block_ids),
                    "text": np.concatenate(texts),
                    "lengths": lengths[chunk],
                    "ids": ids[chunk],
                    "digests": digests[chunk],
                    "starts": starts[chunk] + relative_starts[chunk],
                }
            )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce small batches, since each would otherwise end in a partially filled block."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

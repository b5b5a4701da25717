"""Distributed sort of the records in all blocks, with results joined back to their source blocks.

One Spark row per suffix would shuffle many times the size of the text. Instead, each block sorts
and deduplicates its records locally and emits one binary sorted run per range partition. A task
ranks the runs of one range and computes a result per record, and the results are regrouped by
block. Duplicate records are therefore shuffled only once per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxotrend.core.scratch import LARGE_VALUE_OPTIONS, ScratchTable
from taxotrend.llm.arrays import binary_array, flatten_binary, lengths_to_offsets
from taxotrend.llm.byte_records import dense_ranks, to_bytes, to_numbers, byte_width
from taxotrend.llm.text_blocks import (
    BLOCK_WRITE_OPTIONS,
    Block,
    block_to_record_batch,
    iter_blocks,
)

RANGE_RECORDS = 1 << 19
# Every task holds all range boundaries, so past this limit ranges grow in size instead of number.
MAX_RANGES = 1 << 19
_SAMPLES_PER_RANGE = 32
# Range boundaries are sampled from 1 in N blocks, or more densely to cover at least N blocks.
_SAMPLED_BLOCKS = 24
_RANK_BYTES = 4
_RUNS_SCHEMA = "range long, block long, data binary"


@dataclass(frozen=True)
class Ordering:
    """A sort order: how to extract ``width``-byte ``records`` from a block and dense-rank them."""

    records: Callable[[Block], np.ndarray]
    width: int
    rank: Callable[[np.ndarray], np.ndarray] = dense_ranks


@dataclass(frozen=True)
class Combiner:
    """Aggregates the trailing ``width``-byte integer of records with equal keys using ``combine``.

    Totals saturate at the largest value that fits in ``width`` bytes.
    """

    combine: np.ufunc
    width: int

    def totals(self, records: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the total for each rank, encoded as bytes."""
        max_value = (1 << 8 * self.width) - 1
        initial = max_value if self.combine.identity is None else self.combine.identity
        totals = np.full(ranks.max(initial=-1) + 1, initial, np.uint64)
        self.combine.at(totals, ranks, to_numbers(records[:, -self.width :]))
        return to_bytes(np.minimum(totals, np.uint64(max_value)), self.width)


@dataclass(frozen=True)
class BlockSorter:
    """Sorts the records of ``block_count`` blocks in ranges of about ``range_records`` records."""

    block_count: int
    range_records: int

    @classmethod
    def fitted_to(
        cls, blocks: DataFrame, range_records: int = RANGE_RECORDS
    ) -> "BlockSorter":
        """Create a sorter sized for ``blocks``, assuming at most one record per byte of text."""
        sizes = blocks.select(
            F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, x: acc + x)
        )
        block_count, total_bytes = (
            sizes.toDF("size").agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
        )
        return cls(block_count, max(range_records, math.ceil(total_bytes / MAX_RANGES)))

    def with_ranks(
        self,
        blocks: DataFrame,
        ordering: Ordering,
        rank_column: str,
        keep_columns: list[str],
    ) -> tuple[ScratchTable, int]:
        """Return ``keep_columns`` plus each record's global dense rank, and the rank byte width."""
        with self._answer(blocks, ordering, None) as results:
            sizes = (
                results.filter(F.col("range") >= 0)
                .groupBy("range")
                .max("size")
                .toArrow()
            )
            ranges, counts = (values.to_numpy() for values in sizes.columns)
            range_offsets = lengths_to_offsets(
                np.bincount(ranges, counts).astype(np.int64)
            ).astype(np.uint64)
            width = byte_width(range_offsets[-1])

            def add_ranks(
                block: Block, local_ranks: np.ndarray, range_ids: np.ndarray
            ) -> pa.RecordBatch:
                return block_to_record_batch(
                    block
                    | {
                        rank_column: to_bytes(
                            range_offsets[range_ids] + local_ranks, width
                        )
                    }
                )

            selected = blocks.select(*keep_columns)
            schema = selected.withColumn(rank_column, F.lit(b"")).schema
            ranked = _map_blocks_with_results(
                selected, results, _RANK_BYTES, add_ranks, schema
            )
            return ScratchTable(ranked, BLOCK_WRITE_OPTIONS), width

    def with_totals(
        self,
        blocks: DataFrame,
        ordering: Ordering,
        combiner: Combiner,
        target_blocks: DataFrame,
        map_block: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> ScratchTable:
        """Apply ``map_block`` to each block in ``target_blocks`` and the totals for its records."""

        def apply_totals(
            block: Block, totals: np.ndarray, _: np.ndarray
        ) -> pa.RecordBatch:
            return map_block(block, totals)

        with self._answer(blocks, ordering, combiner) as results:
            mapped = _map_blocks_with_results(
                target_blocks, results, combiner.width, apply_totals, schema
            )
            return ScratchTable(mapped, LARGE_VALUE_OPTIONS)

    def _answer(
        self, blocks: DataFrame, ordering: Ordering, combiner: Combiner | None
    ) -> ScratchTable:
        """Compute record totals per range and block, or range-local ranks if there is no combiner.

        Each block also emits an index row, under a negative range id, that maps its records to
        their sorted, deduplicated positions.
        """
        bounds = self._bounds(blocks, ordering)
        width = ordering.width + (combiner.width if combiner else 0)

        def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_blocks(batch):
                    yield from _build_sorted_runs(block, ordering, combiner, bounds)

        def reduce_range(runs: pa.Table) -> pa.Table:
            distinct_count = 0
            if runs["range"][0].as_py() >= 0:
                data, offsets = flatten_binary(runs["data"])
                records = data.reshape(-1, width)
                ranks = ordering.rank(records[:, : ordering.width])
                distinct_count = ranks.max() + 1
                if combiner:
                    values = combiner.totals(records, ranks).take(ranks, axis=0)
                else:
                    values = to_bytes(ranks, _RANK_BYTES)
                values_by_run = binary_array(values, offsets // width * values.shape[1])
                runs = runs.drop_columns("data").append_column("data", values_by_run)
            return runs.append_column(
                "size", pa.array(np.full(runs.num_rows, distinct_count))
            )

        sorted_runs = blocks.mapInArrow(emit_runs, _RUNS_SCHEMA)
        results = sorted_runs.groupBy("range").applyInArrow(
            reduce_range, f"{_RUNS_SCHEMA}, size long"
        )
        return ScratchTable(results, LARGE_VALUE_OPTIONS)

    def _bounds(self, blocks: DataFrame, ordering: Ordering) -> np.ndarray:
        """Sample the records and return the sorted lower bounds of all ranges after the first."""
        block_stride = max(1, min(_SAMPLED_BLOCKS, self.block_count // _SAMPLED_BLOCKS))
        record_stride = max(
            1, self.range_records // (block_stride * _SAMPLES_PER_RANGE)
        )

        def sample_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_blocks(batch):
                    records = ordering.records(block)[:, : ordering.width]
                    start = np.random.default_rng(block["block"]).integers(
                        record_stride
                    )
                    yield block_to_record_batch({"data": records[start::record_stride]})

        sampled_blocks = blocks.filter(
            F.pmod(F.xxhash64("block"), F.lit(block_stride)) == 0
        )
        data, _ = flatten_binary(
            sampled_blocks.mapInArrow(sample_records, "data binary").toArrow()["data"]
        )
        samples = data.reshape(-1, ordering.width)
        bound_stride = max(1, self.range_records // (block_stride * record_stride))
        return samples[np.argsort(ordering.rank(samples))][bound_stride::bound_stride]


def _build_sorted_runs(
    block: Block, ordering: Ordering, combiner: Combiner | None, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a block's sorted, deduplicated records split at ``bounds``, then its index row."""
    records = ordering.records(block)
    all_ranks = ordering.rank(np.concatenate([records[:, : ordering.width], bounds]))
    ranks, bound_ranks = np.split(all_ranks, [len(records)])
    index_by_rank = np.full(len(all_ranks), -1)
    index_by_rank[ranks] = np.arange(len(ranks))
    rank_offsets = lengths_to_offsets(index_by_rank >= 0)
    positions = rank_offsets[ranks]
    distinct = records.take(index_by_rank[index_by_rank >= 0], axis=0)
    if combiner:
        distinct[:, ordering.width :] = combiner.totals(records, positions)

    split_points = np.r_[0, rank_offsets[bound_ranks], len(distinct)]
    range_ids = np.flatnonzero(np.diff(split_points))
    data = binary_array(
        distinct, np.append(split_points[range_ids], len(distinct)) * distinct.shape[1]
    )
    block_ids = np.full(len(range_ids), block["block"])
    yield pa.record_batch({"range": range_ids, "block": block_ids, "data": data})
    position_bytes = to_bytes(positions, byte_width(len(distinct)))
    yield block_to_record_batch(
        {"range": ~block["block"], "block": block["block"], "data": position_bytes}
    )


def _map_blocks_with_results(
    blocks: DataFrame,
    results: DataFrame,
    width: int,
    map_block: Callable[[Block, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``map_block`` with each block, its per-record results and their range ids."""

    def apply_results(block_rows: pa.Table, runs: pa.Table) -> pa.Table:
        (block,) = iter_blocks(block_rows)
        runs = runs.sort_by("range")
        data, offsets = flatten_binary(runs["data"])
        values = to_numbers(data[offsets[1] :].reshape(-1, width))
        range_ids = np.repeat(
            runs["range"].to_numpy()[1:], np.diff(offsets[1:]) // width
        )
        positions = to_numbers(
            data[: offsets[1]].reshape(-1, byte_width(len(values)))
        ).view(np.int64)
        return pa.Table.from_batches(
            [map_block(block, values[positions], range_ids[positions])]
        )

    grouped = blocks.groupBy("block").cogroup(results.drop("size").groupBy("block"))
    return grouped.applyInArrow(apply_results, schema)

"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

In DC3, the triples at the sample positions (those not divisible by 3) are sorted and replaced by
their ranks, known as lexicographic names. Recursively ranking the suffixes of this reduced string
ranks the sample suffixes. Any two suffixes reach sample positions after a common shift of at most
two, so they can be compared by a few symbols and one rank. This comparison merges the remaining
suffixes with the sample.

Suffixes are ordered by their first ``depth`` symbols only, and shorter suffixes are excluded. The
recursion therefore ends after a few levels regardless of text size, and suffixes tie if and only
if they share that prefix. Every sort is global across all blocks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from taxotrend.llm.arrays import lengths_to_offsets
from taxotrend.llm.block_sort import BlockSorter, Ordering
from taxotrend.llm.byte_records import dense_ranks, gather_windows
from taxotrend.llm.text_blocks import Block

# Up to this depth, suffixes are sorted directly by their symbols, without recursion.
_SHALLOW_DEPTH = 4


@dataclass(frozen=True)
class Level:
    """A recursion level: each block's text or reduced string, with ``width`` bytes per symbol."""

    number: int = 0
    width: int = 1

    @property
    def column(self) -> str:
        return f"names_{self.number}" if self.number else "text"

    def room(self, block: Block) -> np.ndarray:
        """Return the number of symbols from each position to the end of its text segment."""
        lengths = block["lengths"]
        ends = np.cumsum(lengths, dtype=np.int32)
        suffix_lengths = np.repeat(ends, lengths) - np.arange(ends[-1], dtype=np.int32)
        for _ in range(self.number):
            suffix_lengths = _select_sampled_values(suffix_lengths) // 3
        return suffix_lengths

    def symbols(self, block: Block, suffix_lengths: np.ndarray) -> np.ndarray:
        """Return one row of bytes per position, zero-filled where a triple overruns its segment."""
        return _scatter_rows(block[self.column], self.width, suffix_lengths > 0)


@contextmanager
def suffix_order(
    blocks: DataFrame, sorter: BlockSorter, depth: int, level: Level = Level()
) -> Iterator[tuple[DataFrame, Ordering]]:
    """Yield the prepared blocks and an ordering of their suffixes by the first ``depth`` symbols."""
    if depth <= _SHALLOW_DEPTH:
        yield blocks, _symbol_ordering(level, depth, sampled=False)
        return
    name_column = Level(level.number + 1).column
    rank_column = f"sample_ranks_{level.number}"
    sample_depth = (depth - 2) // 3
    triple_ordering = _symbol_ordering(level, 3, sampled=True)
    reduced, name_width = sorter.with_ranks(
        blocks, triple_ordering, name_column, blocks.columns
    )
    next_level = Level(level.number + 1, name_width)
    with reduced as df, suffix_order(df, sorter, sample_depth, next_level) as (
        prepared,
        ordering,
    ):
        ranked, rank_width = sorter.with_ranks(
            prepared, ordering, rank_column, blocks.columns
        )
    merge = _SuffixMerge(level, depth, sample_depth, rank_column, rank_width)
    with ranked as df:
        yield df, Ordering(merge.records, merge.width, merge.rank)


def _symbol_ordering(level: Level, length: int, sampled: bool) -> Ordering:
    def extract_records(block: Block) -> np.ndarray:
        suffix_lengths = level.room(block)
        positions = (
            _select_sampled_values(np.arange(len(suffix_lengths)))
            if sampled
            else np.arange(len(suffix_lengths))
        )
        return gather_windows(
            level.symbols(block, suffix_lengths),
            positions[suffix_lengths[positions] >= length],
            length,
        )

    return Ordering(extract_records, length * level.width)


@dataclass(frozen=True)
class _SuffixMerge:
    """Orders all suffixes, given sample suffixes ranked by their first ``sample_depth`` triples.

    A record holds two leading symbols, the ranks at the next positions with residues 1 and 2, the
    symbols after the first ``sample_depth`` triples, and the suffix's start position modulo 3.
    """

    level: Level
    depth: int
    sample_depth: int
    rank_column: str
    rank_width: int

    @property
    def width(self) -> int:
        return (
            (2 + self.depth - 3 * self.sample_depth) * self.level.width
            + 2 * self.rank_width
            + 1
        )

    def records(self, block: Block) -> np.ndarray:
        suffix_lengths = self.level.room(block)
        ranked_length = 3 * self.sample_depth
        symbols = self.level.symbols(block, suffix_lengths)
        ranks = _scatter_rows(
            block[self.rank_column],
            self.rank_width,
            _select_sampled_values(suffix_lengths) >= ranked_length,
        )
        positions = np.flatnonzero(suffix_lengths >= self.depth)
        return np.hstack(
            [
                gather_windows(symbols, positions, 2),
                gather_windows(ranks, (positions + 1) // 3, 1),
                gather_windows(ranks, len(suffix_lengths[1::3]) + positions // 3, 1),
                gather_windows(
                    symbols, positions + ranked_length, self.depth - ranked_length
                ),
                (positions % 3).astype(np.uint8)[:, None],
            ]
        )

    def rank(self, records: np.ndarray) -> np.ndarray:
        """Dense-rank records by counting the smaller suffixes in all three residue classes.

        Each shift orders one pair of residue classes.
        """
        by_residue = [np.flatnonzero(records[:, -1] == residue) for residue in range(3)]
        groups = [records.take(indices, axis=0).T.copy() for indices in by_residue]
        smaller_counts = np.zeros(len(records), np.int64)
        for shift in range(3):
            left, right = (1 - shift) % 3, (2 - shift) % 3
            keys = np.hstack(
                [groups[left][self._key(shift, 0)], groups[right][self._key(shift, 1)]]
            )
            ranks = dense_ranks(keys.T)
            left_ranks, right_ranks = np.split(ranks, [len(by_residue[left])])
            smaller_counts[by_residue[left]] += lengths_to_offsets(np.bincount(ranks))[
                left_ranks
            ]
            smaller_counts[by_residue[right]] += lengths_to_offsets(
                np.bincount(left_ranks, minlength=len(ranks))
            )[right_ranks]
        return lengths_to_offsets(np.bincount(smaller_counts) > 0)[smaller_counts]

    def _key(self, shift: int, rank_index: int) -> np.ndarray:
        """Return the byte indices of a record's sort key: skipped symbols, one rank and the tail."""
        head_width = 2 * self.level.width
        shift_bytes = shift * self.level.width
        rank_start = head_width + rank_index * self.rank_width
        tail_start = head_width + 2 * self.rank_width
        return np.r_[
            :shift_bytes,
            rank_start : rank_start + self.rank_width,
            tail_start + shift_bytes : self.width - 1,
        ]


def _select_sampled_values(values: np.ndarray) -> np.ndarray:
    """Return the values at positions 1 mod 3, then 2 mod 3, matching the reduced string's order."""
    return np.concatenate([values[1::3], values[2::3]])


def _scatter_rows(data: np.ndarray, width: int, mask: np.ndarray) -> np.ndarray:
    """Scatter packed byte rows to the positions set in ``mask``, leaving the rest zero."""
    rows = np.zeros(len(mask), f"V{width}")
    rows[mask] = data.view(f"V{width}")
    return rows.view(np.uint8).reshape(-1, width)

"""Exact quantiles for columns of any cardinality.

Spark's built-in exact percentile holds every distinct value in one task. This module instead
brackets each target rank between two values and narrows the bracket to one histogram bin per pass.
Only histograms are shuffled. Counts and dates take one pass; a trillion distinct IDs take three.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.functions.columns import array_literal

HISTOGRAM_BINS = 1 << 16


class ColumnStats(NamedTuple):
    """A column's non-null count, minimum and maximum."""

    size: int
    low: float | None
    high: float | None


class _Bracket(NamedTuple):
    """An inclusive range of a column's values, and the number of values below it."""

    column: str
    low: float
    high: float
    values_below: int


def exact_quantiles(
    df: DataFrame,
    column_stats: Mapping[str, ColumnStats],
    probabilities: Sequence[float],
    bins: int = HISTOGRAM_BINS,
    frequency: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of the given double columns using linear interpolation.

    Rows are weighted by the ``frequency`` column if given, and count once otherwise.
    Quantiles are None for a column with no non-null values.
    """
    df = df.select(
        *column_stats, (F.col(frequency) if frequency else F.lit(1)).alias("_rows")
    )
    brackets = {
        (column, rank): _Bracket(column, low, high, 0)
        for column, (size, low, high) in column_stats.items()
        if size
        for probability in probabilities
        for rank in (
            math.floor(probability * (size - 1)),
            math.ceil(probability * (size - 1)),
        )
    }
    while any(bracket.low < bracket.high for bracket in brackets.values()):
        pending_ranks = defaultdict(list)
        for (_, rank), bracket in brackets.items():
            if bracket.low < bracket.high:
                pending_ranks[bracket].append(rank)
        brackets |= _narrow_brackets(df, pending_ranks, bins)

    def interpolate(column: str, position: float) -> float:
        lower = brackets[column, math.floor(position)].low
        upper = brackets[column, math.ceil(position)].low
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        column: [
            interpolate(column, q * (size - 1)) if size else None for q in probabilities
        ]
        for column, (size, _, _) in column_stats.items()
    }


def _narrow_brackets(
    df: DataFrame, target_ranks: Mapping[_Bracket, Sequence[int]], bins: int
) -> dict[tuple[str, int], _Bracket]:
    """Narrow each target rank's bracket to the bin containing that rank, all in a single pass."""
    brackets, size = list(target_ranks), F.col("size")
    local_ranks = [
        [rank - b.values_below for rank in ranks] for b, ranks in target_ranks.items()
    ]
    bracket_ranks = array_literal(local_ranks, "array<array<long>>")[F.col("bracket")]
    bin_window = Window.partitionBy("bracket").orderBy("bin")
    target_bins_df = (
        _compute_histograms(df, brackets, bins)
        .withColumn("values_below", F.sum(size).over(bin_window) - size)
        .withColumn("rank", F.explode(bracket_ranks))
        .filter((F.col("rank") - F.col("values_below")).between(0, size - 1))
    )
    narrowed = {}
    for row in target_bins_df.collect():
        column, _, _, rank_offset = brackets[row.bracket]
        bracket = _Bracket(column, row.low, row.high, rank_offset + row.values_below)
        narrowed[column, rank_offset + row.rank] = bracket
    return narrowed


def _compute_histograms(
    df: DataFrame, brackets: Sequence[_Bracket], bins: int
) -> DataFrame:
    """Compute the count, minimum and maximum for each non-empty bin of each bracket."""
    bin_exprs = defaultdict(list)
    for index, (column, low, high, _) in enumerate(brackets):
        value = F.col(column)
        # A dedicated bin for each endpoint guarantees progress, even if an endpoint is infinite.
        inner_bin = F.coalesce(
            F.width_bucket(value, F.lit(low), F.lit(high), bins), F.lit(1)
        )
        bin_number = (
            F.when(value == low, 0).when(value == high, bins + 2).otherwise(inner_bin)
        )
        global_bin_id = bin_number * len(brackets) + index
        bin_exprs[column].append(F.when(value.between(low, high), global_bin_id))
    # A column's brackets never overlap, so each value maps to at most one bin.
    stack_args = (
        arg
        for column, exprs in bin_exprs.items()
        for arg in (F.coalesce(*exprs), column)
    )
    return (
        df.select(
            F.stack(F.lit(len(bin_exprs)), *stack_args).alias("bin", "value"), "_rows"
        )
        .filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(
            F.sum("_rows").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("bracket", (F.col("bin") % len(brackets)).cast("int"))
    )

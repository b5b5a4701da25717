"""Mention counts and calendars for sittings, each identified by a date and a house."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.functions.codes import code_at

SITTING_KEY = ("date", "house")
# Hierarchy depths of root and theme codes.
ROOT_DEPTH = 1
THEME_DEPTH = 2


def aggregate_mentions(
    facts: DataFrame, group_cols: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Sum positive counts per code and ``group_cols``, dropping groups with a null key.

    If ``depth`` is given, codes are truncated to that many segments and shorter ones are dropped.
    """
    code = F.col("tid") if depth is None else code_at("tid", depth)
    return (
        facts.filter(F.col("tot") > 0)
        .groupBy(*group_cols, code.alias("tid"))
        .agg(F.sum("tot").alias("count"))
        .dropna()
    )


def build_sitting_calendar(
    counts: DataFrame, group_cols: Sequence[str] = ("house",)
) -> DataFrame:
    """Sum counts per group and date, numbering ``sitting_no`` from 1 to ``sitting_count``."""
    sitting_totals = counts.groupBy(*group_cols, "date").agg(
        F.sum("count").alias("sitting_total")
    )
    group_window = Window.partitionBy(*group_cols)
    return sitting_totals.select(
        "*",
        F.row_number().over(group_window.orderBy("date")).alias("sitting_no"),
        F.count("*").over(group_window).alias("sitting_count"),
    )


def zero_fill_counts(
    indexed_counts: DataFrame,
    calendar: DataFrame,
    group_cols: Sequence[str] = ("house",),
    only: Column | None = None,
) -> DataFrame:
    """Zero-fill each code's missing sittings within its group, flagging them as ``was_absent``.

    ``indexed_counts`` must already be joined to ``calendar``. Each row fills the gap up to the next
    one, so the work is partitioned by code. ``only`` is a predicate selecting the series to fill.
    """
    series_window = Window.partitionBy(*group_cols, "tid").orderBy("sitting_no")
    sitting_no = F.col("sitting_no")
    fill_start = F.when(F.lag(sitting_no).over(series_window).isNull(), 1).otherwise(
        sitting_no
    )
    fill_end = F.coalesce(
        F.lead(sitting_no).over(series_window) - 1, F.col("sitting_count").cast("int")
    )
    fill_range = F.sequence(fill_start, fill_end)
    if only is not None:
        fill_range = F.when(only, fill_range).otherwise(F.array(sitting_no))
    was_absent = F.col("filled_no") != sitting_no
    filled = (
        indexed_counts.withColumn("span", fill_range)
        .withColumn("filled_no", F.explode("span"))
        .withColumn("was_absent", was_absent)
        .withColumn("count", F.when(was_absent, 0).otherwise(F.col("count")))
        .drop("span", *calendar.drop(*group_cols).columns)
        .withColumnRenamed("filled_no", "sitting_no")
    )
    return filled.join(calendar, [*group_cols, "sitting_no"])


def zero_filled_sum_of_squares(
    observed_count: Column, mean: Column, variance: Column, size: Column
) -> Column:
    """Compute the sum of squared deviations from the mean for a series zero-padded to ``size``.

    ``observed_count``, ``mean`` and the population ``variance`` describe the series before padding.
    """
    return observed_count * (variance + mean * mean * (size - observed_count) / size)

"""Rollups over the code hierarchy and calendar periods.

Facts are scanned once, by an aggregation whose map-side combine mitigates skew from hot codes.
Later stages scale with the number of dates, houses and codes rather than the number of facts.

A code contributes only to levels up to its own depth, so a parent's total is the sum of its
children plus the facts coded directly at the parent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group, create_value_grid
from taxotrend.functions.codes import code_at, code_prefix, deepest_level, level_name
from taxotrend.functions.stats import total
from taxotrend.operators.validation import with_segments
from taxotrend.schemas import DAILY_KEY, DAILY_LEVELS, FULL_LEVEL, LEVELS, PERIOD_GRAINS

MEASURES = ("total_count", "row_count")


def aggregate_by_code(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ``tot`` and count rows per full code and ``group_cols``."""
    return facts.groupBy(*group_cols, "tid").agg(
        total("tot").alias("total_count"), F.count("*").alias("row_count")
    )


def sum_totals(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Re-aggregate totals by ``group_cols``."""
    return totals.groupBy(*group_cols).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )


def explode_levels(df: DataFrame, with_full: bool = False) -> DataFrame:
    """Explode each row into one per ``level`` of its code, truncating ``tid`` to that level.

    ``with_full`` also emits the original row at the full level, even if its code is null.
    """
    if not with_full:
        df = df.filter(F.col("tid").isNotNull())
    depths = F.sequence(
        F.lit(0 if with_full else 1), F.coalesce(deepest_level("tid"), F.lit(0))
    )
    depth = F.col("_depth")
    level_cols = {
        "level": F.when(depth > 0, level_name(depth)).otherwise(FULL_LEVEL),
        "tid": F.when(depth > 0, code_prefix("tid", depth)).otherwise(F.col("tid")),
    }
    return (
        df.withColumn("_depth", F.explode(depths))
        .withColumns(level_cols)
        .drop("_depth")
    )


def roll_up(
    totals: DataFrame, group_cols: Sequence[str] = (), with_full: bool = False
) -> DataFrame:
    """Roll up full-code totals into a long-format table covering all levels."""
    return sum_totals(explode_levels(totals, with_full), ["level", *group_cols, "tid"])


def compute_daily_totals(facts: DataFrame, with_full: bool = False) -> DataFrame:
    """Compute totals per level, date, house and code, keeping null dates and houses as groups."""
    code_totals = aggregate_by_code(facts, ["date", "house"])
    # Repartition by date before exploding, so the rollup and later daily sums share one shuffle.
    return roll_up(code_totals.repartition("date"), ["date", "house"], with_full)


def compute_level_totals(facts: DataFrame, level: str) -> DataFrame:
    """Compute the daily totals for a single level in one shuffle."""
    if level != FULL_LEVEL:
        code = code_at("tid", LEVELS.index(level) + 1)
        facts = facts.withColumn("tid", code).filter(F.col("tid").isNotNull())
    return aggregate_by_code(facts, ["date", "house"]).select(
        F.lit(level).alias("level"), "*"
    )


def to_storage_schema(daily: DataFrame) -> DataFrame:
    """Convert daily totals or scores to the storage schema: key, segments, then other columns."""
    value_cols = [name for name in daily.columns if name not in (*DAILY_KEY, *LEVELS)]
    return with_segments(daily).select(*DAILY_KEY, *LEVELS, *value_cols)


def select_level(daily: DataFrame, level: str) -> DataFrame:
    """Select one level of daily totals or scores, keyed by its segment columns."""
    code_cols = (
        ("tid", *LEVELS) if level == FULL_LEVEL else LEVELS[: LEVELS.index(level) + 1]
    )
    unused_cols = {"level", "tid", *LEVELS, "row_count"} - set(code_cols)
    return to_storage_schema(daily.filter(F.col("level") == level)).drop(*unused_cols)


def compute_period_totals(daily: DataFrame) -> DataFrame:
    """Compute monthly, quarterly and yearly totals per house and for ``all_houses``.

    Rows with a null date are excluded.
    """
    day_key = ["level", "tid", "date"]
    # Pre-aggregate to one row per date, so distinct dates are a plain count, additive over periods.
    day_totals = (
        daily.filter(F.col("date").isNotNull())
        .withColumn("all_houses", F.explode(F.lit([False, True])))
        .withColumn("house", F.when(~F.col("all_houses"), F.col("house")))
        .groupBy(*day_key, "all_houses", "house")
        .agg(F.sum("total_count").alias("total_count"))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in PERIOD_GRAINS
    ]
    return (
        day_totals.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "level", "tid", "all_houses", "house")
        .agg(
            F.sum("total_count").alias("total_count"), F.count("*").alias("date_count")
        )
    )


def compute_level_stats(
    daily: DataFrame, levels: Sequence[str] = DAILY_LEVELS
) -> DataFrame:
    """Summarise daily totals per level. Empty levels get zero counts and null dates."""
    level_stats = daily.groupBy("level").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("tid").alias("distinct_codes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("total_count").alias("total_count"),
    )
    return (
        create_value_grid(daily.sparkSession, level=levels)
        .join(level_stats, "level", "left")
        .fillna(0)
    )


def get_top_categories(
    totals: DataFrame, levels: Sequence[str] = LEVELS[:2], k: int = 10
) -> DataFrame:
    """Return the top ``k`` codes by total count at each of ``levels``, from rolled-up totals."""
    code_totals = sum_totals(
        totals.filter(F.col("level").isin(*levels)), ["level", "tid"]
    )
    ranked = top_k_per_group(code_totals, ["level"], k, F.desc("total_count"), "tid")
    return ranked.select("level", "position", "tid", "total_count")

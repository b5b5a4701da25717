"""Baselines and z-scores of daily totals.

A baseline uses all observed counts, including the one being scored; missing days are not
zero-filled. A series has at most one count per date and house, so its windows and exact
percentiles are bounded by the date range regardless of the number of facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taxotrend.functions.dates import weekday_name
from taxotrend.functions.stats import safe_stddev, exceeds, spread_or_one, z_score
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.schemas import DAILY_KEY

STATISTICS = ("mean", "std_dev", "median", "percentile_95")
SCORE_COLUMNS = (*DAILY_KEY, "count", *STATISTICS, "z_score", "is_anomaly")
# Maps internal statistic names to their column names in published pooled tables.
POOLED_COLUMN_MAPPING = {
    "observation_count": "num_occurrences",
    "mean": "mean_count",
    "std_dev": "std_count",
    "median": "median_count",
    "percentile_95": "p95_count",
}


def compute_day_activity(daily: DataFrame) -> DataFrame:
    """Sum over all houses and codes per level and date. Days with a positive total are active."""
    grouped_days = daily.filter(F.col("date").isNotNull()).groupBy("level", "date")
    return grouped_days.agg(
        F.count("*").alias("daily_rows"),
        F.sum("total_count").alias("total_count"),
        (F.sum("total_count") > 0).alias("is_active"),
    )


def get_daily_counts(daily: DataFrame) -> DataFrame:
    """Return daily totals as ``count``, with ``is_active`` flagging rows on active days."""
    day_total = F.sum("total_count").over(Window.partitionBy("date", "level"))
    is_active = F.col("date").isNotNull() & (day_total > 0)
    return daily.select(
        *DAILY_KEY, F.col("total_count").alias("count"), is_active.alias("is_active")
    )


def select_observations(daily: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Select the counts that ``rule`` uses for baselines and scoring."""
    if not rule.per_house:
        return get_daily_counts(daily).drop("is_active")
    counts = get_daily_counts(daily.filter(F.col("date").isNotNull()))
    return counts.filter(F.col("is_active") & F.col("house").isNotNull()).drop(
        "is_active"
    )


def baselines(counts: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Compute baseline statistics per series and flag those that meet ``rule.min_observations``."""
    quantiles = _median_and_p95()
    return counts.groupBy(*rule.series).agg(
        F.count("*").alias("observation_count"),
        F.max("date").alias("last_date"),
        F.avg("count").alias("mean"),
        safe_stddev("count").alias("std_dev"),
        quantiles[0].alias("median"),
        quantiles[1].alias("percentile_95"),
        (F.count("*") >= rule.min_observations).alias("supported"),
    )


def series_window(series_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series.

    ``tid`` comes first because it alone resolves most sort comparisons.
    """
    return Window.partitionBy("tid", *(name for name in series_cols if name != "tid"))


def with_series_statistics(counts: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Add the series baseline statistics and a ``z_score`` to each count in one shuffle.

    Statistics that the caller does not select are pruned and never computed.
    """
    window = series_window(series_cols)
    statistics = counts.withColumns(
        {
            "observation_count": F.count("*").over(window),
            "mean": F.avg("count").over(window),
            "std_dev": F.stddev_samp("count").over(window),
            "quantiles": _median_and_p95().over(window),
        }
    )
    derived_cols = {
        "std_dev": spread_or_one("std_dev"),
        "median": F.col("quantiles")[0],
        "percentile_95": F.col("quantiles")[1],
    }
    return (
        statistics.withColumns(derived_cols)
        .withColumn("z_score", z_score())
        .drop("quantiles")
    )


def flag_anomalies(
    scored: DataFrame, threshold: float, score: str = "z_score"
) -> DataFrame:
    """Add ``is_anomaly``, which is true when the absolute score strictly exceeds ``threshold``."""
    return scored.withColumn("is_anomaly", exceeds(F.abs(score), threshold))


def score_observations(counts: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Score all observations in series that meet ``rule.min_observations``."""
    scored = with_series_statistics(counts, rule.series)
    eligible_scores = scored.filter(F.col("observation_count") >= rule.min_observations)
    return flag_anomalies(eligible_scores, rule.z_threshold).select(*SCORE_COLUMNS)


def score_daily(daily: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Select observations from daily totals and score them."""
    return score_observations(select_observations(daily, rule), rule)


def score_against_baselines(
    daily: DataFrame, baseline_stats: DataFrame, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Score new daily totals against precomputed baselines.

    Rows are dropped if their baseline is missing or has too few observations.
    """
    eligible_baselines = baseline_stats.filter(
        F.col("observation_count") >= rule.min_observations
    )
    scored = (
        daily.withColumnRenamed("total_count", "count")
        .join(eligible_baselines.select(*rule.series, *STATISTICS), rule.series)
        .withColumn("z_score", z_score())
    )
    return flag_anomalies(scored, rule.z_threshold).select(*SCORE_COLUMNS)


def filter_anomalies(scores: DataFrame) -> DataFrame:
    """Return the anomalies at all levels. A spike appears at every level where it is flagged."""
    return scores.filter("is_anomaly").select(*DAILY_KEY, "count", "mean", "z_score")


def to_published_schema(scores: DataFrame, rule: ScoringRule) -> DataFrame:
    """Convert scores to the published schema for the rule's variant.

    Pooled scores get renamed columns and a ``day_of_week``; per-house scores are unchanged.
    """
    if rule.per_house:
        return scores
    return scores.withColumnsRenamed(POOLED_COLUMN_MAPPING).withColumn(
        "day_of_week", weekday_name("date")
    )


def standardise_column_names(published_scores: DataFrame) -> DataFrame:
    """Restore the internal column names on published scores of either variant."""
    return published_scores.withColumnsRenamed(
        {new: old for old, new in POOLED_COLUMN_MAPPING.items()}
    )


def _median_and_p95() -> Column:
    return F.percentile("count", [0.5, 0.95])

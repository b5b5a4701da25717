"""Alternative anomaly baselines, each addressing a limitation of the plain series mean.

Unless stated otherwise, the input is the per-house output of ``scoring.select_observations``.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.dates import weekday_name
from taxotrend.functions.kernels import clip_outliers
from taxotrend.functions.stats import exceeds, spread_or_one, z_score
from taxotrend.operators.scoring import (
    flag_anomalies,
    series_window,
    with_series_statistics,
)
from taxotrend.operators.sittings import (
    SITTING_KEY,
    zero_fill_counts,
    build_sitting_calendar,
    zero_filled_sum_of_squares,
)
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.schemas import DAILY_KEY, FULL_LEVEL, HOUSE_SERIES_KEY

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_SCALE = 0.6745
ROBUST = ScoringRule(per_house=True, min_observations=10, z_threshold=3.5)
# A standard deviation below this is floating-point noise, so the shares are treated as constant.
MIN_SHARE_DEVIATION = 1e-12

_SCORE_RESULT_COLUMNS = ("mean", "std_dev", "z_score", "is_anomaly")


def score_by_weekday(counts: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Score counts against a per-weekday baseline to avoid flagging routinely short days."""
    with_weekday = counts.withColumn("weekday", F.weekday("date"))
    scored = with_series_statistics(with_weekday, [*rule.series, "weekday"])
    eligible = scored.where(F.col("observation_count") >= rule.min_observations)
    return flag_anomalies(eligible, rule.z_threshold).select(
        *DAILY_KEY,
        weekday_name("date").alias("day_of_week"),
        "count",
        *_SCORE_RESULT_COLUMNS,
    )


def score_by_share(daily_totals: DataFrame, rule: ScoringRule = BY_HOUSE) -> DataFrame:
    """Score each code's share of the sitting total to normalise for sitting length.

    ``daily_totals`` must include the full level, which provides the total for each sitting.
    """
    is_full_level = F.col("level") == FULL_LEVEL
    sitting_total = F.sum(F.when(is_full_level, F.col("count"))).over(
        Window.partitionBy(*SITTING_KEY)
    )
    shares = (
        daily_totals.dropna(subset=SITTING_KEY)
        .select(*DAILY_KEY, F.col("total_count").alias("count"))
        .withColumn("sitting_total", sitting_total)
        .where(~is_full_level & (F.col("sitting_total") > 0))
        .withColumn("share", F.col("count") / F.col("sitting_total"))
    )
    window = series_window(rule.series)
    with_stats = shares.select(
        "*",
        F.avg("share").over(window).alias("mean_share"),
        F.stddev_samp("share").over(window).alias("spread"),
        F.count("*").over(window).alias("size"),
    )
    share_z_score = (F.col("share") - F.col("mean_share")) / F.col("spread")
    scored = with_stats.where(F.col("size") >= rule.min_observations).withColumn(
        "z_score",
        F.when(F.col("spread") >= MIN_SHARE_DEVIATION, share_z_score).otherwise(0.0),
    )
    return flag_anomalies(scored.drop("spread", "size"), rule.z_threshold)


def find_zero_filled_anomalies(
    counts: DataFrame, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Find anomalies, counting a code as 0 in each of the house's sittings where it is absent.

    The statistics account for the zeros analytically. Zero rows are only generated for series
    with low enough variance that a zero is anomalous, and those series have few zeros.
    """
    group_cols = ["level", "house"]
    counts = checkpoint(counts)
    calendar = materialise_with_join_hint(build_sitting_calendar(counts, group_cols))
    window = series_window(HOUSE_SERIES_KEY)
    with_stats = counts.join(calendar, [*group_cols, "date"]).select(
        "*",
        F.count("*").over(window).alias("present"),
        F.avg("count").over(window).alias("present_mean"),
        F.var_pop("count").over(window).alias("present_variance"),
    )
    present_count = F.col("present")
    present_mean = F.col("present_mean")
    sitting_count = F.col("sitting_count")
    sum_of_squares = zero_filled_sum_of_squares(
        present_count, present_mean, F.col("present_variance"), sitting_count
    )
    scored = with_stats.where(present_count >= rule.min_observations).withColumns(
        {
            "mean": present_mean * present_count / sitting_count,
            "std_dev": spread_or_one(
                F.sqrt(F.try_divide(sum_of_squares, sitting_count - 1))
            ),
        }
    )
    is_anomaly = exceeds(F.abs(z_score()), rule.z_threshold)
    zero_is_anomaly = exceeds(F.abs(z_score(F.lit(0))), rule.z_threshold)
    candidates = scored.where(is_anomaly | zero_is_anomaly)
    return (
        zero_fill_counts(candidates, calendar, group_cols, only=zero_is_anomaly)
        .where(is_anomaly)
        .select(
            *DAILY_KEY,
            "count",
            "was_absent",
            "mean",
            "std_dev",
            z_score().alias("z_score"),
        )
    )


def score_by_trailing_window(
    counts: DataFrame, rule: ScoringRule = BY_HOUSE, window_size: int = 30
) -> DataFrame:
    """Score each count against the preceding ``window_size`` counts, avoiding look-ahead bias."""
    trailing_window = (
        series_window(HOUSE_SERIES_KEY).orderBy("date").rowsBetween(-window_size, -1)
    )
    scored = (
        counts.select(
            "*",
            F.count("*").over(trailing_window).cast("int").alias("history_size"),
            F.avg("count").over(trailing_window).alias("mean"),
            F.stddev_samp("count").over(trailing_window).alias("std_dev"),
        )
        .where(F.col("history_size") >= rule.min_observations)
        .withColumn("std_dev", spread_or_one("std_dev"))
        .withColumn("z_score", z_score())
    )
    return flag_anomalies(scored, rule.z_threshold)


def robust_scores(counts: DataFrame, rule: ScoringRule = ROBUST) -> DataFrame:
    """Score counts using the median and median absolute deviation, which are robust to outliers."""
    window = series_window(rule.series)
    deviation = F.col("count") - F.col("median")
    scored = (
        counts.select(
            "*",
            F.count("*").over(window).alias("size"),
            F.percentile("count", 0.5).over(window).alias("median"),
        )
        .where(F.col("size") >= rule.min_observations)
        .withColumn(
            "median_deviation", F.percentile(F.abs(deviation), 0.5).over(window)
        )
        .withColumn("median_deviation", spread_or_one("median_deviation"))
        .withColumn("robust_z", ROBUST_SCALE * deviation / F.col("median_deviation"))
    )
    return flag_anomalies(scored.drop("size"), rule.z_threshold, score="robust_z")


def clipped_baselines(
    counts: DataFrame, rule: ScoringRule = BY_HOUSE, max_sigma: float = 3.0
) -> DataFrame:
    """Compute baselines after iteratively removing counts beyond ``max_sigma`` standard deviations.

    Each series converges independently within a task, so the slowest series does not force a
    shuffle per iteration on the others. A series holds at most one count per date and house.
    """
    if max_sigma < 1:
        raise ValueError(f"A limit of {max_sigma} deviations could remove every count")

    @F.pandas_udf("kept_count bigint, rounds int, mean double, std_dev double")
    def sigma_clip(count_arrays: pd.Series) -> pd.DataFrame:
        clipped_stats = [clip_outliers(values, max_sigma) for values in count_arrays]
        return pd.DataFrame(
            clipped_stats, columns=["kept_count", "rounds", "mean", "std_dev"]
        )

    return (
        counts.repartition(*rule.series)
        .groupBy(*rule.series)
        .agg(
            F.count("*").alias("observation_count"),
            F.collect_list("count").alias("counts"),
        )
        .where(F.col("observation_count") >= rule.min_observations)
        .withColumn("clipped", sigma_clip("counts"))
        .select(*rule.series, "observation_count", "clipped.*")
    )

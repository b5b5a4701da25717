"""Time series analysis of each code's share of mentions across a house's sittings.

Input is the per-sitting output of ``sittings.aggregate_mentions``, at any hierarchy depth. A code
that is absent from a sitting of the house has a share of 0 for that sitting.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.kernels import find_period_bounds
from taxotrend.functions.stats import comparison_key, total
from taxotrend.operators.sittings import (
    SITTING_KEY,
    zero_fill_counts,
    build_sitting_calendar,
    zero_filled_sum_of_squares,
)

DAYS_PER_YEAR = 365.25

_SERIES_KEY = ("house", "tid")
_POINT_COLUMNS = ("date", "count", "share", "moving_mean", "running_total")


def compute_zero_filled_shares(counts: DataFrame) -> DataFrame:
    """Return the zero-filled count and ``share`` per sitting for every code a house has used."""
    counts = checkpoint(counts)
    calendar = materialise_with_join_hint(build_sitting_calendar(counts))
    filled = zero_fill_counts(counts.join(calendar, list(SITTING_KEY)), calendar)
    return filled.withColumn("share", F.col("count") / F.col("sitting_total"))


def build_chart_series(counts: DataFrame, window_size: int = 7) -> DataFrame:
    """Build the chart ``points`` for each house and code, one per sitting, sorted by date."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("date")
    points = compute_zero_filled_shares(counts).withColumns(
        {
            "moving_mean": F.avg("count").over(
                series_window.rowsBetween(1 - window_size, 0)
            ),
            "running_total": F.sum("count").over(series_window),
        }
    )
    sorted_points = F.sort_array(F.collect_list(F.struct(*_POINT_COLUMNS)))
    return points.groupBy(*_SERIES_KEY).agg(sorted_points.alias("points"))


def get_top_monthly_changes(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` codes by share increase and by share decrease, per house and month.

    Each month is compared with the house's most recent earlier month that has any counts.
    """
    monthly = checkpoint(
        counts.groupBy("house", F.trunc("date", "month").alias("date"), "tid").agg(
            F.sum("count").alias("count")
        )
    )
    next_month = F.lead("date").over(Window.partitionBy("house").orderBy("date"))
    months = build_sitting_calendar(monthly).withColumn("next_month", next_month)
    share = F.col("count") / F.col("sitting_total")
    zero = F.lit(0.0)
    # Emit each share for its own month (except the first) and as the next month's previous_share.
    current_month = F.when(F.col("sitting_no") > 1, F.col("date"))
    stacked = F.stack(
        F.lit(2), current_month, share, zero, F.col("next_month"), zero, share
    )
    change = comparison_key("share_change")
    changes = (
        monthly.join(materialise_with_join_hint(months), list(SITTING_KEY))
        .select(*_SERIES_KEY, stacked.alias("month_start", "share", "previous_share"))
        .where(F.col("month_start").isNotNull())
        .groupBy(*_SERIES_KEY, "month_start")
        .agg(
            total("share").alias("share"),
            total("previous_share").alias("previous_share"),
        )
        .withColumn("share_change", F.col("share") - F.col("previous_share"))
        .where(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    group_columns = ["house", "month_start", "direction"]
    ranked = top_k_per_group(changes, group_columns, k, F.abs(change).desc(), "tid")
    return ranked.select(
        *group_columns, "position", "tid", "share", "previous_share", "share_change"
    )


def compute_share_moments(shares: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute share moments per house and code, treating absent sittings as zero shares.

    ``squares`` is the sum of squared deviations from ``mean_share``, or null for a constant series.
    """
    present_count = F.count("*")
    sitting_count = F.max("sitting_count")
    squares = zero_filled_sum_of_squares(
        present_count, F.avg("share"), F.var_pop("share"), sitting_count
    )
    has_variance = (present_count < sitting_count) | (F.min("share") < F.max("share"))
    return shares.groupBy(*_SERIES_KEY).agg(
        present_count.alias("sittings_present"),
        sitting_count.alias("sitting_count"),
        (F.sum("share") / sitting_count).alias("mean_share"),
        F.when(has_variance, squares).alias("squares"),
        *extra_aggs,
    )


def compute_observed_shares(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join counts to the sitting calendar and add each count's ``share`` of the sitting total."""
    joined = counts.join(materialise_with_join_hint(calendar), list(SITTING_KEY))
    return joined.withColumn("share", F.col("count") / F.col("sitting_total"))


def fit_linear_trends(counts: DataFrame, min_sittings: int = 10) -> DataFrame:
    """Fit a least-squares trend line to the shares of each house and code.

    Time is centred on the house's mean date, so absent sittings contribute nothing to the slope's
    numerator and do not need to be zero-filled.
    """
    counts = checkpoint(counts)
    house_window = Window.partitionBy("house")
    epoch_day = F.unix_date("date")
    calendar = (
        build_sitting_calendar(counts)
        .withColumn(
            "years", (epoch_day - F.avg(epoch_day).over(house_window)) / DAYS_PER_YEAR
        )
        .withColumn("year_squares", F.sum(F.col("years") ** 2).over(house_window))
    )
    moments = compute_share_moments(
        compute_observed_shares(counts, calendar),
        F.sum(F.col("share") * F.col("years")).alias("products"),
        F.max("year_squares").alias("year_squares"),
    )
    slope = F.try_divide("products", "year_squares")
    return moments.where(F.col("sittings_present") >= min_sittings).select(
        *_SERIES_KEY,
        "sittings_present",
        "mean_share",
        slope.alias("slope_per_year"),
        F.try_divide(slope * F.col("products"), "squares").alias("r_squared"),
    )


def segment_by_change_points(
    counts: DataFrame, min_sittings: int = 10, min_length: int = 10
) -> DataFrame:
    """Split the share series of each house and code into periods at sustained shifts in the mean.

    Each series has at most one share per date and is segmented independently within a task.
    """

    @F.pandas_udf("array<int>")
    def find_bounds(series: pd.Series) -> pd.Series:
        return series.map(lambda shares: find_period_bounds(shares, min_length))

    series = (
        compute_zero_filled_shares(counts)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count_if(~F.col("was_absent")).alias("present"),
            F.sort_array(F.collect_list(F.struct("date", "share"))).alias("points"),
        )
        .where(F.col("present") >= min_sittings)
        .withColumn("bounds", find_bounds("points.share"))
    )
    bounds, period = F.col("bounds"), F.col("period")
    periods = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.slice("points", bounds[i - 1] + 1, bounds[i] - bounds[i - 1]),
    )
    share_sum = F.aggregate(period["share"], F.lit(0.0), lambda acc, share: acc + share)
    return series.select(*_SERIES_KEY, F.explode(periods).alias("period")).select(
        *_SERIES_KEY,
        F.array_min(period["date"]).alias("first_date"),
        F.array_max(period["date"]).alias("last_date"),
        F.size(period).cast("long").alias("date_count"),
        (share_sum / F.size(period)).alias("mean_share"),
    )

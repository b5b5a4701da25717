"""Aggregate and comparison expressions shared by all scorers and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName, as_column

# Scores are compared at this many decimal places, so that floating-point summation order never
# affects a flag or a rank.
COMPARED_DECIMALS = 9


def total(measure: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(measure), F.lit(0))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def spread_or_one(spread: ColumnOrName) -> Column:
    """Return the spread, or 1 if it is 0 or null, so that it is safe to divide by."""
    spread = as_column(spread)
    return F.when(spread > 0, spread).otherwise(1.0)


def safe_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation of a group, or 1 if its values are all equal.

    Equality is checked using min and max, because merging partial aggregates of a constant series
    can produce a standard deviation of about 1e-16 instead of 0.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).otherwise(1.0)


def z_score(value: ColumnOrName = "count") -> Column:
    """Compute the value's z-score using the ``mean`` and ``std_dev`` columns."""
    return (as_column(value) - F.col("mean")) / F.col("std_dev")


def comparison_key(value: ColumnOrName, decimals: int = COMPARED_DECIMALS) -> Column:
    """Return a key that sorts and ties like the rounded value, avoiding costly decimal rounding."""
    return F.rint(as_column(value) * 10.0**decimals)


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether the value is strictly above the threshold, ignoring floating-point noise."""
    return comparison_key(value) > comparison_key(F.lit(threshold))

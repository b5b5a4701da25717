"""Generic DataFrame profiling: types, missing values, descriptive statistics and row previews."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from taxotrend.core.quantiles import ColumnStats, exact_quantiles
from taxotrend.core.ranking import top_k, create_value_grid
from taxotrend.functions.columns import quoted_column
from taxotrend.functions.stats import percentage, total

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_NUMERIC_STATS_SCHEMA = pa.schema(
    [("column_name", pa.string()), ("value_count", pa.int64())]
    + [
        (name, pa.float64())
        for name in ("mean", "std_dev", "minimum", *_QUARTILES, "maximum")
    ]
)
_SECONDS_PER_DAY = 86_400


def count_non_missing(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows and each column's non-missing values per group. NaN counts as missing."""
    non_missing_counts = (
        F.count(_nan_to_null(f)).alias(f"present_{n}") for n, f in enumerate(df.schema)
    )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *non_missing_counts
    )


def column_profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's position, data type and missing-value statistics.

    Reuses ``counts`` from ``count_non_missing`` if given, and otherwise scans ``df`` once.
    """
    fields = df.schema.fields
    totals = (count_non_missing(df) if counts is None else counts).agg(
        total("row_count").alias("row_count"),
        F.array(*(total(f"present_{n}") for n in range(len(fields)))).alias("present"),
    )
    column_profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            "row_count",
            (F.col("row_count") - F.col("present")[index]).alias("missing_count"),
        )
        for index, field in enumerate(fields)
    )
    missing_pct = F.bround(percentage("missing_count", "row_count"), 2)
    return totals.select(F.inline(F.array(*column_profiles))).withColumn(
        "missing_pct", missing_pct
    )


def get_numeric_fields(df: DataFrame) -> list[StructField]:
    """Return the numeric and temporal fields profiled by ``describe_numeric``."""
    return [
        f for f in df.schema if isinstance(f.dataType, (NumericType, *_TEMPORAL_TYPES))
    ]


def get_text_fields(df: DataFrame) -> list[StructField]:
    """Return the string and boolean fields profiled by ``describe_text``."""
    return [f for f in df.schema if isinstance(f.dataType, (StringType, BooleanType))]


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each numeric column.

    Dates and timestamps are reported as days since 1970-01-01, with a null standard deviation.
    """
    fields = {
        f"value_{index}": field for index, field in enumerate(get_numeric_fields(df))
    }
    if not fields:
        raise ValueError("The table has no numeric or date column")
    values = df.select(
        *(_to_double(field).alias(name) for name, field in fields.items())
    )
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    stats_row = values.agg(
        *(F.struct(*(f(n) for f in agg_funcs)).alias(n) for n in fields)
    ).first()
    column_stats = {
        name: ColumnStats(stats_row[name][0], *stats_row[name][-2:]) for name in fields
    }
    quartiles = exact_quantiles(values, column_stats, list(_QUARTILES.values()))

    rows = []
    for name, field in fields.items():
        value_count, mean, std_dev, minimum, maximum = stats_row[name]
        std_dev = None if isinstance(field.dataType, _TEMPORAL_TYPES) else std_dev
        row = (
            field.name,
            value_count,
            mean,
            std_dev,
            minimum,
            *quartiles[name],
            maximum,
        )
        rows.append(dict(zip(_NUMERIC_STATS_SCHEMA.names, row)))
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _NUMERIC_STATS_SCHEMA)
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode (smallest value on a tie) of each text column."""
    column_names = [field.name for field in get_text_fields(df)]
    if not column_names:
        raise ValueError("The table has no text column")
    name_value_pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            quoted_column(name).cast("string").alias("text"),
        )
        for name in column_names
    )
    grouped_values = (
        df.select(F.inline(F.array(*name_value_pairs)))
        .dropna()
        .groupBy("column_name", "text")
    )
    text_stats = (
        grouped_values.count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.min(F.struct(-F.col("count"), "text"))["text"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    column_grid = create_value_grid(df.sparkSession, column_name=column_names)
    return column_grid.join(text_stats, "column_name", "left").fillna(0)


def describe(df: DataFrame) -> DataFrame:
    """Describe the numeric and temporal columns, or the text columns if there are none."""
    return describe_numeric(df) if get_numeric_fields(df) else describe_text(df)


def head(df: DataFrame, order_cols: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_cols``, nulls last, with their ``position``."""
    return top_k(
        df, num_rows, *(quoted_column(name).asc_nulls_last() for name in order_cols)
    )


def _nan_to_null(field: StructField) -> Column:
    column = quoted_column(field.name)
    can_be_nan = isinstance(field.dataType, (FloatType, DoubleType))
    return F.when(~F.isnan(column), column) if can_be_nan else column


def _to_double(field: StructField) -> Column:
    column = _nan_to_null(field)
    if isinstance(field.dataType, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(field.dataType, _TEMPORAL_TYPES):
        seconds = F.hour(column) * 3600 + F.minute(column) * 60 + F.second(column)
        return F.unix_date(column.cast("date")) + seconds / _SECONDS_PER_DAY
    return column.cast("double")

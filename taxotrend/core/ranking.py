"""Top-k ranking and helpers for building single-row reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName


def top_k(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark limits every group to ``k`` rows per task before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def as_array_subquery(
    df: DataFrame, entry: Column, order: ColumnOrName = "position"
) -> Column:
    """Return a scalar subquery that collects a small DataFrame's entries into an ordered array."""
    pairs = F.sort_array(F.collect_list(F.struct(order, entry.alias("entry"))))
    return df.agg(pairs.getField("entry")).scalar()


def as_struct_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery that packs a single-row DataFrame's columns into a struct."""
    return df.select(F.struct(*df.columns)).scalar()


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from literals and scalar subqueries.

    See ``as_array_subquery`` and ``as_struct_subquery``.
    """
    df = spark.range(1, numPartitions=1)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def create_value_grid(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Create the Cartesian product of short value lists, so reports can include empty groups."""
    grid_df = create_single_row_df(spark)
    for name, options in values.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(options))))
    return grid_df

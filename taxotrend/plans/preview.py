"""Preview and profile any stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core import files
from taxotrend.operators import profiling
from taxotrend.sources.versioned import VersionedTable


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned warehouse table, or a plain Parquet file or directory."""
    files.require(spark, path, "Table")
    if VersionedTable(spark, path).version():
        return VersionedTable.open(spark, path).read()
    return spark.read.parquet(path)


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return a table's column profile, first rows and summary statistics.

    Without ``order_by``, the choice of rows is non-deterministic.
    """
    sections = {
        "Columns": profiling.column_profile(df),
        "First rows": (
            profiling.head(df, order_by, num_rows) if order_by else df.limit(num_rows)
        ),
    }
    if profiling.get_numeric_fields(df) or profiling.get_text_fields(df):
        sections["Statistics"] = profiling.describe(df)
    return sections

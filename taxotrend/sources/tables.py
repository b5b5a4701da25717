"""Input table readers. Each table is a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxotrend import schemas

TABLE_SCHEMAS = {
    "tag_counts": schemas.FACTS_SCHEMA,
    "tag_feed": schemas.FEED_SCHEMA,
    "tag_corrections": schemas.CORRECTIONS_SCHEMA,
    "tag_export_lines": schemas.EXPORT_LINES_SCHEMA,
    "theme_headings": schemas.HEADINGS_SCHEMA,
    "heading_export_lines": schemas.HEADING_LINES_SCHEMA,
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)

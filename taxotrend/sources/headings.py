"""Read and write the theme headings CSV. Order matters: later entries override earlier ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxotrend.core import files
from taxotrend.core.scratch import checkpoint
from taxotrend.schemas import LEVELS
from taxotrend.sources.csv_layout import CsvLayout
from taxotrend.sources.csv_records import (
    RECORD_SEPARATOR,
    read_quoted_records,
    read_delimited_records,
)

HEADING_FIELDS = (*LEVELS, "thematicheading")
HEADING_LAYOUT = CsvLayout(HEADING_FIELDS, header=",".join([*HEADING_FIELDS, "remark"]))


def parse_heading_lines(
    lines_df: DataFrame, layout: CsvLayout = HEADING_LAYOUT
) -> DataFrame:
    """Parse numbered lines into headings, keeping fields as strings to preserve leading zeros."""
    records_df = lines_df.filter(~F.col("line_text").isin("", layout.header_text))
    return layout.with_fields(records_df).select(
        F.col("line_no").alias("ord"), *HEADING_FIELDS
    )


def read_headings(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered headings from a CSV file or folder, using each file's own header."""
    files.require(spark, path, "Headings")
    layout = replace(HEADING_LAYOUT, header=None)
    records_df = checkpoint(read_quoted_records(spark, path))
    return parse_heading_lines(
        layout.with_own_headers(_add_line_numbers(records_df)), layout
    )


def write_heading_file(lines_df: DataFrame, path: str) -> None:
    """Write a table of numbered lines back to CSV part files, in line order."""
    lines_df.orderBy("line_no").select("line_text").write.text(
        path, lineSep=RECORD_SEPARATOR
    )


def read_restored_headings(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered headings from ``write_heading_file`` output, using the declared layout."""
    files.require(spark, path, "Headings")
    return parse_heading_lines(
        _add_line_numbers(read_delimited_records(spark, path, RECORD_SEPARATOR))
    )


def _add_line_numbers(records_df: DataFrame) -> DataFrame:
    """Add a global ``line_no``: the row number within a block plus the count in preceding blocks."""
    block_keys = ["file", "block"]
    records_df = records_df.withColumn("block", F.col("place.block"))
    offset = F.sum("count").over(Window.orderBy(*block_keys)) - F.col("count")
    offsets_df = (
        records_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias("records_before"))
    )
    row_number = F.row_number().over(Window.partitionBy(*block_keys).orderBy("place"))
    return records_df.join(offsets_df, block_keys).withColumn(
        "line_no", F.col("records_before") + row_number
    )

"""Read and atomically write single-file JSON documents for users and front ends."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core import files
from taxotrend.core.scratch import create_scratch_folder


def current_timestamp_iso() -> str:
    """Return the current UTC timestamp in ISO 8601 format."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def write_report(report_df: DataFrame, path: str) -> dict:
    """Write a single-row report of totals and rankings as indented JSON and return it as a dict."""
    (raw_json,) = report_df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()
    report = json.loads(raw_json)
    formatted_json = json.dumps(report, indent=2, ensure_ascii=False)
    files.write_text(report_df.sparkSession, path, formatted_json + "\n")
    return report


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON report as a single-row DataFrame."""
    return spark.read.schema(schema).json(path, multiLine=True)


def write_json_object(lines_df: DataFrame, sort_cols: Sequence[str], path: str) -> None:
    """Write a single JSON object whose body is the ``line`` column, ordered by ``sort_cols``.

    Spark sorts and writes the lines in parallel. The part files are then streamed into the output
    file, so no process holds the whole object in memory.
    """
    spark = lines_df.sparkSession
    parts_dir = f"{create_scratch_folder(spark, 'document')}/parts"
    lines_df.orderBy(*sort_cols).select("line").write.text(
        parts_dir, compression="none"
    )
    files.concatenate_files(spark, f"{parts_dir}/part-*", path, "{\n", "}\n")


def read_json_object(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read a JSON object as one row per member, with ``key`` and ``value`` columns."""
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(F.explode(F.from_json("value", f"map<string, {value_type}>")))

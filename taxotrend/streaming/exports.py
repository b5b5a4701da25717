"""Validate CSV exports as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taxotrend.functions.codes import code_status
from taxotrend.operators.validation import validate
from taxotrend.schemas import EXPORT_LINES_SCHEMA
from taxotrend.sources import exports
from taxotrend.sources.csv_layout import CsvLayout
from taxotrend.sources.warehouse import Warehouse
from taxotrend.streaming.runner import start

VALIDATED_TABLE = "live/validated"
REJECTED_LINES_TABLE = "live/rejected_lines"


def start_export_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    layout: CsvLayout = exports.EXPORT_LAYOUT,
) -> list[StreamingQuery]:
    """Parse a stream of lines, appending records to one table and malformed lines to another.

    Both are Spark file sinks, whose commit logs guarantee exactly-once output.
    """
    queries = []
    for table_name, stream_df in _build_output_streams(lines, layout).items():
        writer = stream_df.writeStream.format("parquet")
        writer = writer.options(
            path=warehouse.path(table_name), compression=warehouse.compression
        )
        queries.append(start(writer, warehouse, table_name, interval))
    return queries


def read_ingested(warehouse: Warehouse, table_name: str = VALIDATED_TABLE) -> DataFrame:
    """Read the rows committed to ``VALIDATED_TABLE`` or ``REJECTED_LINES_TABLE``."""
    spark = warehouse.spark
    schema = _build_output_streams(spark.createDataFrame([], EXPORT_LINES_SCHEMA))[
        table_name
    ].schema
    return spark.read.schema(schema).parquet(warehouse.path(table_name))


def _build_output_streams(
    lines: DataFrame, layout: CsvLayout = exports.EXPORT_LAYOUT
) -> dict[str, DataFrame]:
    classified = exports.classify_lines(lines, layout)
    validated = validate(exports.get_accepted_facts(classified))
    return {
        VALIDATED_TABLE: validated.withColumn("code_status", code_status("tid")),
        REJECTED_LINES_TABLE: exports.rejected_lines(classified),
    }

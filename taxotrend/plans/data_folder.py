"""Publish the front end's data folder: plain Parquet tables and documents with fixed names."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core import files
from taxotrend.core.concurrency import run_concurrently
from taxotrend.core.ranking import create_value_grid
from taxotrend.functions.stats import total
from taxotrend.operators.validation import validate
from taxotrend.plans import detect, ingest, publish
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.schemas import LEVELS
from taxotrend.sources.documents import write_report
from taxotrend.sources.warehouse import Warehouse

SUMMARY_FILE = "anomaly_summary.json"
VALIDATED_TABLE = "validated_raw"
SCORED_TABLES = tuple(f"anomalies_{level}" for level in LEVELS)
# Maps every table in the folder to its count column.
COUNT_COLUMNS = {
    VALIDATED_TABLE: "tot",
    "daily_full_tid": "total_count",
    **{f"daily_{level}": "total_count" for level in LEVELS},
    **dict.fromkeys(SCORED_TABLES, "count"),
}


def publish_folder(
    facts: DataFrame,
    headings: DataFrame,
    folder: str,
    rule: ScoringRule = BY_HOUSE,
    compression: str = "snappy",
) -> None:
    """Write the twelve tables and four documents, overwriting any previous output.

    The facts and their validated copy are each scanned once. The manifest is written last.
    """
    spark = facts.sparkSession
    output = Warehouse(spark, folder, compression)
    staging = Warehouse(spark, Warehouse.scratch(spark).root, compression)

    def write_tables() -> None:
        validated = validate(facts)
        publish.write_plain(
            validated, _get_table_path(folder, VALIDATED_TABLE), compression
        )
        ingest.store_daily(
            staging,
            spark.read.schema(validated.schema).parquet(
                _get_table_path(folder, VALIDATED_TABLE)
            ),
        )
        detect.store_scores(staging, rule)
        publish.export_levels(staging, folder, rule)
        write_report(
            detect.build_summary(detect.read_scores(staging, rule), rule),
            output.path(SUMMARY_FILE),
        )

    run_concurrently(
        spark,
        write_tables,
        lambda: publish.publish_hierarchy(output, headings),
        lambda: publish.publish_labels(output, headings),
    )
    sizes = {
        name: files.stored_bytes(spark, _get_table_path(folder, name))
        for name in COUNT_COLUMNS
    }
    missing = [name for name, size in sizes.items() if not size]
    write_report(
        publish.build_manifest(staging.daily.read(), sizes, missing),
        output.path(publish.MANIFEST_FILE),
    )


def compute_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read each table as plain Parquet and compute its row count, total count and date range.

    Scored tables also get an anomaly count.
    """

    def read_table(name: str, count_column: str) -> DataFrame:
        reader = spark.read.schema(
            f"date date, {count_column} bigint, is_anomaly boolean"
        )
        df = reader.parquet(_get_table_path(folder, name)).withColumnRenamed(
            count_column, "count"
        )
        return df.withColumn("table_name", F.lit(name))

    stats = (
        reduce(DataFrame.union, (read_table(*table) for table in COUNT_COLUMNS.items()))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            total("count").alias("total_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
    )
    tables = create_value_grid(spark, table_name=list(COUNT_COLUMNS)).join(
        stats, "table_name", "left"
    )
    is_scored = F.col("table_name").isin(*SCORED_TABLES)
    return tables.fillna(0).withColumn(
        "anomaly_count", F.when(is_scored, F.col("anomaly_count"))
    )


def _get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"

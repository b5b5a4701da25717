"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.scratch import create_scratch_folder
from taxotrend.operators import overview, rollup, scoring, sittings, validation
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.sources.exports import write_export_files
from taxotrend.sources.headings import write_heading_file
from taxotrend.sources.tables import read_table


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the archive's fact table."""
    return validation.validate(read_table(spark, data_dir, "tag_counts"))


def headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current edition of the theme headings."""
    return read_table(spark, data_dir, "theme_headings")


def load_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the validated facts by full code."""
    return rollup.aggregate_by_code(facts(spark, data_dir))


def load_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by raw date and count value, reading only those columns."""
    return overview.build_frequency_table(
        facts(spark, data_dir).select(*overview.FREQUENCY_KEY)
    )


def daily(spark: SparkSession, data_dir: str, with_full: bool = False) -> DataFrame:
    """Compute daily totals from the validated facts."""
    return rollup.compute_daily_totals(facts(spark, data_dir), with_full)


def load_observations(
    spark: SparkSession, data_dir: str, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Return the daily counts that are eligible for scoring under ``rule``."""
    return scoring.select_observations(daily(spark, data_dir), rule)


def scores(
    spark: SparkSession, data_dir: str, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Score the daily totals using ``rule``."""
    return scoring.score_daily(daily(spark, data_dir), rule)


def load_anomalies(
    spark: SparkSession, data_dir: str, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Return the anomalies detected using ``rule``."""
    return scoring.filter_anomalies(scores(spark, data_dir, rule))


def load_sitting_root_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive mention counts per sitting and root code."""
    return sittings.aggregate_mentions(
        facts(spark, data_dir), sittings.SITTING_KEY, sittings.ROOT_DEPTH
    )


def load_sitting_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive mention counts per sitting and theme (a two-segment code)."""
    return sittings.aggregate_mentions(
        facts(spark, data_dir), sittings.SITTING_KEY, sittings.THEME_DEPTH
    )


def restore_export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV exports from ``tag_export_lines`` and return their path."""
    path = f"{create_scratch_folder(spark, 'csv')}/exports"
    write_export_files(read_table(spark, data_dir, "tag_export_lines"), path)
    return path


def restore_heading_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the next edition's CSV file from ``heading_export_lines`` and return its path."""
    path = f"{create_scratch_folder(spark, 'csv')}/headings"
    write_heading_file(read_table(spark, data_dir, "heading_export_lines"), path)
    return path

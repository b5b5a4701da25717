"""Ingest raw CSV exports into the validated table and build daily totals and a validation report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.concurrency import run_concurrently
from taxotrend.core.ranking import (
    as_array_subquery,
    as_struct_subquery,
    create_single_row_df,
)
from taxotrend.core.scratch import ScratchTable, checkpoint
from taxotrend.functions.codes import code_status
from taxotrend.functions.stats import total
from taxotrend.operators import overview, profiling, rollup, taxonomy, validation
from taxotrend.schemas import FULL_LEVEL
from taxotrend.sources import exports
from taxotrend.sources.documents import current_timestamp_iso, write_report
from taxotrend.sources.exports import Dialect
from taxotrend.sources.headings import read_headings, read_restored_headings
from taxotrend.sources.versioned import CommitMetadata
from taxotrend.sources.warehouse import Warehouse

VALIDATION_REPORT_FILE = "validation_report.json"
MAX_INVALID_EXAMPLES = 10


def ingest(
    warehouse: Warehouse,
    exports_path: str,
    headings_path: str,
    dialect: Dialect = Dialect.LINES,
) -> dict:
    """Run a full load and return the validation report. Nothing is written if an input is missing.

    The facts are scanned for frequency counts and invalid examples while the daily totals are
    being built. The remaining report sections are derived from those totals.
    """
    headings_reader = (
        read_restored_headings if dialect is Dialect.RESTORED else read_headings
    )
    headings = headings_reader(warehouse.spark, headings_path)
    load_exports(warehouse, exports_path, dialect)
    facts = warehouse.validated.read()
    fact_sections, total_sections = run_concurrently(
        warehouse.spark,
        lambda: _build_fact_sections(facts),
        lambda: _build_total_sections(_rebuild_and_read_daily(warehouse), headings),
    )
    report = _build_validation_report(fact_sections | total_sections)
    rejected_count = warehouse.rejected_lines.read().agg(F.count("*")).scalar()
    return write_report(
        report.withColumn("rejected_lines", rejected_count),
        warehouse.path(VALIDATION_REPORT_FILE),
    )


def load_exports(
    warehouse: Warehouse, exports_path: str, dialect: Dialect = Dialect.LINES
) -> None:
    """Overwrite the validated table with records from CSV files and quarantine malformed lines.

    The files are parsed once. An invalid header in any file fails the job before any table is
    modified.
    """
    classified = exports.classify_exports(warehouse.spark, exports_path, dialect)
    with ScratchTable(exports.drop_accepted_text(classified)) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_lines.overwrite(exports.rejected_lines(parsed)),
            lambda: store_validated(warehouse, exports.get_accepted_facts(parsed)),
        )


def store_validated(warehouse: Warehouse, facts: DataFrame) -> None:
    """Validate the facts and overwrite the validated table. No shuffle is required."""
    warehouse.validated.overwrite(validation.validate(facts))


def build_daily(warehouse: Warehouse) -> None:
    """Rebuild the daily totals from the validated table."""
    version = warehouse.validated.version()
    store_daily(warehouse, warehouse.validated.read(version), {"validated": version})


def store_daily(
    warehouse: Warehouse, facts: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Aggregate validated facts at all six levels and overwrite the daily totals."""
    # The write sorts by level anyway; also sorting by date enables Parquet data skipping on dates.
    daily = rollup.compute_daily_totals(facts, with_full=True).sortWithinPartitions(
        "level", "date"
    )
    warehouse.daily.overwrite(rollup.to_storage_schema(daily), metadata)


def build_invalid_code_report(invalid_facts: DataFrame) -> DataFrame:
    """Build a single-row report with the count of invalid-code facts and the first ten by id."""
    return invalid_facts.agg(F.count("*").alias("row_count")).withColumn(
        "examples", _collect_invalid_examples(invalid_facts)
    )


def _rebuild_and_read_daily(warehouse: Warehouse) -> DataFrame:
    build_daily(warehouse)
    return warehouse.daily.read()


def _build_fact_sections(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the report sections that require row-level facts."""
    spark = facts.sparkSession
    frequencies, examples = run_concurrently(
        spark,
        lambda: overview.build_frequency_table(facts),
        lambda: checkpoint(
            create_single_row_df(
                spark,
                examples=_collect_invalid_examples(validation.invalid_codes(facts)),
            )
        ),
    )
    return {
        "measures": overview.summarise_measures(frequencies),
        "calendar": checkpoint(overview.profile_calendar(frequencies)),
        "columns": checkpoint(profiling.column_profile(facts, frequencies)),
        "examples": examples,
    }


def _build_total_sections(
    daily: DataFrame, headings: DataFrame
) -> dict[str, DataFrame]:
    """Build the report sections derived from the daily totals."""
    full_code_daily = daily.filter(F.col("level") == FULL_LEVEL)
    code_totals = checkpoint(rollup.sum_totals(full_code_daily, ["tid"]))
    invalid_codes = code_totals.filter(code_status("tid") != "valid")
    return {
        "cardinality": overview.compute_code_cardinality(code_totals),
        "invalid": invalid_codes.agg(total("row_count").alias("row_count")),
        "top_codes": overview.get_top_codes(code_totals),
        "houses": overview.compute_house_distribution(full_code_daily, "row_count"),
        "levels": overview.level_profile(code_totals),
        "coverage": taxonomy.coverage(code_totals, headings),
    }


def _build_validation_report(sections: dict[str, DataFrame]) -> DataFrame:
    """Build a single-row report of missing values, invalid codes and summary statistics."""
    summary = overview.fact_overview(
        sections["measures"], sections["calendar"], sections["cardinality"]
    )
    examples = sections["examples"].scalar()
    row_struct = F.struct("*")
    return create_single_row_df(
        summary.sparkSession,
        generated_at=F.lit(current_timestamp_iso()),
        overview=as_struct_subquery(summary),
        columns=as_array_subquery(sections["columns"], row_struct),
        invalid_codes=as_struct_subquery(sections["invalid"]).withField(
            "examples", examples
        ),
        top_codes=as_array_subquery(sections["top_codes"], row_struct),
        houses=as_array_subquery(sections["houses"], row_struct),
        levels=as_array_subquery(sections["levels"], row_struct, order="level"),
        coverage=as_struct_subquery(sections["coverage"]),
    )


def _collect_invalid_examples(invalid_facts: DataFrame) -> Column:
    examples = profiling.head(
        invalid_facts, invalid_facts.columns, MAX_INVALID_EXAMPLES
    )
    return as_array_subquery(examples, F.struct(*invalid_facts.columns))

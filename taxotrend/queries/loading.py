"""Ingestion queries that read raw CSV files, validate the facts and write them to storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.concurrency import run_concurrently
from taxotrend.core.scratch import materialise
from taxotrend.functions import dates
from taxotrend.functions.codes import (
    join_segments,
    level_name,
    qualified_code,
    segment_count,
)
from taxotrend.operators import validation
from taxotrend.plans import ingest
from taxotrend.queries import inputs, sql
from taxotrend.schemas import LEVELS
from taxotrend.sources import exports, headings
from taxotrend.sources.documents import write_report
from taxotrend.sources.tables import read_table
from taxotrend.sources.warehouse import Warehouse


def ingest_tag_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports, write the daily totals and report, and return the validated table."""
    warehouse = Warehouse.scratch(spark)
    paths = run_concurrently(
        spark,
        lambda: inputs.restore_export_files(spark, data_dir),
        lambda: inputs.restore_heading_file(spark, data_dir),
    )
    ingest.ingest(warehouse, *paths, exports.Dialect.RESTORED)
    return warehouse.validated.read()


INGEST_TAG_EXPORTS_SQL = (
    f"WITH {sql.EXPORT_RECORDS_CTE}, {sql.build_fact_ctes('export_records')} FROM facts"
)


def read_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed records, skipping header, blank and malformed lines."""
    path = inputs.restore_export_files(spark, data_dir)
    return exports.get_accepted_facts(
        exports.classify_exports(spark, path, exports.Dialect.RESTORED)
    )


READ_FACTS_CSV_SQL = f"WITH {sql.EXPORT_RECORDS_CTE} FROM export_records"


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return line counts by class for each export file."""
    classified_lines = exports.classify_lines(
        read_table(spark, data_dir, "tag_export_lines")
    )
    Warehouse.scratch(spark).rejected_lines.overwrite(
        exports.rejected_lines(classified_lines)
    )
    return exports.count_lines_by_class(classified_lines)


EXPORT_FILE_AUDIT_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTE}
SELECT export_name, count(*) AS line_count,
    count(*) FILTER (line_class = 'empty') AS empty_lines,
    count(*) FILTER (line_class = 'header') AS header_lines,
    count(*) FILTER (line_class = 'long') AS long_lines,
    count(*) FILTER (line_class = 'bad_number') AS bad_number_lines,
    count(*) FILTER (line_class = 'accepted') AS accepted_lines,
    count(*) FILTER (line_class = 'accepted' AND field_count < 8) AS padded_lines
FROM classified GROUP BY export_name
"""


def read_headings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the next edition's headings from the table of numbered CSV lines."""
    return headings.parse_heading_lines(
        read_table(spark, data_dir, "heading_export_lines")
    )


READ_HEADINGS_CSV_SQL = f"WITH {sql.NEXT_EDITION_CTE} FROM next_edition"


def read_taxonomy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next edition's headings from a CSV file and number them by line position."""
    return headings.read_restored_headings(
        spark, inputs.restore_heading_file(spark, data_dir)
    )


READ_TAXONOMY_CSV_SQL = f"""
WITH {sql.NEXT_EDITION_CTE},
places AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS place FROM heading_export_lines)
SELECT next_edition.* REPLACE (place AS ord) FROM next_edition JOIN places ON ord = line_no
"""


def write_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated facts with zstd compression and read them back."""
    warehouse = replace(Warehouse.scratch(spark), compression="zstd")
    ingest.store_validated(warehouse, read_table(spark, data_dir, "tag_counts"))
    return warehouse.validated.read()


WRITE_VALIDATED_SQL = f"WITH {sql.FACTS_CTE} FROM facts"


def split_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fact's code into one segment column per level."""
    return inputs.facts(spark, data_dir).select("id", "tid", *LEVELS)


SPLIT_CODE_SQL = f"WITH {sql.FACTS_CTE} SELECT id, tid, s1, s2, s3, s4, s5 FROM facts"


def compose_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each distinct code from its segments, with and without its deepest level prefixed."""
    codes = validation.with_segments(
        inputs.load_code_totals(spark, data_dir).dropna(subset=["tid"])
    )
    qualified_tid = qualified_code(
        level_name(segment_count("composed_tid")), "composed_tid"
    )
    composed_codes = codes.select("tid", join_segments().alias("composed_tid"))
    return composed_codes.withColumn("qualified_tid", qualified_tid)


COMPOSE_CODE_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT tid, array_to_string(parts, ':') AS composed_tid,
    's' || len(parts) || ':' || composed_tid AS qualified_tid
FROM (SELECT DISTINCT tid, string_split(tid, ':')[1:5] AS parts FROM facts WHERE tid IS NOT NULL)
"""


def assemble_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's date, or null if its year, month and day do not form a valid date."""
    return inputs.facts(spark, data_dir).select("id", "year", "mon", "day", "date")


ASSEMBLE_DATE_SQL = f"WITH {sql.FACTS_CTE} SELECT id, year, mon, day, date FROM facts"


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per date and add the weekday name."""
    date_counts = (
        inputs.facts(spark, data_dir).groupBy("date").count().toDF("date", "row_count")
    )
    return date_counts.withColumn("day_of_week", dates.weekday_name("date"))


WEEKDAY_NAME_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT date, count(*) AS row_count, dayname(date) AS day_of_week FROM facts GROUP BY date
"""


def invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report counting facts with a missing or malformed code, and return those facts."""
    invalid_facts = materialise(
        validation.invalid_codes(read_table(spark, data_dir, "tag_counts"))
    )
    path = Warehouse.scratch(spark).path("invalid_codes.json")
    write_report(ingest.build_invalid_code_report(invalid_facts), path)
    return invalid_facts


INVALID_CODES_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT id, filename, tid, {sql.CODE_STATUS_EXPR} AS reason FROM facts WHERE reason <> 'valid'
"""


def repeated_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and classify them as exact duplicates or conflicting records."""
    return validation.find_duplicate_ids(read_table(spark, data_dir, "tag_counts"))


REPEATED_FACT_AUDIT_SQL = """
WITH copies AS (
    SELECT id, count(*) AS row_count, coalesce(sum(tot), 0) AS total FROM tag_counts GROUP BY id),
versions AS (
    SELECT id, count(*) AS version_count, coalesce(sum(tot), 0) AS total
    FROM (SELECT DISTINCT * FROM tag_counts) GROUP BY id)
SELECT id, row_count, version_count, if(version_count = 1, 'repeat', 'conflict') AS kind,
    (copies.total - versions.total)::BIGINT AS excess_count
FROM copies JOIN versions USING (id) WHERE row_count > 1
"""

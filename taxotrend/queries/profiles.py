"""Exact and approximate data profiling queries for the archive."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.scratch import materialise
from taxotrend.operators import overview, profiling, sketches, validation
from taxotrend.queries import inputs, sql
from taxotrend.schemas import FACT_COLUMNS, VALIDATED_COLUMNS


def _build_describe_sql(table: str, *names: str) -> str:
    numeric_exprs = {"date": "(date - DATE '1970-01-01')"}
    return " UNION ALL ".join(
        f"""
SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
    {"NULL" if name == "date" else "stddev_samp(v)"} AS std_dev, min(v) AS minimum,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS maximum
FROM (SELECT {numeric_exprs.get(name, name)}::DOUBLE AS v FROM {table})"""
        for name in names
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null statistics for each column of the validated archive."""
    return profiling.column_profile(inputs.facts(spark, data_dir))


COLUMN_PROFILE_SQL = f"WITH {sql.FACTS_CTE}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {position} AS position,
    replace(replace(lower(typeof(min({name}))), 'varchar', 'string'), 'integer', 'int')
        AS data_type,
    count(*) AS row_count, count(*) - count({name}) AS missing_count,
    round_even(10000 * missing_count / nullif(row_count, 0), 0) / 100 AS missing_pct
FROM facts""" for position, name in enumerate(VALIDATED_COLUMNS, 1))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for numeric and date columns."""
    return profiling.describe_numeric(inputs.facts(spark, data_dir))


DESCRIBE_NUMERIC_COLUMNS_SQL = f"WITH {sql.FACTS_CTE} {_build_describe_sql('facts', 'id', 'year', 'day', 'date', 'tot')}"


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table preview's summary statistics for the per-house scores."""
    return profiling.describe(materialise(inputs.scores(spark, data_dir)))


DESCRIBE_TABLE_SQL = f"WITH {sql.SCORES_CTE}" + _build_describe_sql(
    "scores", "date", "count", "mean", "std_dev", "median", "percentile_95", "z_score"
)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode for each string column of the archive."""
    return profiling.describe_text(inputs.facts(spark, data_dir).select(*FACT_COLUMNS))


DESCRIBE_TEXT_COLUMNS_SQL = f"WITH {sql.FACTS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
    count(*) AS distinct_count, first(v ORDER BY n DESC, v) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (SELECT {name} AS v, count(*) AS n FROM facts WHERE v IS NOT NULL GROUP BY v)"""
    for name in ("filename", "house", "mon", "tid")
)


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's distinct years and month names, and its day and date ranges."""
    return overview.profile_calendar(inputs.facts(spark, data_dir))


CALENDAR_PROFILE_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT coalesce(array_to_string(list_sort(list(DISTINCT year)), ','), '') AS years,
    coalesce(string_agg(DISTINCT mon, ',' ORDER BY mon), '') AS months,
    min(day) AS min_day, max(day) AS max_day, min(date) AS first_date, max(date) AS last_date
FROM facts
"""


def code_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's distinct codes and the rows with a missing code."""
    return overview.compute_code_cardinality(inputs.load_code_totals(spark, data_dir))


CODE_CARDINALITY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT count(DISTINCT tid) AS distinct_codes, count(*) - count(tid) AS missing_code_rows FROM facts
"""


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row count and the sum, mean and median of ``tot``."""
    return overview.summarise_measures(inputs.load_frequency_table(spark, data_dir))


MEASURE_SUMMARY_SQL = """
SELECT count(*) AS row_count, coalesce(sum(tot), 0)::BIGINT AS tot_sum, avg(tot) AS tot_mean,
    quantile_cont(tot, 0.5) AS tot_median
FROM tag_counts
"""


def fact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the calendar profile, code cardinality and measure summary into one row."""
    frequencies = inputs.load_frequency_table(spark, data_dir)
    return overview.fact_overview(
        overview.summarise_measures(frequencies),
        overview.profile_calendar(frequencies),
        code_cardinality(spark, data_dir),
    )


FACT_OVERVIEW_SQL = f"""
SELECT row_count, * EXCLUDE (row_count) FROM ({CALENDAR_PROFILE_SQL})
POSITIONAL JOIN ({CODE_CARDINALITY_SQL}) POSITIONAL JOIN ({MEASURE_SUMMARY_SQL})
"""


def house_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of fact rows per house."""
    return overview.compute_house_distribution(inputs.facts(spark, data_dir))


HOUSE_DISTRIBUTION_SQL = """
SELECT house, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM tag_counts) AS row_pct,
    row_number() OVER (ORDER BY count(*) DESC, house)::INTEGER AS position
FROM tag_counts WHERE house IS NOT NULL GROUP BY house
"""


def level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows and distinct segments at each hierarchy level."""
    return overview.level_profile(inputs.load_code_totals(spark, data_dir))


LEVEL_PROFILE_SQL = f"WITH {sql.FACTS_CTE}" + " UNION ALL ".join(f"""
SELECT 's{n}' AS level, count(s{n}) AS row_count, count(DISTINCT s{n}) AS distinct_segments
FROM facts""" for n in range(1, 6))


def top_codes_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 codes by row count."""
    return overview.get_top_codes(inputs.load_code_totals(spark, data_dir))


TOP_CODES_BY_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, tid)::INTEGER AS position, tid,
    count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM tag_counts) AS row_pct
FROM tag_counts WHERE tid NOT IN ('', 'NULL') GROUP BY tid QUALIFY position <= 10
"""


def table_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 validated facts, in a sort order independent of storage layout."""
    first_rows = profiling.head(
        inputs.facts(spark, data_dir).select(*FACT_COLUMNS), FACT_COLUMNS
    )
    return validation.validate(first_rows).select("position", *VALIDATED_COLUMNS)


TABLE_HEAD_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT row_number() OVER (ORDER BY {sql.FACT_COLUMNS})::INTEGER AS position, *
FROM facts QUALIFY position <= 10
"""


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each column of the archive."""
    return sketches.estimate_column_cardinalities(
        inputs.facts(spark, data_dir).select(*FACT_COLUMNS)
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ``tot`` per root code."""
    return sketches.estimate_count_quantiles(inputs.facts(spark, data_dir))


def approx_documents_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct document count per code at every level, by year and overall."""
    return sketches.estimate_documents_per_code(inputs.facts(spark, data_dir))

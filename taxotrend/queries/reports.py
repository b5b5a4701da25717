"""Totals, rankings and summary documents of the archive's anomalies."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.scratch import checkpoint, materialise
from taxotrend.operators import summaries
from taxotrend.plans import detect
from taxotrend.queries import inputs, sql
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.sources.warehouse import Warehouse


def _build_top_anomaly_counts_sql(table: str, group_keys: str, k: int) -> str:
    return f"""
WITH {sql.SCORES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, {group_keys})::INTEGER AS position, {group_keys},
    count(*) AS anomaly_count
FROM {table} GROUP BY {group_keys} QUALIFY position <= {k}
"""


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pooled observation counts, anomaly rates and absolute z-scores per level."""
    return summaries.level_summary(inputs.scores(spark, data_dir, POOLED))


LEVEL_SUMMARY_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT level, count(tid) AS total_observations, count(*) FILTER (is_anomaly) AS total_anomalies,
    printf('%.2f%%', round_even(10000 * total_anomalies / greatest(total_observations, 1), 0) / 100)
        AS anomaly_rate,
    count(DISTINCT tid) AS unique_tids,
    coalesce(avg(abs(z_score)) FILTER (is_anomaly), 0) AS avg_z_score_absolute,
    coalesce(max(abs(z_score)) FILTER (is_anomaly), 0) AS max_z_score_absolute
FROM {sql.LEVELS_SUBQUERY} LEFT JOIN pooled_scores USING (level) GROUP BY level
"""


def anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the per-house anomalies and their distinct codes and dates."""
    return summaries.compute_anomaly_totals(inputs.load_anomalies(spark, data_dir))


ANOMALY_TOTALS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT count(*) AS total_anomalies, count(DISTINCT [level, tid]) AS unique_tids_with_anomalies,
    count(DISTINCT date) AS unique_dates_with_anomalies
FROM anomalies
"""


def top_anomalies_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 per-house anomalies by absolute z-score."""
    return summaries.get_top_by_abs_score(inputs.load_anomalies(spark, data_dir))


TOP_ANOMALIES_ABS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT row_number() OVER (ORDER BY round(abs(z_score), 9) DESC, level, date, house, tid)::INTEGER
    AS position, *, abs(z_score) AS abs_z_score
FROM anomalies QUALIFY position <= 50
"""


def top_anomalies_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 pooled anomalies by signed z-score, including ties at the cutoff."""
    return summaries.get_top_by_signed_score(
        checkpoint(inputs.load_anomalies(spark, data_dir, POOLED))
    )


TOP_ANOMALIES_SIGNED_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT row_number() OVER (
    ORDER BY round(z_score, 9) DESC, level, date NULLS FIRST, house NULLS FIRST, tid
)::INTEGER AS position, *
FROM pooled_anomalies QUALIFY rank() OVER (ORDER BY round(z_score, 9) DESC) <= 50
"""


def top_anomalous_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 codes with the most per-house anomalies."""
    return summaries.get_top_codes(inputs.load_anomalies(spark, data_dir))


TOP_ANOMALOUS_CODES_SQL = _build_top_anomaly_counts_sql("anomalies", "level, tid", 50)


def top_anomalous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 dates with the most per-house anomalies."""
    return summaries.get_top_dates(inputs.load_anomalies(spark, data_dir))


TOP_ANOMALOUS_DATES_SQL = _build_top_anomaly_counts_sql("anomalies", "date", 50)


def top_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 calendar weeks with the most pooled anomalies."""
    return summaries.get_top_weeks(inputs.load_anomalies(spark, data_dir, POOLED))


TOP_WEEKS_SQL = _build_top_anomaly_counts_sql(
    """(SELECT date_trunc('week', date)::DATE AS week_start, week_start + 6 AS week_end
        FROM pooled_anomalies WHERE date IS NOT NULL)""",
    "week_start, week_end",
    10,
)


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 rolling windows of seven anomaly dates with the most per-house anomalies."""
    return summaries.get_top_date_windows(inputs.load_anomalies(spark, data_dir))


ANOMALY_CLUSTERS_SQL = f"""
WITH {sql.SCORES_CTE},
runs AS (
    SELECT date, count(*) AS anomaly_count,
        sum(count(*)) OVER (ORDER BY date ROWS 6 PRECEDING)::BIGINT AS run_count
    FROM anomalies GROUP BY date)
SELECT row_number() OVER (ORDER BY run_count DESC, date)::INTEGER AS position, *
FROM runs QUALIFY position <= 10
"""


def _publish_and_read_summary(
    spark: SparkSession, scores: DataFrame, rule: ScoringRule
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    detect.write_summary(warehouse, scores, rule)
    return detect.read_summary(warehouse, rule)


def anomaly_summary_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-house summary document and flatten its totals and rankings into rows."""
    scores = inputs.scores(spark, data_dir)
    return summaries.flatten_by_house_summary(
        _publish_and_read_summary(spark, scores, BY_HOUSE)
    )


ANOMALY_SUMMARY_BY_HOUSE_SQL = f"""
SELECT 'days' AS section, position, date, house, level, tid, z_score AS value
FROM ({TOP_ANOMALIES_ABS_SQL})
UNION ALL SELECT 'tids', position, NULL, NULL, level, tid, anomaly_count
FROM ({TOP_ANOMALOUS_CODES_SQL})
UNION ALL SELECT 'dates', position, date, NULL, NULL, NULL, anomaly_count
FROM ({TOP_ANOMALOUS_DATES_SQL})
UNION ALL SELECT 'ranges', position, date, NULL, NULL, NULL, run_count
FROM ({ANOMALY_CLUSTERS_SQL})
UNION ALL SELECT unnest(['total', 'unique_tids', 'unique_dates']), 1, NULL, NULL, NULL, NULL,
    unnest([total_anomalies, unique_tids_with_anomalies, unique_dates_with_anomalies])
FROM ({ANOMALY_TOTALS_SQL})
"""


def anomaly_summary_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pooled summary document and flatten its rankings into rows."""
    scores = materialise(
        inputs.scores(spark, data_dir, POOLED).drop("median", "percentile_95")
    )
    return summaries.flatten_pooled_summary(
        _publish_and_read_summary(spark, scores, POOLED)
    )


ANOMALY_SUMMARY_POOLED_SQL = f"""
SELECT 'days' AS section, position, date, house, level, tid, z_score AS value
FROM ({TOP_ANOMALIES_SIGNED_SQL})
UNION ALL SELECT 'tids', position, NULL, NULL, level, tid, anomaly_count
FROM ({_build_top_anomaly_counts_sql("pooled_anomalies", "level, tid", 30)})
UNION ALL SELECT 'weeks', position, week_start, NULL, NULL, NULL, anomaly_count
FROM ({TOP_WEEKS_SQL})
"""

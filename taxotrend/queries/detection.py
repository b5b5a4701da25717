"""Queries for the archive's per-house and pooled baselines and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.scratch import checkpoint
from taxotrend.functions.codes import qualified_code
from taxotrend.operators import scoring, summaries, taxonomy, tuning
from taxotrend.plans import detect, ingest, staged_run
from taxotrend.queries import inputs, sql
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.schemas import DAILY_KEY, HOUSE_SERIES_KEY, LEVELS
from taxotrend.sources.exports import Dialect
from taxotrend.sources.warehouse import Warehouse


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the active dates at each level. Only these dates feed the per-house baselines."""
    return scoring.compute_day_activity(inputs.daily(spark, data_dir))


ACTIVE_DAYS_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT level, date, count(*) AS daily_rows, sum(count)::BIGINT AS total_count,
    total_count > 0 AS is_active
FROM daily WHERE date IS NOT NULL GROUP BY level, date
"""


def baseline_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics per house and code over the active days."""
    return scoring.baselines(inputs.load_observations(spark, data_dir)).drop(
        "last_date", "supported"
    )


BASELINE_BY_HOUSE_SQL = (
    f"WITH {sql.SCORES_CTE} SELECT * EXCLUDE (last_date, supported) FROM baselines"
)


def baseline_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics across all houses for codes with at least two observations."""
    baselines = scoring.baselines(
        inputs.load_observations(spark, data_dir, POOLED), POOLED
    )
    supported_baselines = baselines.filter("supported").drop("last_date", "supported")
    return supported_baselines.withColumnsRenamed(scoring.POOLED_COLUMN_MAPPING)


BASELINE_POOLED_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT level, tid, observation_count AS num_occurrences, mean AS mean_count, std_dev AS std_count,
    median AS median_count, percentile_95 AS p95_count
FROM pooled_baselines WHERE supported
"""


def supported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-house series that have enough observations to be scored."""
    baselines = scoring.baselines(inputs.load_observations(spark, data_dir))
    return baselines.filter("supported").select(*HOUSE_SERIES_KEY, "observation_count")


SUPPORTED_SERIES_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT level, house, tid, count(*) AS observation_count
FROM observations GROUP BY ALL HAVING observation_count >= 10
"""


def store_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-house and pooled baselines for later scoring, and read them back."""
    warehouse = Warehouse.scratch(spark)
    detect.store_baselines(warehouse, daily=checkpoint(inputs.daily(spark, data_dir)))
    return warehouse.baselines.read().drop("last_date")


STORE_BASELINES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT 'by_house' AS variant, * EXCLUDE (last_date) FROM baselines
UNION ALL BY NAME SELECT 'pooled' AS variant, * EXCLUDE (last_date) FROM pooled_baselines
"""


def zscores_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily z-scores against the per-house baselines without writing any tables."""
    return inputs.scores(spark, data_dir, BY_HOUSE)


ZSCORES_BY_HOUSE_SQL = f"WITH {sql.SCORES_CTE} FROM scores"


def zscores_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily z-scores against the pooled baselines without writing any tables."""
    return scoring.to_published_schema(inputs.scores(spark, data_dir, POOLED), POOLED)


ZSCORES_POOLED_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT level, date, house, tid, count, mean AS mean_count, std_dev AS std_count,
    median AS median_count, percentile_95 AS p95_count, z_score, is_anomaly,
    dayname(date) AS day_of_week
FROM pooled_scores
"""


def _run_detection(spark: SparkSession, data_dir: str, rule: ScoringRule) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest.store_daily(warehouse, inputs.facts(spark, data_dir))
    detect.detect_anomalies(warehouse, rule)
    return warehouse


def detect_anomalies_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-house detector on stored daily tables, and read back the stored scores."""
    return (
        _run_detection(spark, data_dir, BY_HOUSE).scores(BY_HOUSE).read().drop(*LEVELS)
    )


def detect_anomalies_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pooled detector on stored daily tables, and read back the stored scores."""
    return _run_detection(spark, data_dir, POOLED).scores(POOLED).read().drop(*LEVELS)


DETECT_ANOMALIES_BY_HOUSE_SQL = ZSCORES_BY_HOUSE_SQL
DETECT_ANOMALIES_POOLED_SQL = ZSCORES_POOLED_SQL


def detection_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-house detector and return its report of input and retained counts per level."""
    return detect.read_run_report(_run_detection(spark, data_dir, BY_HOUSE), BY_HOUSE)


DETECTION_RUN_REPORT_SQL = f"""
WITH {sql.SCORES_CTE},
days AS (
    SELECT level, count(*) AS size, date IS NOT NULL AND sum(count) > 0 AS is_active
    FROM daily GROUP BY level, date)
SELECT level,
    (SELECT count(*) FROM daily WHERE level = l.level) AS daily_rows,
    (SELECT count(*) FROM days WHERE level = l.level AND is_active) AS active_days,
    (SELECT coalesce(sum(size), 0)::BIGINT FROM days WHERE level = l.level AND is_active)
        AS retained_rows,
    (SELECT count(*) FROM baselines WHERE level = l.level) AS series_seen,
    (SELECT count(*) FROM baselines WHERE level = l.level AND supported) AS series_kept,
    (SELECT count(*) FROM scores WHERE level = l.level) AS scored_rows,
    (SELECT avg(observation_count) FROM baselines WHERE level = l.level AND supported)
        AS mean_observations,
    (SELECT count(*) FROM anomalies WHERE level = l.level) AS anomaly_count,
    (SELECT coalesce(100 * avg(is_anomaly::INTEGER), 0) FROM scores WHERE level = l.level)
        AS anomaly_pct
FROM {sql.LEVELS_SUBQUERY} l
"""


def exports_to_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports and return the summary's top 50 anomalies."""
    warehouse = Warehouse.scratch(spark)
    staged_run.run_stages(
        warehouse,
        inputs.restore_export_files(spark, data_dir),
        dialect=Dialect.RESTORED,
    )
    summary = detect.read_summary(warehouse, BY_HOUSE)
    return summaries.explode_entries(summary, "top_50_most_anomalous_days").select(
        "position", *DAILY_KEY, "count", "mean", "z_score", "abs_z_score"
    )


EXPORTS_TO_TOP_ANOMALIES_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTE}, {sql.build_score_ctes("export_records")}
SELECT row_number() OVER (ORDER BY round(abs(z_score), 9) DESC, level, date, house, tid)::INTEGER
    AS position, *, abs(z_score) AS abs_z_score
FROM anomalies QUALIFY position <= 50
"""


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-house anomalies across all levels."""
    return inputs.load_anomalies(spark, data_dir)


ANOMALY_RECORDS_SQL = f"WITH {sql.SCORES_CTE} FROM anomalies"


def labelled_anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-house anomalies across all levels, joined to their taxonomy labels."""
    anomalies = inputs.load_anomalies(spark, data_dir)
    qualified_tid = qualified_code("level", "tid").alias("qualified_tid")
    return taxonomy.with_labels(anomalies, inputs.headings(spark, data_dir)).select(
        *DAILY_KEY, qualified_tid, "label", "count", "mean", "z_score"
    )


LABELLED_ANOMALY_RECORDS_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.LABELS_CTE}
SELECT level, date, house, tid, level || ':' || tid AS qualified_tid, label, count, mean, z_score
FROM anomalies LEFT JOIN labels USING (tid)
"""


def compare_scoring_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each anomaly is flagged by the per-house detector, the pooled one or both."""
    return tuning.compare_variants(inputs.daily(spark, data_dir))


COMPARE_SCORING_VARIANTS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT level, date, house, tid, p.count, h.z_score AS z_by_house, p.z_score AS z_pooled,
    CASE WHEN NOT p.is_anomaly THEN 'by_house' WHEN h.is_anomaly THEN 'both' ELSE 'pooled' END
        AS flagged_by
FROM pooled_scores p LEFT JOIN scores h USING (level, date, house, tid)
WHERE p.is_anomaly OR h.is_anomaly
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series and anomalies for each z-score threshold and minimum observation count."""
    return tuning.threshold_sweep(inputs.load_observations(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.SCORES_CTE},
cases AS (
    SELECT *, unnest([1.5, 2, 2.5, 3, 4])::DOUBLE AS z_threshold
    FROM (SELECT level, unnest([2, 5, 10, 20]) AS min_observations FROM {sql.LEVELS_SUBQUERY})),
scored AS (
    SELECT level, [house, tid] AS series, observation_count AS size,
        round((count - mean) / std_dev, 9) AS z
    FROM observations JOIN baselines USING (level, house, tid))
SELECT level, min_observations, z_threshold, count(DISTINCT series) AS series_seen,
    count(DISTINCT series) FILTER (size >= min_observations) AS series_kept,
    count(*) FILTER (size >= min_observations) AS scored_rows,
    count(*) FILTER (size >= min_observations AND z > z_threshold) AS spikes,
    count(*) FILTER (size >= min_observations AND z < -z_threshold) AS dips
FROM cases LEFT JOIN scored USING (level) GROUP BY level, min_observations, z_threshold
"""

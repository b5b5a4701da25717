"""Queries that score the archive against baselines other than the simple mean."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.operators import alternative_scores
from taxotrend.queries import inputs, sql


def weekday_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily count against the baseline for the same day of the week."""
    return alternative_scores.score_by_weekday(
        inputs.load_observations(spark, data_dir)
    )


WEEKDAY_ADJUSTED_SCORES_SQL = f"""
WITH {sql.DAILY_CTE},
named AS (SELECT *, dayname(date) AS day_of_week FROM observations),
usual AS (
    SELECT level, house, tid, day_of_week, avg(count) AS mean, {sql.STD_DEV_EXPR} AS std_dev
    FROM named GROUP BY ALL HAVING count(*) >= 10)
SELECT level, date, house, tid, day_of_week, count, mean, std_dev,
    (count - mean) / std_dev AS z_score, round(abs(z_score), 9) > 2 AS is_anomaly
FROM named JOIN usual USING (level, house, tid, day_of_week)
"""


def share_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each code's share of the sitting total instead of its raw count."""
    return alternative_scores.score_by_share(
        inputs.daily(spark, data_dir, with_full=True)
    )


SHARE_BASED_SCORES_SQL = f"""
WITH {sql.DAILY_CTE},
shares AS (
    SELECT *, count / sitting_total AS share FROM daily
    JOIN (SELECT date, house, sum(tot)::BIGINT AS sitting_total FROM facts GROUP BY ALL)
        USING (date, house)
    WHERE sitting_total > 0),
usual AS (
    SELECT level, house, tid, avg(share) AS mean_share, stddev_samp(share) AS spread
    FROM shares GROUP BY ALL HAVING count(*) >= 10)
SELECT level, date, house, tid, count, sitting_total, share, mean_share,
    if(spread < 1e-12, 0, (share - mean_share) / spread) AS z_score,
    round(abs(z_score), 9) > 2 AS is_anomaly
FROM shares JOIN usual USING (level, house, tid)
"""


def zero_filled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies after zero-filling missing counts, so a common theme's absence is flagged."""
    return alternative_scores.find_zero_filled_anomalies(
        inputs.load_observations(spark, data_dir)
    )


ZERO_FILLED_ANOMALIES_SQL = f"""
WITH {sql.DAILY_CTE},
filled AS (
    SELECT level, date, house, tid, coalesce(o.count, 0) AS count, o.count IS NULL AS was_absent
    FROM (SELECT level, house, tid FROM observations GROUP BY ALL HAVING count(*) >= 10)
    JOIN (SELECT DISTINCT level, house, date FROM observations) USING (level, house)
    LEFT JOIN observations o USING (level, date, house, tid)),
usual AS (
    SELECT level, house, tid, avg(count) AS mean, {sql.STD_DEV_EXPR} AS std_dev
    FROM filled GROUP BY ALL)
SELECT *, (count - mean) / std_dev AS z_score FROM filled JOIN usual USING (level, house, tid)
WHERE round(abs(z_score), 9) > 2
"""


def trailing_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily count against a trailing window of the previous 30 observations."""
    return alternative_scores.score_by_trailing_window(
        inputs.load_observations(spark, data_dir)
    )


TRAILING_BASELINE_SCORES_SQL = f"""
WITH {sql.DAILY_CTE},
histories AS (
    SELECT *, list(count) OVER (
        PARTITION BY level, house, tid ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM observations)
SELECT level, date, house, tid, count, len(history)::INTEGER AS history_size,
    list_avg(history) AS mean,
    if(list_min(history) < list_max(history), list_stddev_samp(history), 1) AS std_dev,
    (count - mean) / std_dev AS z_score, round(abs(z_score), 9) > 2 AS is_anomaly
FROM histories WHERE history_size >= 10
"""


def robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily count using the median and median absolute deviation (MAD)."""
    return alternative_scores.robust_scores(inputs.load_observations(spark, data_dir))


ROBUST_SCORES_SQL = f"""
WITH {sql.SCORES_CTE},
spreads AS (
    SELECT level, house, tid,
        coalesce(nullif(quantile_cont(abs(count - median), 0.5), 0), 1) AS median_deviation
    FROM scores GROUP BY ALL)
SELECT level, date, house, tid, count, median, median_deviation,
    0.6745 * (count - median) / median_deviation AS robust_z,
    round(abs(robust_z), 9) > 3.5 AS is_anomaly
FROM scores JOIN spreads USING (level, house, tid)
"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-house baselines, excluding outliers by iterative 3-sigma clipping."""
    return alternative_scores.clipped_baselines(
        inputs.load_observations(spark, data_dir)
    )


CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE {sql.DAILY_CTE},
clipping AS (
    SELECT level, house, tid, count(*) AS observation_count, 0 AS rounds, list(count) AS kept
    FROM observations GROUP BY level, house, tid HAVING count(*) >= 10
    UNION ALL
    SELECT level, house, tid, observation_count, rounds + 1, inside FROM (
        SELECT *, [c FOR c IN kept IF round(abs(c - mean) / spread, 9) <= 3] AS inside FROM (
            SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM clipping
            WHERE list_min(kept) < list_max(kept)))
    WHERE len(inside) < len(kept))
SELECT level, house, tid, observation_count, len(kept) AS kept_count, rounds,
    list_avg(kept) AS mean,
    if(list_min(kept) < list_max(kept), list_stddev_samp(kept), 1) AS std_dev
FROM clipping QUALIFY row_number() OVER (PARTITION BY level, house, tid ORDER BY rounds DESC) = 1
"""

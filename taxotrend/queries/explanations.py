"""Queries that drill down into per-house anomalies and link related ones."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.operators import explanation
from taxotrend.queries import inputs, sql

_SPIKES = f"{sql.SCORES_CTE}, spikes AS (FROM anomalies WHERE z_score > 0)"


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing child codes for each spike."""
    return explanation.get_top_child_codes(inputs.daily(spark, data_dir))


ANOMALY_DRILLDOWN_SQL = f"""
WITH {_SPIKES},
children AS (
    SELECT date, house, regexp_replace(tid, ':[^:]*$', '') AS tid, daily.tid AS child_tid,
        count AS child_count
    FROM daily WHERE level <> 's1'),
usual AS (
    SELECT house, child_tid, sum(child_count) / max(observation_count) AS average
    FROM children JOIN scores USING (date, house, tid) JOIN baselines USING (house, tid)
    GROUP BY ALL),
excesses AS (
    SELECT *, child_count - average AS excess
    FROM spikes JOIN children USING (date, house, tid) JOIN usual USING (house, child_tid))
SELECT level, date, house, tid, z_score, row_number() OVER (
    PARTITION BY date, house, tid ORDER BY round(excess, 9) DESC, child_tid
)::INTEGER AS position, child_tid, child_count, excess
FROM excesses QUALIFY position <= 3
"""


def anomaly_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing documents for each spike."""
    anomalies = inputs.load_anomalies(spark, data_dir)
    return explanation.get_top_source_documents(
        anomalies, inputs.facts(spark, data_dir)
    )


ANOMALY_SOURCE_DOCUMENTS_SQL = f"""
WITH {_SPIKES},
sources AS (
    SELECT level, date, house, tid, filename, coalesce(sum(tot), 0)::BIGINT AS document_count
    FROM coded WHERE filename IS NOT NULL GROUP BY ALL)
SELECT level, date, house, tid, count, z_score, row_number() OVER (
    PARTITION BY date, house, tid ORDER BY document_count DESC, filename
)::INTEGER AS position, filename, document_count, document_count / nullif(count, 0) AS share
FROM spikes JOIN sources USING (level, date, house, tid) QUALIFY position <= 3
"""


def deepest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate anomalies across hierarchy levels, keeping only the most specific codes."""
    return explanation.find_deepest_anomalies(inputs.load_anomalies(spark, data_dir))


DEEPEST_ANOMALIES_SQL = f"""
WITH {sql.SCORES_CTE},
stacked AS (
    SELECT date, house, low.tid, high.tid AS above
    FROM anomalies low JOIN anomalies high USING (date, house)
    WHERE sign(low.z_score) = sign(high.z_score) AND starts_with(low.tid, high.tid || ':'))
SELECT level, date, house, tid, count, z_score, count(above)::INTEGER AS flagged_ancestors,
    coalesce(arg_min(above, length(above)), tid) AS broadest_tid
FROM anomalies ANTI JOIN (SELECT date, house, above AS tid FROM stacked) USING (date, house, tid)
LEFT JOIN stacked USING (date, house, tid) GROUP BY level, date, house, tid, count, z_score
"""


def cross_house_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes followed within 14 days by a spike for the same code in another house."""
    return explanation.find_lagged_cross_house_spikes(
        inputs.load_anomalies(spark, data_dir)
    )


CROSS_HOUSE_ECHOES_SQL = f"""
WITH {_SPIKES}
SELECT level, s.date, s.house, tid, s.z_score, e.house AS echo_house, e.date AS echo_date,
    (e.date - s.date)::INTEGER AS lag_days, e.z_score AS echo_z_score
FROM spikes s JOIN spikes e USING (level, tid)
WHERE e.house <> s.house AND lag_days BETWEEN 1 AND 14
QUALIFY row_number() OVER (PARTITION BY s.date, s.house, tid, e.house ORDER BY e.date) = 1
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spikes that are close in time or related in the hierarchy into episodes."""
    return explanation.group_spikes_into_episodes(
        inputs.load_anomalies(spark, data_dir)
    )


ANOMALY_EPISODES_SQL = f"""
WITH RECURSIVE {_SPIKES},
numbered AS MATERIALIZED (
    SELECT *, split_part(tid, ':', 1) AS root, row_number() OVER (ORDER BY house, date, tid) AS n
    FROM spikes),
links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM numbered a JOIN numbered b USING (house, root)
    WHERE a.tid = b.tid AND abs(a.date - b.date) <= 4 OR a.date = b.date
        AND (starts_with(a.tid, b.tid || ':') OR starts_with(b.tid, a.tid || ':'))),
reach AS (
    SELECT n, n AS origin FROM numbered
    UNION SELECT other, origin FROM reach JOIN links USING (n) WHERE origin < other)
SELECT house, min(date) AS first_date, arg_min(tid, n) AS lead_tid, max(date) AS last_date,
    count(*) AS anomaly_count, count(DISTINCT tid) AS code_count, max(z_score) AS peak_z
FROM numbered JOIN (SELECT n, min(origin) AS episode FROM reach GROUP BY n) USING (n)
GROUP BY house, episode
"""

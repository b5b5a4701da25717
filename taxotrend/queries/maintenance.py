"""Queries that apply corrections and incremental loads to a stored archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.operators import corrections, explanation
from taxotrend.plans import detect, incremental, ingest
from taxotrend.queries import inputs, sql
from taxotrend.rules import BY_HOUSE
from taxotrend.schemas import FULL_LEVEL
from taxotrend.sources.tables import read_table
from taxotrend.sources.warehouse import Warehouse

_CORRECTED = f"""(
    FROM tag_counts ANTI JOIN tag_corrections USING (id)
    UNION ALL
    SELECT {sql.FACT_COLUMNS} FROM tag_corrections
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT withdrawn)"""


def _create_warehouse_with_totals(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest.store_daily(warehouse, inputs.facts(spark, data_dir))
    return warehouse


def _correct_daily_totals(warehouse: Warehouse, data_dir: str) -> None:
    change_log = read_table(warehouse.spark, data_dir, "tag_corrections")
    incremental.correct_totals(
        warehouse, inputs.facts(warehouse.spark, data_dir), change_log
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the validated archive, merge the corrections into it, and read it back."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_validated(warehouse, read_table(spark, data_dir, "tag_counts"))
    incremental.merge_corrections(
        warehouse, read_table(spark, data_dir, "tag_corrections")
    )
    return warehouse.validated.read()


MERGE_CORRECTIONS_SQL = f"WITH {sql.build_fact_ctes(_CORRECTED)} FROM facts"


def refresh_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the stored daily totals and return the totals that changed."""
    warehouse = _create_warehouse_with_totals(spark, data_dir)
    previous_version = warehouse.daily.version()
    _correct_daily_totals(warehouse, data_dir)
    changes = corrections.diff_daily_totals(
        *warehouse.daily.difference(previous_version)
    )
    return changes.filter(F.col("level") != FULL_LEVEL)


REFRESH_DAILY_ROLLUPS_SQL = f"""
WITH before AS (WITH {sql.DAILY_CTE} SELECT * RENAME (count AS old) FROM daily),
after AS (WITH {sql.build_daily_ctes(_CORRECTED)} SELECT * RENAME (count AS new) FROM daily)
SELECT level, date, house, tid, max(old) AS old_count, max(new) AS new_count,
    CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed'
        ELSE 'updated' END AS change_kind
FROM (FROM before UNION ALL BY NAME FROM after)
GROUP BY level, date, house, tid HAVING old_count IS DISTINCT FROM new_count
"""


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the series affected by corrections and return the raised and cleared anomalies."""
    warehouse = _create_warehouse_with_totals(spark, data_dir)
    detect.store_scores(warehouse, BY_HOUSE)
    scores_table = warehouse.scores(BY_HOUSE)
    previous_version = scores_table.version()
    _correct_daily_totals(warehouse, data_dir)
    incremental.refresh_scores(warehouse, BY_HOUSE)
    return explanation.diff_anomalies(*scores_table.difference(previous_version))


RESCORE_AFTER_CORRECTIONS_SQL = f"""
WITH before AS (WITH {sql.SCORES_CTE} FROM scores),
after AS (WITH {sql.build_score_ctes(_CORRECTED)} FROM scores)
SELECT level, date, house, tid, b.z_score AS old_z, a.z_score AS new_z,
    if(a.is_anomaly, 'raised', 'cleared') AS change_kind
FROM before b FULL JOIN after a USING (level, date, house, tid)
WHERE coalesce(a.is_anomaly, false) <> coalesce(b.is_anomaly, false)
"""


def append_feed_to_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the stored totals in three batches and return the updated baselines."""
    warehouse = _create_warehouse_with_totals(spark, data_dir)
    detect.store_baselines(warehouse, [BY_HOUSE])
    for batch in incremental.split_by_arrival(
        read_table(spark, data_dir, "tag_feed"), 3
    ):
        incremental.append_feed(warehouse, batch)
    incremental.refresh_baselines(warehouse)
    return (
        detect.read_baselines(warehouse, BY_HOUSE).filter("supported").drop("supported")
    )


APPEND_FEED_TO_BASELINES_SQL = f"""
WITH {sql.build_score_ctes(f"(FROM tag_counts UNION ALL FROM {sql.DISTINCT_FEED_SUBQUERY})")}
SELECT * EXCLUDE (supported) FROM baselines WHERE supported
"""

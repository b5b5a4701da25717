"""Daily, monthly, quarterly and yearly rollups at each level of the code hierarchy."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core.scratch import create_scratch_folder
from taxotrend.operators import rollup
from taxotrend.plans import data_folder, detect, ingest, publish
from taxotrend.queries import inputs, sql
from taxotrend.rules import BY_HOUSE
from taxotrend.schemas import FACT_COLUMNS, FULL_LEVEL, LEVELS
from taxotrend.sources.tables import read_table
from taxotrend.sources.warehouse import Warehouse


def build_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the validated archive, then build and read back its six daily rollup tables."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_validated(warehouse, read_table(spark, data_dir, "tag_counts"))
    ingest.build_daily(warehouse)
    return warehouse.daily.read().drop("row_count")


BUILD_DAILY_ROLLUPS_SQL = f"WITH {sql.DAILY_TABLES_CTE} FROM daily_tables"


def write_level_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily totals and scores as 11 plain Parquet tables and return their union."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_daily(warehouse, inputs.facts(spark, data_dir))
    detect.store_scores(warehouse, BY_HOUSE)
    export_dir = warehouse.path("export")
    tables = (
        spark.read.parquet(f"{export_dir}/{name}").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in publish.export_levels(warehouse, export_dir)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


WRITE_LEVEL_TABLES_SQL = f"""
(WITH {sql.DAILY_TABLES_CTE}
SELECT 'daily_' || replace(level, 'full', 'full_tid') || '.parquet' AS table_name,
    * EXCLUDE (level) REPLACE (if(level = 'full', tid, NULL) AS tid)
FROM daily_tables)
UNION ALL BY NAME
(WITH {sql.SCORES_CTE}
SELECT 'anomalies_' || level || '.parquet' AS table_name, * EXCLUDE (level, tid, parts),
    parts[1] AS s1, parts[2] AS s2, parts[3] AS s3, parts[4] AS s4, parts[5] AS s5
FROM (SELECT *, string_split(tid, ':') AS parts FROM scores))
"""


def publish_data_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, then the archive, to the front-end folder and return final table stats."""
    output_dir = create_scratch_folder(spark, "published")
    for source in ("tag_feed", "tag_counts"):
        facts = read_table(spark, data_dir, source).select(*FACT_COLUMNS)
        data_folder.publish_folder(facts, inputs.headings(spark, data_dir), output_dir)
    return data_folder.compute_table_stats(spark, output_dir)


PUBLISH_DATA_FOLDER_SQL = f"""
WITH {sql.SCORES_CTE},
stored AS (
    SELECT 'validated_raw' AS table_name, date, tot AS count, false AS is_anomaly FROM facts
    UNION ALL SELECT 'daily_full_tid', date, sum(tot), false FROM facts GROUP BY date, house, tid
    UNION ALL SELECT 'daily_' || level, date, count, false FROM daily
    UNION ALL SELECT 'anomalies_' || level, date, count, is_anomaly FROM scores),
tables AS (
    SELECT unnest(['daily_' || level, 'anomalies_' || level]) AS table_name FROM {sql.LEVELS_SUBQUERY}
    UNION ALL SELECT unnest(['validated_raw', 'daily_full_tid']))
SELECT table_name, count(is_anomaly) AS row_count, coalesce(sum(count), 0)::BIGINT AS total_count,
    min(date) AS first_date, max(date) AS last_date,
    if(table_name LIKE 'anomalies%', count(*) FILTER (is_anomaly), NULL) AS anomaly_count
FROM tables LEFT JOIN stored USING (table_name) GROUP BY table_name
"""


def read_level_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily tables and read back the five levels, skipping the full-code table."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_daily(warehouse, inputs.facts(spark, data_dir))
    return detect.read_levels(warehouse).drop(*LEVELS, "row_count")


READ_LEVEL_TABLES_SQL = (
    f"WITH {sql.DAILY_CTE} SELECT * RENAME (count AS total_count) FROM daily"
)


def _build_level_totals(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return rollup.select_level(
        rollup.compute_level_totals(inputs.facts(spark, data_dir), level), level
    )


def _build_level_totals_sql(*segments: str) -> str:
    return f"""
WITH {sql.FACTS_CTE}
SELECT date, house, {", ".join(segments)}, coalesce(sum(tot), 0)::BIGINT AS total_count
FROM facts WHERE {segments[-1]} IS NOT NULL GROUP BY ALL
"""


def daily_full_tid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and full code. These sum to the archive's grand total."""
    return _build_level_totals(spark, data_dir, FULL_LEVEL)


DAILY_FULL_TID_SQL = f"""
WITH {sql.DAILY_TABLES_CTE} SELECT * EXCLUDE (level) FROM daily_tables WHERE level = 'full'
"""


def daily_s1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and root code."""
    return _build_level_totals(spark, data_dir, "s1")


def daily_s2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and the first two code segments."""
    return _build_level_totals(spark, data_dir, "s2")


def daily_s3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and the first three code segments."""
    return _build_level_totals(spark, data_dir, "s3")


def daily_s4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and the first four code segments."""
    return _build_level_totals(spark, data_dir, "s4")


def daily_s5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals by house and the first five code segments."""
    return _build_level_totals(spark, data_dir, "s5")


DAILY_S1_SQL = _build_level_totals_sql("s1")
DAILY_S2_SQL = _build_level_totals_sql("s1", "s2")
DAILY_S3_SQL = _build_level_totals_sql("s1", "s2", "s3")
DAILY_S4_SQL = _build_level_totals_sql("s1", "s2", "s3", "s4")
DAILY_S5_SQL = _build_level_totals_sql("s1", "s2", "s3", "s4", "s5")


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly, quarterly and yearly totals, and read them back."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_periods(warehouse, inputs.daily(spark, data_dir))
    return warehouse.periods.read()


PERIOD_ROLLUPS_SQL = f"""
WITH {sql.DAILY_CTE},
periods AS (
    SELECT *, date_trunc(grain, date)::DATE AS period_start
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM daily)
    WHERE date IS NOT NULL)
SELECT grain, period_start, level, tid, grouping(house) = 1 AS all_houses, house,
    sum(count)::BIGINT AS total_count, count(DISTINCT date) AS date_count
FROM periods GROUP BY grain, period_start, level, tid, ROLLUP (house)
"""


def export_data_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily tables, publish their manifest, and return its per-level statistics."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_daily(warehouse, inputs.facts(spark, data_dir))
    publish.publish_manifest(warehouse)
    return publish.read_manifest_levels(warehouse)


EXPORT_DATA_MANIFEST_SQL = f"""
WITH {sql.DAILY_TABLES_CTE}
SELECT level, count(total_count) AS row_count, count(DISTINCT tid) AS distinct_codes,
    min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(total_count), 0)::BIGINT AS total_count
FROM (FROM {sql.LEVELS_SUBQUERY} UNION ALL SELECT 'full') LEFT JOIN daily_tables USING (level)
GROUP BY level
"""

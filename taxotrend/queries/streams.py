"""Queries that run each streaming job over all of its input files and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxotrend.plans import detect
from taxotrend.queries import inputs, sql
from taxotrend.rules import BY_HOUSE
from taxotrend.schemas import DAILY_KEY
from taxotrend.sources.exports import Dialect, stream_export_lines
from taxotrend.sources.tables import stream_table
from taxotrend.sources.warehouse import Warehouse
from taxotrend.streaming import deliveries, exports, totals
from taxotrend.streaming.runner import await_all
from taxotrend.streaming.tables import get_live_table


def _run_stream_to_table(
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    stream: DataFrame,
    name: str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(stream.sparkSession)
    start(stream, warehouse).awaitTermination()
    return get_live_table(warehouse, name).read()


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a file stream and return the validated records."""
    warehouse = Warehouse.scratch(spark)
    lines = stream_export_lines(
        spark, inputs.restore_export_files(spark, data_dir), Dialect.RESTORED
    )
    await_all(exports.start_export_ingest(lines, warehouse))
    return exports.read_ingested(warehouse)


STREAM_INGEST_EXPORTS_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTE}, {sql.build_fact_ctes("export_records")}
SELECT *, {sql.CODE_STATUS_EXPR} AS code_status FROM facts
"""


def stream_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, recording each fact's first arrival time, delay and delivery count."""
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(deliveries.start_fact_store, feed, "facts")


STREAM_STORE_FEED_SQL = f"""
SELECT {sql.FACT_COLUMNS}, date, min(received_at) AS first_received_at, count(*) AS delivery_count,
    (first_received_at::DATE - date)::INTEGER AS delay_days
FROM (SELECT *, {sql.DATE_EXPR} AS date FROM tag_feed) GROUP BY {sql.FACT_COLUMNS}, date
"""


def stream_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated feed into daily totals at all five levels."""
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(totals.start_daily_totals, feed, "daily").select(
        *DAILY_KEY, "total_count"
    )


STREAM_DAILY_ROLLUPS_SQL = f"""
WITH {sql.build_daily_ctes(sql.DISTINCT_FEED_SUBQUERY)} SELECT * RENAME (count AS total_count) FROM daily
"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's daily totals against the stored archive baselines and return anomalies."""
    warehouse = Warehouse.scratch(spark)
    detect.store_baselines(warehouse, [BY_HOUSE], inputs.daily(spark, data_dir))
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(totals.start_alerts, feed, "alerts", warehouse)


STREAM_ANOMALY_ALERTS_SQL = f"""
WITH learned AS (WITH {sql.SCORES_CTE} FROM baselines WHERE supported),
live AS (WITH {sql.build_daily_ctes(sql.DISTINCT_FEED_SUBQUERY)} FROM daily WHERE date IS NOT NULL)
SELECT level, date, house, tid, count, mean, std_dev, (count - mean) / std_dev AS z_score
FROM live JOIN learned USING (level, house, tid) WHERE round(abs(z_score), 9) > 2
"""


def stream_running_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's latest sitting against earlier sittings, per house and root code."""
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(
        totals.start_running_baselines, feed, "running_baselines"
    )


STREAM_RUNNING_BASELINES_SQL = f"""
WITH {sql.build_daily_ctes(sql.DISTINCT_FEED_SUBQUERY)},
series AS (
    SELECT house, tid, max(date) AS latest_date, arg_max(count, date) AS latest_count,
        list(count ORDER BY date DESC)[2:] AS history
    FROM daily WHERE level = 's1' AND date IS NOT NULL AND house IS NOT NULL GROUP BY ALL)
SELECT house, tid, latest_date, latest_count, len(history) AS history_size,
    CASE WHEN history_size >= 10 THEN list_avg(history) END AS mean,
    CASE WHEN history_size >= 10
        THEN if(list_min(history) < list_max(history), list_stddev_samp(history), 1) END AS std_dev,
    (latest_count - mean) / std_dev AS z_score
FROM series
"""


def stream_leading_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 10 themes per house in each seven-day sliding window."""
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(totals.start_leading_themes, feed, "leading_themes")


STREAM_LEADING_THEMES_SQL = f"""
WITH {sql.build_fact_ctes(sql.DISTINCT_FEED_SUBQUERY)},
windowed AS (
    SELECT date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end, house, s1 || ':' || s2 AS tid, tot
    FROM facts WHERE tot > 0 AND date IS NOT NULL AND house IS NOT NULL AND s2 IS NOT NULL)
SELECT window_end, house,
    row_number() OVER (PARTITION BY window_end, house ORDER BY sum(tot) DESC, tid)::INTEGER
        AS position,
    tid, sum(tot)::BIGINT AS total_count
FROM windowed GROUP BY window_end, house, tid QUALIFY position <= 10
"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count and data quality metrics per arrival hour."""
    start = partial(
        deliveries.start_quality_report, headings=inputs.headings(spark, data_dir)
    )
    return _run_stream_to_table(
        start, stream_table(spark, data_dir, "tag_feed"), "quality"
    )


STREAM_FEED_QUALITY_SQL = f"""
WITH {sql.LABELS_CTE},
checked AS (SELECT *, {sql.DATE_EXPR} AS date, {sql.CODE_STATUS_EXPR} AS status FROM tag_feed)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (status = 'missing') AS missing_codes,
    count(*) FILTER (status = 'malformed') AS malformed_codes,
    count(*) FILTER (status = 'valid' AND ord IS NULL) AS unknown_codes,
    count(*) FILTER (date IS NULL) AS bad_dates,
    count(*) FILTER (received_at::DATE - date > 7) AS late_rows
FROM checked LEFT JOIN labels USING (tid) GROUP BY hour_start
"""


def stream_document_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each document's rows into transfers, split on arrival gaps over 30 minutes."""
    feed = stream_table(spark, data_dir, "tag_feed")
    return _run_stream_to_table(deliveries.start_transfers, feed, "transfers")


STREAM_DOCUMENT_TRANSFERS_SQL = """
WITH starts AS (
    SELECT filename, received_at AS first_received_at FROM tag_feed
    QUALIFY coalesce(received_at > INTERVAL 30 MINUTE
        + lag(received_at) OVER (PARTITION BY filename ORDER BY received_at), true))
SELECT f.filename, first_received_at, max(received_at) AS last_received_at, count(*) AS row_count,
    coalesce(sum(tot), 0)::BIGINT AS total_count
FROM tag_feed f ASOF JOIN starts s ON f.filename = s.filename AND received_at >= first_received_at
GROUP BY ALL
"""


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each corrected fact, even if changes arrive out of order."""
    change_log = stream_table(spark, data_dir, "tag_corrections")
    return _run_stream_to_table(
        deliveries.start_latest_corrections, change_log, "corrections"
    )


STREAM_APPLY_CORRECTIONS_SQL = """
SELECT id, * EXCLUDE (id), count(DISTINCT change_id) OVER (PARTITION BY id) AS change_count
FROM tag_corrections
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
"""


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which codes occur in at least 0.5% of each house's feed rows, in bounded memory."""
    feed = stream_table(spark, data_dir, "tag_feed")
    codes_by_house = _run_stream_to_table(
        deliveries.start_frequent_codes, feed, "frequent_codes"
    )
    return codes_by_house.select("house", F.inline("codes"), "house_rows")

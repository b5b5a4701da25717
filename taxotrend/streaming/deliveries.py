"""Streaming jobs that track feed deliveries and the corrections log.

Each job keeps its aggregates in the state store and upserts the rows updated by a micro-batch.
These are absolute values rather than increments, so replaying a batch on restart is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxotrend.core.joins import join_lookup
from taxotrend.functions.codes import code_status
from taxotrend.functions.dates import delay_days, hour_start, sitting_date
from taxotrend.functions.stats import total
from taxotrend.operators.corrections import get_latest_corrections
from taxotrend.operators.sketches import frequent_codes
from taxotrend.operators.taxonomy import labels
from taxotrend.operators.validation import validate
from taxotrend.schemas import FACT_COLUMNS
from taxotrend.sources.warehouse import Warehouse
from taxotrend.streaming.runner import start_update_stream
from taxotrend.streaming.tables import get_live_table

# Number of salt buckets for the first stage of deduplicating log entries.
COPY_SALT_BUCKETS = 64


def start_fact_store(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``facts``: deduplicated facts with first arrival time, delay and delivery count."""
    facts = (
        feed.groupBy(*FACT_COLUMNS)
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("delivery_count"),
        )
        .select(
            *FACT_COLUMNS,
            sitting_date().alias("date"),
            "first_received_at",
            "delivery_count",
        )
        .withColumn("delay_days", delay_days("first_received_at", "date"))
    )
    return _start_upserts(facts, warehouse, "facts", interval)


def start_quality_report(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    headings: DataFrame,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain ``quality``: row counts and data quality issue counts per arrival hour."""
    known_codes = labels(headings).select("tid", F.lit(True).alias("is_listed"))
    status = F.col("status")
    hourly_metrics = (
        join_lookup(feed, known_codes, ["tid"], "left")
        .withColumns({"status": code_status("tid"), "date": sitting_date()})
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(status == "missing").alias("missing_codes"),
            F.count_if(status == "malformed").alias("malformed_codes"),
            F.count_if((status == "valid") & F.col("is_listed").isNull()).alias(
                "unknown_codes"
            ),
            F.count_if(F.col("date").isNull()).alias("bad_dates"),
            F.count_if(delay_days("received_at", "date") > late_after_days).alias(
                "late_rows"
            ),
        )
    )
    return _start_upserts(hourly_metrics, warehouse, "quality", interval)


def start_frequent_codes(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``frequent_codes``: codes found in at least 0.5% of each house's delivered rows."""
    return _start_upserts(
        frequent_codes(validate(feed)), warehouse, "frequent_codes", interval
    )


def start_transfers(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain ``transfers``: per-document sessions, split at gaps longer than ``max_gap``.

    Rows in the same slot (a tumbling window of ``max_gap``) always belong to one transfer. State
    is therefore one row per document and slot regardless of document size, and a late row can
    still merge two transfers.
    """
    slots = get_live_table(warehouse, "transfer_slots")
    transfers = get_live_table(warehouse, "transfers")
    slot_window = F.window(
        "received_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    updates = (
        feed.filter(F.col("filename").isNotNull())
        .groupBy("filename", slot_window)
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("row_count"),
            total("tot").alias("total_count"),
        )
        .withColumn("slot", F.col("window.start"))
        .drop("window")
    )

    def recompute_transfers(changed_slots: DataFrame) -> DataFrame:
        return _sessionize_slots(
            slots.read(matching=changed_slots.select("filename")), max_gap
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        slots.upsert(batch_df)
        transfers.follow(slots, recompute_transfers)

    return start_update_stream(updates, process_batch, warehouse, "transfers", interval)


def start_latest_corrections(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``corrections``: each id's latest change, withdrawals included, and change count."""
    # Deduplication has no map-side combine, so salt the key to spread duplicates across tasks.
    deduplicated = (
        log.withColumn("lane", F.spark_partition_id() % COPY_SALT_BUCKETS)
        .dropDuplicates(["change_id", "lane"])
        .drop("lane")
        .dropDuplicates(["change_id"])
    )
    return _start_upserts(
        get_latest_corrections(deduplicated), warehouse, "corrections", interval
    )


def _start_upserts(
    updates: DataFrame, warehouse: Warehouse, table_name: str, interval: str | None
) -> StreamingQuery:
    table = get_live_table(warehouse, table_name)
    return start_update_stream(
        updates,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        table_name,
        interval,
    )


def _sessionize_slots(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    file_window = Window.partitionBy("filename").orderBy("slot")
    gap = F.col("first_received_at") - F.lag("last_received_at").over(file_window)
    return (
        slots.withColumn("follows_break", gap > F.lit(max_gap))
        .withColumn("transfer", F.count_if("follows_break").over(file_window))
        .groupBy("filename", "transfer")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_count").alias("total_count"),
        )
        .drop("transfer")
    )

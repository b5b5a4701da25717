"""Streaming jobs that aggregate the feed into daily totals and maintain tables derived from them.

Facts are deduplicated using the state store. The sums of new facts are committed to a table along
with the batch number, so a batch replayed on restart is not double-counted. Only the results that
depend on a changed total are then recomputed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxotrend.core.ranking import top_k_per_group
from taxotrend.functions.stats import safe_stddev, z_score
from taxotrend.operators.rollup import compute_daily_totals, compute_level_totals
from taxotrend.operators.scoring import score_against_baselines
from taxotrend.operators.sittings import SITTING_KEY
from taxotrend.operators.validation import fact_digest, validate
from taxotrend.plans.detect import read_baselines
from taxotrend.plans.incremental import add_totals
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.schemas import DAILY_KEY
from taxotrend.sources.versioned import REMOVED, VersionedTable
from taxotrend.sources.warehouse import Warehouse
from taxotrend.streaming.runner import start_update_stream
from taxotrend.streaming.tables import get_live_table


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Emit each fact only in its first batch, with the columns needed for totals (update mode).

    The state stores a digest of each fact instead of its id and file name.

    ``dropDuplicates`` would send all duplicates of a fact to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and
    is stable across replays, so a fact is new exactly when its min and max batch times are equal.
    """
    seen_facts = (
        validate(
            feed.withColumns(
                {"digest": fact_digest(), "batch_time": F.current_timestamp()}
            )
        )
        .groupBy("digest", *SITTING_KEY, "tid", "tot")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return seen_facts.filter("is_new").drop("digest", "is_new")


def start_daily_totals(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily``: totals at every level. Late facts count towards their sitting date."""
    totals_table = get_live_table(warehouse, "daily")

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        _add_totals_idempotently(totals_table, compute_daily_totals(facts), batch_id)

    return start_update_stream(
        deduplicate_feed(feed), process_batch, warehouse, "daily", interval
    )


def start_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    rule: ScoringRule = BY_HOUSE,
) -> StreamingQuery:
    """Maintain ``alerts``: feed totals that are anomalous relative to the stored baselines.

    An alert is cleared when later facts bring its total back into range.
    """
    baselines = read_baselines(warehouse, rule)

    def compute_dated_totals(facts: DataFrame) -> DataFrame:
        return compute_daily_totals(facts.dropna(subset=["date"]))

    def compute_alerts(_: VersionedTable, changed_totals: DataFrame) -> DataFrame:
        is_cleared = (~F.col("is_anomaly")).alias(REMOVED)
        scores = score_against_baselines(changed_totals, baselines, rule)
        return scores.select(
            *DAILY_KEY, "count", "mean", "std_dev", "z_score", is_cleared
        )

    return _start_derived_table_stream(
        feed, warehouse, "alerts", interval, compute_dated_totals, compute_alerts
    )


def start_running_baselines(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    min_history: int = 10,
) -> StreamingQuery:
    """Maintain ``running_baselines``: the latest sitting versus its history, per house and root."""

    def compute_root_totals(facts: DataFrame) -> DataFrame:
        return compute_level_totals(facts.dropna(subset=SITTING_KEY), "s1")

    def rescore(totals_table: VersionedTable, changed_totals: DataFrame) -> DataFrame:
        series = totals_table.read(matching=changed_totals.select("house", "tid"))
        return score_latest_totals(series, min_history)

    return _start_derived_table_stream(
        feed, warehouse, "running_baselines", interval, compute_root_totals, rescore
    )


def start_leading_themes(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    days: int = 7,
    k: int = 10,
) -> StreamingQuery:
    """Maintain ``leading_themes``: top ``k`` themes per house and sliding window of ``days``."""

    def compute_theme_totals(facts: DataFrame) -> DataFrame:
        return compute_level_totals(facts.dropna(subset=SITTING_KEY), "s2")

    def rerank(totals_table: VersionedTable, changed_totals: DataFrame) -> DataFrame:
        sittings = changed_totals.select(*SITTING_KEY).distinct()
        affected_windows = sittings.select(
            "house", _explode_date_range(0, days).alias("window_end")
        )
        required_dates = sittings.select(
            "house", _explode_date_range(1 - days, days).alias("date")
        )
        ranked = get_top_codes_by_window(
            totals_table.read(matching=required_dates), days, k
        )
        return ranked.join(affected_windows, ["window_end", "house"], "left_semi")

    positive_facts = feed.filter(F.col("tot") > 0)
    return _start_derived_table_stream(
        positive_facts,
        warehouse,
        "leading_themes",
        interval,
        compute_theme_totals,
        rerank,
    )


def score_latest_totals(totals: DataFrame, min_history: int) -> DataFrame:
    """Return the latest daily total per house and code, with a z-score if it has enough history."""
    series_key = ["house", "tid"]
    is_latest = F.col("date") == F.col("latest_date")
    prior_total = F.when(~is_latest, F.col("total_count"))
    has_history = F.count(prior_total) >= min_history
    return (
        totals.withColumn(
            "latest_date", F.max("date").over(Window.partitionBy(*series_key))
        )
        .groupBy(*series_key, "latest_date")
        .agg(
            F.max(F.when(is_latest, F.col("total_count"))).alias("latest_count"),
            F.count(prior_total).alias("history_size"),
            F.when(has_history, F.avg(prior_total)).alias("mean"),
            F.when(has_history, safe_stddev(prior_total)).alias("std_dev"),
        )
        .withColumn("z_score", z_score("latest_count"))
    )


def get_top_codes_by_window(totals: DataFrame, days: int, k: int) -> DataFrame:
    """Return the top ``k`` codes by count per house and window of ``days`` up to ``window_end``."""
    window_key = ["window_end", "house"]
    window_totals = (
        totals.withColumn("window_end", _explode_date_range(0, days))
        .groupBy(*window_key, "tid")
        .agg(F.sum("total_count").alias("total_count"))
    )
    ranked = top_k_per_group(window_totals, window_key, k, F.desc("total_count"), "tid")
    return ranked.select(*window_key, "position", "tid", "total_count")


def _explode_date_range(start: int, stop: int) -> Column:
    """Explode into one row per day from ``date + start`` to ``date + stop`` (exclusive)."""
    return F.explode(
        F.array(*(F.date_add("date", offset) for offset in range(start, stop)))
    )


def _start_derived_table_stream(
    feed: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
    aggregate_facts: Callable[[DataFrame], DataFrame],
    derive_results: Callable[[VersionedTable, DataFrame], DataFrame],
) -> StreamingQuery:
    """Incrementally maintain ``table_name`` from a totals table and its changed rows."""
    totals_table = get_live_table(warehouse, f"{table_name}_totals")
    results_table = get_live_table(warehouse, table_name)

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        _add_totals_idempotently(totals_table, aggregate_facts(facts), batch_id)
        results_table.follow(totals_table, partial(derive_results, totals_table))

    return start_update_stream(
        deduplicate_feed(feed), process_batch, warehouse, table_name, interval
    )


def _add_totals_idempotently(
    totals_table: VersionedTable, increments: DataFrame, batch_id: int
) -> None:
    committed_batches = totals_table.marks().get("batches", 0)
    if committed_batches == batch_id:
        add_totals(totals_table, increments, {"batches": batch_id + 1})
    elif committed_batches == batch_id + 1:
        # A replayed batch must still be evaluated, or the state store would not record its facts.
        increments.write.format("noop").mode("append").save()
    else:
        raise RuntimeError(
            f"{totals_table.path} holds {committed_batches} batches but the stream is at batch {batch_id}: "
            "the table and its checkpoint must be kept or discarded together"
        )

"""Anomaly totals and rankings, and the per-house and pooled summary documents built from them.

Ties are broken by ascending key, so a summary never depends on the order of its input.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.ranking import (
    as_array_subquery,
    as_struct_subquery,
    create_single_row_df,
    top_k,
    create_value_grid,
)
from taxotrend.functions.codes import SEPARATOR, qualified_code
from taxotrend.functions.columns import ColumnOrName, as_column
from taxotrend.functions.dates import week_start
from taxotrend.functions.stats import comparison_key, percentage
from taxotrend.rules import ScoringRule
from taxotrend.schemas import DAILY_KEY, LEVELS

# Schemas of the two summary documents consumed by front ends.
BY_HOUSE_SUMMARY_SCHEMA = """
    metadata struct<generated_at: string, z_threshold: double, min_observations: int,
        total_anomalies: bigint, unique_tids_with_anomalies: bigint,
        unique_dates_with_anomalies: bigint>,
    top_50_most_anomalous_days array<struct<date: date, house: string, level: string, tid: string,
        count: bigint, mean: double, z_score: double, abs_z_score: double>>,
    top_50_tids_by_anomaly_count array<struct<tid: string, anomaly_count: bigint>>,
    top_50_dates_by_anomaly_count array<struct<date: date, anomaly_count: bigint>>,
    date_ranges_with_most_anomalies array<struct<center_date: date,
        anomaly_count_7day_window: bigint, anomaly_count_single_day: bigint>>
"""
POOLED_SUMMARY_SCHEMA = """
    generated_at string,
    parameters struct<min_occurrences: int, z_threshold: double>,
    by_level map<string, struct<total_observations: bigint, total_anomalies: bigint,
        anomaly_rate: string, unique_tids: bigint, avg_z_score_absolute: double,
        max_z_score_absolute: double>>,
    top_anomalous_days array<struct<date: date, house: string, level: string, tid: string,
        count: bigint, mean_count: double, z_score: double>>,
    anomaly_counts_by_tid array<struct<level: string, tid: string, anomaly_count: bigint>>,
    date_ranges_with_most_anomalies array<struct<week_start: date, week_end: date,
        anomaly_count: bigint>>
"""

_ENTRY_TYPES = {
    "date": "date",
    "house": "string",
    "level": "string",
    "tid": "string",
    "value": "double",
}


def level_summary(scores: DataFrame) -> DataFrame:
    """Compute observation and code counts, anomaly rate and anomaly magnitude per level."""
    anomaly_magnitude = F.when(F.col("is_anomaly"), F.abs("z_score"))
    level_stats = scores.groupBy("level").agg(
        F.count("*").alias("total_observations"),
        F.count_if("is_anomaly").alias("total_anomalies"),
        percentage(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_rate"),
        F.count_distinct("tid").alias("unique_tids"),
        F.avg(anomaly_magnitude).alias("avg_z_score_absolute"),
        F.max(anomaly_magnitude).alias("max_z_score_absolute"),
    )
    level_summary = (
        create_value_grid(scores.sparkSession, level=LEVELS)
        .join(level_stats, "level", "left")
        .fillna(0)
    )
    return level_summary.withColumn(
        "anomaly_rate", F.format_string("%.2f%%", F.bround("anomaly_rate", 2))
    )


def compute_anomaly_totals(anomalies: DataFrame) -> DataFrame:
    """Count the anomalies and their distinct codes and dates."""
    return anomalies.agg(
        F.count("*").alias("total_anomalies"),
        F.count_distinct("level", "tid").alias("unique_tids_with_anomalies"),
        F.count_distinct("date").alias("unique_dates_with_anomalies"),
    )


def get_top_by_abs_score(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` anomalies by absolute z-score."""
    abs_scores = anomalies.withColumn("abs_z_score", F.abs("z_score"))
    return top_k(abs_scores, k, comparison_key("abs_z_score").desc(), *DAILY_KEY)


def get_top_by_signed_score(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` anomalies by signed z-score, including ties at the cutoff.

    The input is scanned twice. The first scan finds the cutoff, so only rows at or above it are
    shuffled to a single partition for ranking.
    """
    sort_key = comparison_key("z_score")
    cutoff = anomalies.orderBy(sort_key.desc()).limit(k).agg(F.min(sort_key)).scalar()
    position = F.row_number().over(Window.orderBy(sort_key.desc(), *DAILY_KEY))
    return anomalies.filter(sort_key >= cutoff).select(position.alias("position"), "*")


def get_top_codes(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` codes by anomaly count across all houses."""
    return _get_top_by_anomaly_count(anomalies, k, "level", "tid")


def get_top_dates(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` dates by anomaly count across all levels and houses."""
    return _get_top_by_anomaly_count(anomalies, k, "date")


def get_top_weeks(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` weeks (Monday to Sunday) by anomaly count."""
    weeks = _get_top_by_anomaly_count(
        anomalies.withColumn("week_start", week_start("date")), k, "week_start"
    )
    week_end = F.date_add("week_start", 6).alias("week_end")
    return weeks.select("position", "week_start", week_end, "anomaly_count")


def get_top_date_windows(
    anomalies: DataFrame, window_size: int = 7, k: int = 10
) -> DataFrame:
    """Return the top ``k`` rolling windows by anomaly count (``run_count``).

    Each window ends on ``date`` and covers up to ``window_size`` successive dates with anomalies,
    regardless of the gaps between them.
    """
    # An unpartitioned window is safe here because there is only one row per date.
    rolling_window = Window.orderBy("date").rowsBetween(1 - window_size, 0)
    rolling_counts = _count_anomalies(anomalies, "date").withColumn(
        "run_count", F.sum("anomaly_count").over(rolling_window)
    )
    return top_k(rolling_counts, k, F.desc("run_count"), "date")


def build_by_house_summary(
    anomalies: DataFrame, rule: ScoringRule, generated_at: str
) -> DataFrame:
    """Build the single-row per-house summary. ``center_date`` is a rolling window's last date."""
    metadata = compute_anomaly_totals(anomalies).select(
        F.lit(generated_at).alias("generated_at"),
        F.lit(float(rule.z_threshold)).alias("z_threshold"),
        F.lit(rule.min_observations).alias("min_observations"),
        "*",
    )
    anomaly_entry = F.struct(
        "date", "house", "level", "tid", "count", "mean", "z_score", "abs_z_score"
    )
    code_entry = F.struct(qualified_code("level", "tid").alias("tid"), "anomaly_count")
    date_entry = F.struct("date", "anomaly_count")
    window_entry = F.struct(
        F.col("date").alias("center_date"),
        F.col("run_count").alias("anomaly_count_7day_window"),
        F.col("anomaly_count").alias("anomaly_count_single_day"),
    )
    return create_single_row_df(
        anomalies.sparkSession,
        metadata=as_struct_subquery(metadata),
        top_50_most_anomalous_days=as_array_subquery(
            get_top_by_abs_score(anomalies), anomaly_entry
        ),
        top_50_tids_by_anomaly_count=as_array_subquery(
            get_top_codes(anomalies), code_entry
        ),
        top_50_dates_by_anomaly_count=as_array_subquery(
            get_top_dates(anomalies), date_entry
        ),
        date_ranges_with_most_anomalies=as_array_subquery(
            get_top_date_windows(anomalies), window_entry
        ),
    )


def build_pooled_summary(
    anomalies: DataFrame, level_summary: DataFrame, rule: ScoringRule, generated_at: str
) -> DataFrame:
    """Build the single-row pooled summary. ``level_summary`` comes from ``level_summary``."""
    level_entry = F.struct("level", F.struct(*level_summary.drop("level").columns))
    anomaly_entry = F.struct(
        "date",
        "house",
        "level",
        "tid",
        "count",
        F.col("mean").alias("mean_count"),
        "z_score",
    )
    code_entry = F.struct("level", "tid", "anomaly_count")
    week_entry = F.struct("week_start", "week_end", "anomaly_count")
    return create_single_row_df(
        anomalies.sparkSession,
        generated_at=F.lit(generated_at),
        parameters=F.struct(
            F.lit(rule.min_observations).alias("min_occurrences"),
            F.lit(float(rule.z_threshold)).alias("z_threshold"),
        ),
        by_level=F.map_from_entries(
            as_array_subquery(level_summary, level_entry, order="level")
        ),
        top_anomalous_days=as_array_subquery(
            get_top_by_signed_score(anomalies), anomaly_entry
        ),
        anomaly_counts_by_tid=as_array_subquery(
            get_top_codes(anomalies, k=30), code_entry
        ),
        date_ranges_with_most_anomalies=as_array_subquery(
            get_top_weeks(anomalies), week_entry
        ),
    )


def flatten_by_house_summary(summary: DataFrame) -> DataFrame:
    """Flatten a per-house summary into one row per total or array entry."""
    totals = F.array("metadata")
    level_and_code = F.split("tid", SEPARATOR, 2)
    return _flatten_sections(
        summary,
        days=("top_50_most_anomalous_days", _get_daily_entry_mapping()),
        tids=(
            "top_50_tids_by_anomaly_count",
            {
                "level": level_and_code[0],
                "tid": level_and_code[1],
                "value": "anomaly_count",
            },
        ),
        dates=(
            "top_50_dates_by_anomaly_count",
            {"date": "date", "value": "anomaly_count"},
        ),
        ranges=(
            "date_ranges_with_most_anomalies",
            {"date": "center_date", "value": "anomaly_count_7day_window"},
        ),
        total=(totals, {"value": "total_anomalies"}),
        unique_tids=(totals, {"value": "unique_tids_with_anomalies"}),
        unique_dates=(totals, {"value": "unique_dates_with_anomalies"}),
    )


def flatten_pooled_summary(summary: DataFrame) -> DataFrame:
    """Flatten a pooled summary into one row per array entry."""
    return _flatten_sections(
        summary,
        days=("top_anomalous_days", _get_daily_entry_mapping()),
        tids=(
            "anomaly_counts_by_tid",
            {"level": "level", "tid": "tid", "value": "anomaly_count"},
        ),
        weeks=(
            "date_ranges_with_most_anomalies",
            {"date": "week_start", "value": "anomaly_count"},
        ),
    )


def explode_entries(summary: DataFrame, entries: ColumnOrName) -> DataFrame:
    """Explode a summary array into one row per entry, with its 1-based ``position``."""
    exploded = summary.select(F.posexplode(entries).alias("index", "entry"))
    return exploded.select((F.col("index") + 1).alias("position"), "entry.*")


def _get_daily_entry_mapping() -> dict[str, str]:
    return {name: name for name in DAILY_KEY} | {"value": "z_score"}


def _flatten_sections(
    summary: DataFrame, **sections: tuple[ColumnOrName, Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Explode and union sections, each given as an array and an output-to-source column mapping."""
    section_dfs = (
        explode_entries(summary, entries).select(
            F.lit(section).alias("section"),
            "position",
            *(
                as_column(column_mapping.get(name, F.lit(None)))
                .cast(data_type)
                .alias(name)
                for name, data_type in _ENTRY_TYPES.items()
            ),
        )
        for section, (entries, column_mapping) in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)


def _count_anomalies(anomalies: DataFrame, *keys: str) -> DataFrame:
    return (
        anomalies.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("anomaly_count"))
    )


def _get_top_by_anomaly_count(anomalies: DataFrame, k: int, *keys: str) -> DataFrame:
    return top_k(_count_anomalies(anomalies, *keys), k, F.desc("anomaly_count"), *keys)

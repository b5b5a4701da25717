"""Compute and store baselines, anomaly scores and a summary report from the daily totals."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core import files
from taxotrend.core.concurrency import run_concurrently
from taxotrend.core.ranking import as_array_subquery, create_single_row_df
from taxotrend.core.scratch import checkpoint
from taxotrend.operators import rollup, scoring, summaries, tuning
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.schemas import DAILY_LEVELS, HOUSE_SERIES_KEY, LEVELS
from taxotrend.sources.documents import current_timestamp_iso, read_report, write_report
from taxotrend.sources.versioned import CommitMetadata
from taxotrend.sources.warehouse import Warehouse

_RUN_REPORT_LEVELS = """
    levels array<struct<level: string, daily_rows: bigint, active_days: bigint,
        retained_rows: bigint, series_seen: bigint, series_kept: bigint, scored_rows: bigint,
        mean_observations: double, anomaly_count: bigint, anomaly_pct: double>>
"""

logger = logging.getLogger(__name__)


def detect_anomalies(
    source: Warehouse, rule: ScoringRule = BY_HOUSE, target: Warehouse | None = None
) -> dict:
    """Score the source's daily totals, store the scores and summary, and return the summary.

    Each variant is written to its own folder in ``target``, which defaults to ``source``. Per-level
    run metrics are published there too.
    """
    target = target or source
    store_scores(source, rule, target)
    scores = read_scores(target, rule)
    summary, _ = run_concurrently(
        source.spark,
        lambda: write_summary(target, scores, rule),
        lambda: write_run_report(source, scores, rule, target.run_report_path(rule)),
    )
    return summary


def write_run_report(
    source: Warehouse, scores: DataFrame, rule: ScoringRule, path: str
) -> dict:
    """Write and log per-level run metrics, warning about levels that could not be scored."""
    metrics = tuning.compute_run_metrics(
        read_levels(source), scoring.filter_anomalies(scores), rule
    )
    report_df = create_single_row_df(
        source.spark,
        generated_at=F.lit(current_timestamp_iso()),
        min_observations=F.lit(rule.min_observations),
        z_threshold=F.lit(float(rule.z_threshold)),
        levels=as_array_subquery(metrics, F.struct("*"), order="level"),
    )
    report = write_report(report_df, path)
    missing_levels = find_missing_levels(source)
    for level_metrics in report["levels"]:
        if level_metrics["level"] in missing_levels:
            logger.warning("Level %(level)s has no daily table", level_metrics)
        elif not level_metrics["series_kept"]:
            logger.warning(
                "Level %(level)s keeps none of its %(series_seen)d series",
                level_metrics,
            )
        else:
            logger.info(
                "Level %(level)s keeps %(series_kept)d of %(series_seen)d series "
                "and flags %(anomaly_pct).2f%% of their counts",
                level_metrics,
            )
    return report


def read_run_report(warehouse: Warehouse, rule: ScoringRule) -> DataFrame:
    """Read the latest run metrics for the rule's variant, one row per level."""
    report = read_report(
        warehouse.spark, warehouse.run_report_path(rule), _RUN_REPORT_LEVELS
    )
    return report.select(F.inline("levels"))


def find_missing_levels(warehouse: Warehouse) -> list[str]:
    """Return levels with no partition in the daily table. An empty partition counts as present."""
    snapshots = warehouse.daily.folders()[:1]
    names = [
        name
        for path in snapshots
        for name in files.glob_names(warehouse.spark, f"{path}/*")
    ]
    return [level for level in DAILY_LEVELS if f"level={level}" not in names]


def read_levels(
    warehouse: Warehouse, version: int | None = None, matching: DataFrame | None = None
) -> DataFrame:
    """Read the daily totals for the hierarchy levels. A missing level yields no rows."""
    return warehouse.daily.read(version, matching).filter(F.col("level").isin(*LEVELS))


def store_scores(
    source: Warehouse, rule: ScoringRule, target: Warehouse | None = None
) -> None:
    """Recompute and overwrite the scores table for the rule's variant."""
    version = source.daily.version()
    counts = scoring.select_observations(read_levels(source, version), rule)
    (target or source).scores(rule).overwrite(
        build_score_rows(counts, rule), origin(version, [rule])
    )


def read_scores(warehouse: Warehouse, rule: ScoringRule) -> DataFrame:
    """Read the scores for the rule's variant, with the column names the operators expect."""
    return scoring.standardise_column_names(warehouse.scores(rule).read()).select(
        *scoring.SCORE_COLUMNS
    )


def store_baselines(
    warehouse: Warehouse,
    rules: Sequence[ScoringRule] = (BY_HOUSE, POOLED),
    daily: DataFrame | None = None,
) -> None:
    """Recompute and overwrite the baselines from ``daily``, defaulting to the stored daily totals.

    The totals are read once per rule.
    """
    version = 0
    if daily is None:
        version = warehouse.daily.require()
        daily = read_levels(warehouse, version)
    baseline_dfs = (
        build_baseline_rows(scoring.select_observations(daily, rule), rule)
        for rule in rules
    )
    warehouse.baselines.overwrite(
        reduce(DataFrame.unionByName, baseline_dfs), origin(version, rules)
    )


def read_baselines(warehouse: Warehouse, rule: ScoringRule) -> DataFrame:
    """Read the baselines for the rule's variant, ready for ``scoring.score_against_baselines``."""
    return (
        warehouse.baselines.read()
        .filter(F.col("variant") == rule.variant)
        .drop("variant")
    )


def write_summary(
    warehouse: Warehouse,
    scores: DataFrame,
    rule: ScoringRule,
    generated_at: str | None = None,
) -> dict:
    """Write the score summary to the folder for the rule's variant."""
    return write_report(
        build_summary(scores, rule, generated_at), warehouse.summary_path(rule)
    )


def build_summary(
    scores: DataFrame, rule: ScoringRule, generated_at: str | None = None
) -> DataFrame:
    """Build a single-row score summary, with empty lists if there are no anomalies.

    Pooled scores are scanned twice, so they should be materialised first.
    """
    generated_at = generated_at or current_timestamp_iso()
    anomalies = checkpoint(scoring.filter_anomalies(scores))
    if rule.per_house:
        return summaries.build_by_house_summary(anomalies, rule, generated_at)
    return summaries.build_pooled_summary(
        anomalies, summaries.level_summary(scores), rule, generated_at
    )


def read_summary(warehouse: Warehouse, rule: ScoringRule) -> DataFrame:
    """Read the published summary for the rule's variant as a single-row DataFrame."""
    schema = (
        summaries.BY_HOUSE_SUMMARY_SCHEMA
        if rule.per_house
        else summaries.POOLED_SUMMARY_SCHEMA
    )
    return read_report(warehouse.spark, warehouse.summary_path(rule), schema)


def build_score_rows(counts: DataFrame, rule: ScoringRule) -> DataFrame:
    """Score observations and convert the result to the storage schema."""
    return rollup.to_storage_schema(
        scoring.to_published_schema(scoring.score_observations(counts, rule), rule)
    )


def build_baseline_rows(counts: DataFrame, rule: ScoringRule) -> DataFrame:
    """Compute baselines from observations and convert them to the storage schema."""
    return with_variant_key(scoring.baselines(counts, rule), rule)


def with_variant_key(series: DataFrame, rule: ScoringRule) -> DataFrame:
    """Extend the rule's series key to the composite key shared by both variants."""
    if not rule.per_house:
        series = series.withColumn("house", F.lit(None).cast("string"))
    value_columns = series.drop(*HOUSE_SERIES_KEY).columns
    return series.select(
        F.lit(rule.variant).alias("variant"), *HOUSE_SERIES_KEY, *value_columns
    )


def origin(daily_version: int, rules: Sequence[ScoringRule]) -> CommitMetadata:
    """Build commit metadata recording a table's lineage for later incremental refreshes."""
    return {"daily": daily_version, "rules": [asdict(rule) for rule in rules]}

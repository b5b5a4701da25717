"""Run metrics, variant comparison and parameter sweeps for tuning the anomaly detector."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import join_strategy
from taxotrend.core.ranking import create_value_grid
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.stats import exceeds, percentage, total
from taxotrend.operators.scoring import (
    get_daily_counts,
    compute_day_activity,
    with_series_statistics,
)
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.schemas import DAILY_KEY, HOUSE_SERIES_KEY, LEVELS


def compare_variants(
    daily: DataFrame, by_house: ScoringRule = BY_HOUSE, pooled: ScoringRule = POOLED
) -> DataFrame:
    """Return the counts flagged by either variant, with both z-scores (null where unscored).

    A per-house series is a subset of a pooled one, so scoring both takes one shuffle and no join.
    """
    scored = with_series_statistics(get_daily_counts(daily), pooled.series)
    scored = scored.withColumn("z_pooled", _score_with_min_observations(pooled))
    scored = with_series_statistics(scored, [*pooled.series, "house", "is_active"])
    is_observed = F.col("is_active") & F.col("house").isNotNull()
    scored = scored.withColumn(
        "z_by_house", F.when(is_observed, _score_with_min_observations(by_house))
    )

    is_house_anomaly = exceeds(F.abs("z_by_house"), by_house.z_threshold)
    is_pooled_anomaly = exceeds(F.abs("z_pooled"), pooled.z_threshold)
    flagged_by = (
        F.when(is_house_anomaly & is_pooled_anomaly, "both")
        .when(is_pooled_anomaly, pooled.variant)
        .when(is_house_anomaly, by_house.variant)
    )
    return scored.filter(is_house_anomaly | is_pooled_anomaly).select(
        *DAILY_KEY, "count", "z_by_house", "z_pooled", flagged_by.alias("flagged_by")
    )


def compute_run_metrics(
    daily: DataFrame, anomalies: DataFrame, rule: ScoringRule = BY_HOUSE
) -> DataFrame:
    """Compute per-level counts of the input, retained and flagged data for a detector run.

    ``retained_rows`` counts the daily totals that pass the rule's day filter, including those with
    a null house. An empty level has zero counts and a null ``mean_observations``.
    """
    active_days = checkpoint(
        compute_day_activity(daily)
        .filter("is_active")
        .select("level", "date", "is_active")
    )
    is_retained = F.col("is_active") if rule.per_house else F.lit(True)
    has_baseline = F.col("house").isNotNull() if rule.per_house else F.lit(True)
    is_eligible = has_baseline & (F.col("retained") >= rule.min_observations)
    series_metrics = (
        daily.join(
            active_days.hint(join_strategy(active_days)), ["level", "date"], "left"
        )
        .groupBy(*rule.series)
        .agg(F.count("*").alias("rows"), F.count_if(is_retained).alias("retained"))
        .select(
            "level",
            F.col("rows").alias("daily_rows"),
            F.col("retained").alias("retained_rows"),
            (has_baseline & (F.col("retained") > 0)).cast("long").alias("series_seen"),
            is_eligible.cast("long").alias("series_kept"),
            F.when(is_eligible, F.col("retained")).alias("scored_rows"),
        )
    )
    metric_dfs = (
        create_value_grid(daily.sparkSession, level=LEVELS),
        active_days.select("level", F.lit(1).alias("active_days")),
        series_metrics,
        anomalies.select("level", F.lit(1).alias("anomaly_count")),
    )
    count_columns = (
        "daily_rows",
        "active_days",
        "retained_rows",
        "series_seen",
        "series_kept",
        "scored_rows",
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("level").agg(
        *(total(name).alias(name) for name in count_columns),
        F.try_divide(F.sum("scored_rows"), F.sum("series_kept")).alias(
            "mean_observations"
        ),
        total("anomaly_count").alias("anomaly_count"),
        F.zeroifnull(percentage(F.sum("anomaly_count"), F.sum("scored_rows"))).alias(
            "anomaly_pct"
        ),
    )


def threshold_sweep(
    counts: DataFrame,
    min_observation_values: Sequence[int] = (2, 5, 10, 20),
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 4.0),
) -> DataFrame:
    """Count eligible series, spikes and dips for each level and parameter combination.

    Per-house observations are scored once and aggregated to one row per series before being
    exploded across the parameter grid.
    """
    thresholds = [float(threshold) for threshold in thresholds]
    threshold_counts = (
        F.struct(
            F.lit(threshold).alias("z_threshold"),
            F.count_if(exceeds("z_score", threshold)).alias("spikes"),
            F.count_if(exceeds(-F.col("z_score"), threshold)).alias("dips"),
        )
        for threshold in thresholds
    )
    series_metrics = (
        with_series_statistics(counts, HOUSE_SERIES_KEY)
        .groupBy(*HOUSE_SERIES_KEY)
        .agg(
            F.count("*").alias("scored_rows"),
            F.array(*threshold_counts).alias("tallies"),
        )
        .select("level", "scored_rows", F.inline("tallies"))
        .withColumn("min_observations", F.explode(F.lit(list(min_observation_values))))
    )
    is_eligible = F.col("scored_rows") >= F.col("min_observations")
    param_grid = create_value_grid(
        counts.sparkSession,
        level=LEVELS,
        min_observations=min_observation_values,
        z_threshold=thresholds,
    )
    metrics = series_metrics.groupBy(*param_grid.columns).agg(
        F.count("*").alias("series_seen"),
        F.count_if(is_eligible).alias("series_kept"),
        *(
            total(F.when(is_eligible, F.col(name))).alias(name)
            for name in ("scored_rows", "spikes", "dips")
        ),
    )
    return param_grid.join(metrics, param_grid.columns, "left").fillna(0)


def _score_with_min_observations(rule: ScoringRule) -> Column:
    return F.when(F.col("observation_count") >= rule.min_observations, F.col("z_score"))

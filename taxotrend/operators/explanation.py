"""Attribute per-house anomalies to their sources and group related anomalies into events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.graph import connected_components
from taxotrend.core.joins import join_lookup, join_null_safe
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.codes import code_prefix, parent_code, segment_count
from taxotrend.functions.stats import comparison_key, total
from taxotrend.operators.rollup import explode_levels
from taxotrend.operators.scoring import (
    flag_anomalies,
    select_observations,
    with_series_statistics,
)
from taxotrend.rules import BY_HOUSE, ScoringRule
from taxotrend.schemas import DAILY_KEY


def filter_spikes(anomalies: DataFrame) -> DataFrame:
    """Return the anomalies that are above their baseline."""
    return anomalies.filter(F.col("z_score") > 0).select(*DAILY_KEY, "count", "z_score")


def get_top_child_codes(
    daily_totals: DataFrame, rule: ScoringRule = BY_HOUSE, k: int = 3
) -> DataFrame:
    """Return each spike's top ``k`` direct child codes by ``excess`` over their mean count.

    A child's mean covers all scored dates of its parent, with missing dates counted as 0.
    """
    daily_totals = checkpoint(
        daily_totals.filter(F.col("date").isNotNull()).select(*DAILY_KEY, "total_count")
    )
    scored = with_series_statistics(
        select_observations(daily_totals, rule), rule.series
    )
    parents = flag_anomalies(scored, rule.z_threshold).filter(
        F.col("observation_count") >= rule.min_observations
    )
    children = daily_totals.select(
        "date",
        "house",
        parent_code("tid").alias("tid"),
        F.col("tid").alias("child_tid"),
        F.col("total_count").alias("child_count"),
    )
    child_window = Window.partitionBy("house", "child_tid")
    child_mean = F.sum("child_count").over(child_window) / F.col("observation_count")
    spike_children = (
        parents.join(children.hint("merge"), ["date", "house", "tid"])
        .withColumn("excess", F.col("child_count") - child_mean)
        .filter(F.col("is_anomaly") & (F.col("z_score") > 0))
    )
    ranked = top_k_per_group(
        spike_children, DAILY_KEY, k, comparison_key("excess").desc(), "child_tid"
    )
    return ranked.select(
        *DAILY_KEY, "z_score", "position", "child_tid", "child_count", "excess"
    )


def get_top_source_documents(
    anomalies: DataFrame, facts: DataFrame, k: int = 3
) -> DataFrame:
    """Return each spike's top ``k`` contributing documents and their ``share`` of its count."""
    document_facts = facts.select("date", "house", "tid", "filename", "tot").dropna(
        subset=["filename"]
    )
    spike_cols = [*DAILY_KEY, "count", "z_score"]
    contributions = (
        join_lookup(explode_levels(document_facts), filter_spikes(anomalies), DAILY_KEY)
        .groupBy(*spike_cols, "filename")
        .agg(total("tot").alias("document_count"))
    )
    ranked = top_k_per_group(
        contributions, DAILY_KEY, k, F.desc("document_count"), "filename"
    )
    share = F.try_divide("document_count", "count").alias("share")
    return ranked.select(*spike_cols, "position", "filename", "document_count", share)


def find_deepest_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return anomalies that have no anomalous descendant with the same sitting and sign.

    Each row includes the number of flagged ancestors and the broadest flagged code on its path.
    """
    is_own_code = F.col("prefix") == F.col("tid")
    prefix_window = Window.partitionBy("date", "house", F.signum("z_score"), "prefix")
    prefixes = _explode_prefixes(anomalies).select(
        "*",
        F.bool_or(is_own_code).over(prefix_window).alias("is_flagged"),
        F.bool_or(~is_own_code).over(prefix_window).alias("has_deeper"),
    )
    return (
        prefixes.filter("is_flagged")
        .groupBy(*DAILY_KEY, "count", "z_score")
        .agg(
            F.count_if(~is_own_code).cast("int").alias("flagged_ancestors"),
            F.min("prefix").alias("broadest_tid"),
            F.bool_or(is_own_code & F.col("has_deeper")).alias("has_deeper"),
        )
        .filter(~F.col("has_deeper"))
        .drop("has_deeper")
    )


def find_lagged_cross_house_spikes(
    anomalies: DataFrame, max_lag_days: int = 14
) -> DataFrame:
    """Match each spike to the next spike of its code in each other house within ``max_lag_days``.

    Exploding the lag dates allows an equi-join, which avoids pairing all spikes of a code.
    """
    spikes = checkpoint(filter_spikes(anomalies))
    later_spikes = spikes.select(
        "level",
        "tid",
        F.col("house").alias("echo_house"),
        F.col("date").alias("echo_date"),
        F.col("z_score").alias("echo_z_score"),
    )
    return (
        spikes.withColumn(
            "lag_days", F.explode(F.sequence(F.lit(1), F.lit(max_lag_days)))
        )
        .withColumn("echo_date", F.date_add("date", "lag_days"))
        .join(later_spikes, ["level", "tid", "echo_date"])
        .filter(F.col("echo_house") != F.col("house"))
        .groupBy(*DAILY_KEY, "z_score", "echo_house")
        .agg(
            F.min("echo_date").alias("echo_date"),
            F.min("lag_days").alias("lag_days"),
            F.min_by("echo_z_score", "lag_days").alias("echo_z_score"),
        )
    )


def group_spikes_into_episodes(
    anomalies: DataFrame, max_gap_days: int = 4
) -> DataFrame:
    """Group each house's spikes into episodes using connected components.

    Two spikes are connected if they share a code and are at most ``max_gap_days`` apart, or share
    a date and one code is an ancestor of the other. A window collapses the temporal edges into
    runs (gaps and islands), leaving a small, shallow graph of hierarchy edges.
    """
    window = Window.partitionBy("house", "tid").orderBy("date")
    continues_run = F.datediff("date", F.lag("date").over(window)) <= max_gap_days
    run_key = F.struct("house", F.max("starts_on").over(window).alias("start"), "tid")
    spikes = checkpoint(
        filter_spikes(anomalies)
        .withColumn("starts_on", F.when(continues_run, None).otherwise(F.col("date")))
        .select("house", "date", "tid", "z_score", run_key.alias("node"))
    )
    ancestors = spikes.select("house", "date", F.col("tid").alias("prefix"), "node")
    descendants = _explode_prefixes(spikes.withColumnRenamed("node", "neighbour"))
    edges = descendants.join(ancestors.hint("merge"), ["house", "date", "prefix"])
    return (
        spikes.join(connected_components(edges), "node", "left")
        .groupBy("house", F.coalesce("component", "node").alias("episode"))
        .agg(
            F.min("date").alias("first_date"),
            F.min(F.struct("date", "tid"))["tid"].alias("lead_tid"),
            F.max("date").alias("last_date"),
            F.count("*").alias("anomaly_count"),
            F.count_distinct("tid").alias("code_count"),
            F.max("z_score").alias("peak_z"),
        )
        .drop("episode")
    )


def diff_anomalies(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the rows whose anomaly flag was ``raised`` or ``cleared`` between two scoring runs."""
    old_flags = old_scores.select(
        *DAILY_KEY,
        F.col("z_score").alias("old_z"),
        F.col("is_anomaly").alias("was_anomaly")
    )
    new_flags = new_scores.select(
        *DAILY_KEY, F.col("z_score").alias("new_z"), "is_anomaly"
    )
    joined = join_null_safe(old_flags, new_flags, DAILY_KEY, "full").fillna(False)
    change_kind = F.when(F.col("is_anomaly"), "raised").otherwise("cleared")
    return joined.filter(F.col("was_anomaly") != F.col("is_anomaly")).select(
        *DAILY_KEY, "old_z", "new_z", change_kind.alias("change_kind")
    )


def _explode_prefixes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``prefix`` of its code, including the code itself."""
    with_depth = df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), segment_count("tid")))
    )
    return with_depth.withColumn("prefix", code_prefix("tid", F.col("depth"))).drop(
        "depth"
    )

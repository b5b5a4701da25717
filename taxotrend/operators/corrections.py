"""Apply corrections to facts and compute the resulting changes to totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup, join_null_safe
from taxotrend.operators.rollup import MEASURES, sum_totals, aggregate_by_code, roll_up
from taxotrend.operators.validation import validate
from taxotrend.schemas import DAILY_KEY, FACT_COLUMNS


def get_latest_corrections(change_log: DataFrame) -> DataFrame:
    """Return the latest correction and change count per id, breaking ties by highest ``change_id``."""
    correction = F.struct(*change_log.drop("id").columns)
    return (
        change_log.groupBy("id")
        .agg(
            F.max_by(correction, F.struct("changed_at", "change_id")).alias("latest"),
            F.count("*").alias("change_count"),
        )
        .select("id", "latest.*", "change_count")
    )


def apply_corrections(facts: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert each id's latest correction into the validated facts, deleting withdrawn ids."""
    unchanged_facts = join_lookup(facts, latest.select("id"), ["id"], "left_anti")
    return unchanged_facts.unionByName(
        validate(latest.filter(~F.col("withdrawn")).select(*FACT_COLUMNS))
    )


def adjustments(facts: DataFrame, latest: DataFrame) -> DataFrame:
    """Return signed totals per id: its latest correction minus its rows in the validated facts.

    Every id gets at least one row so that it overwrites adjustments from earlier corrections.
    """
    group_cols = ["id", "date", "house"]
    old_totals = aggregate_by_code(
        join_lookup(facts, latest.select("id"), ["id"], "left_semi"), group_cols
    )
    active_flag = (~F.col("withdrawn")).cast("long")
    new_totals = validate(latest).select(
        *group_cols, "tid", active_flag * F.zeroifnull("tot"), active_flag
    )
    return _negate_measures(old_totals).union(new_totals)


def compute_daily_deltas(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return non-zero deltas (new minus old) per date, house and code, rolled up to every level."""
    signed_totals = _negate_measures(old_totals).unionByName(new_totals)
    deltas = roll_up(signed_totals, ["date", "house"], with_full=True)
    return deltas.filter((F.col("total_count") != 0) | (F.col("row_count") != 0))


def apply_deltas(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas to the stored daily totals."""
    columns = [*DAILY_KEY, *MEASURES]
    return sum_totals(
        stored_totals.select(*columns).union(deltas.select(*columns)), DAILY_KEY
    )


def find_activity_changes(
    old_activity: DataFrame, new_activity: DataFrame
) -> DataFrame:
    """Return (level, date) pairs active in exactly one of two ``compute_day_activity`` results."""
    active_days = old_activity.unionByName(new_activity).filter("is_active")
    return (
        active_days.groupBy("level", "date")
        .count()
        .filter(F.col("count") == 1)
        .drop("count")
    )


def diff_daily_totals(old_daily: DataFrame, new_daily: DataFrame) -> DataFrame:
    """Return the daily totals ``added``, ``removed`` or ``updated`` between two tables."""
    old_counts = old_daily.select(*DAILY_KEY, F.col("total_count").alias("old_count"))
    new_counts = new_daily.select(*DAILY_KEY, F.col("total_count").alias("new_count"))
    change_kind = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .otherwise("updated")
    )
    return (
        join_null_safe(old_counts, new_counts, DAILY_KEY, "full")
        .filter(~F.col("old_count").eqNullSafe(F.col("new_count")))
        .withColumn("change_kind", change_kind)
    )


def _negate_measures(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: -F.col(name) for name in MEASURES})

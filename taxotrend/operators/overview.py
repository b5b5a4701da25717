"""Summary statistics for a fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.quantiles import ColumnStats, exact_quantiles
from taxotrend.core.ranking import (
    as_struct_subquery,
    create_single_row_df,
    top_k,
    create_value_grid,
)
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.dates import sitting_date
from taxotrend.functions.stats import percentage, total
from taxotrend.operators.profiling import count_non_missing
from taxotrend.operators.validation import with_segments
from taxotrend.schemas import LEVELS

FREQUENCY_KEY = ("year", "mon", "day", "tot")


def profile_calendar(facts: DataFrame) -> DataFrame:
    """Return the distinct years and month names, valid or not, and the day and date ranges."""
    days = (
        facts.select("year", "mon", "day").distinct().withColumn("date", sitting_date())
    )
    return days.agg(
        F.array_join(
            F.sort_array(F.collect_set("year")).cast("array<string>"), ","
        ).alias("years"),
        F.array_join(F.sort_array(F.collect_set("mon")), ",").alias("months"),
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def compute_code_cardinality(code_totals: DataFrame) -> DataFrame:
    """Count the distinct codes and the rows with a null code."""
    return code_totals.agg(
        F.count("tid").alias("distinct_codes"),
        total(F.when(F.col("tid").isNull(), F.col("row_count"))).alias(
            "missing_code_rows"
        ),
    )


def build_frequency_table(facts: DataFrame) -> DataFrame:
    """Count rows and non-missing values per raw date and ``tot`` in a single pass.

    Every input column is scanned, so select only ``FREQUENCY_KEY`` unless profiling the others.
    """
    return checkpoint(count_non_missing(facts, FREQUENCY_KEY))


def summarise_measures(frequency_table: DataFrame) -> DataFrame:
    """Compute the fact count and the sum, mean and exact median of ``tot``.

    Expects the output of ``build_frequency_table``.
    """
    values = frequency_table.withColumn("value", F.col("tot").cast("double"))
    frequency = F.col("row_count")
    non_null_count = total(F.when(F.col("tot").isNotNull(), frequency))
    row_count, tot_sum, *stat_values = values.agg(
        total(frequency),
        total(frequency * F.col("tot")),
        non_null_count,
        F.min("value"),
        F.max("value"),
    ).first()
    column_stats = ColumnStats(*stat_values)
    tot_mean = tot_sum / column_stats.size if column_stats.size else None
    medians = exact_quantiles(
        values, {"value": column_stats}, [0.5], frequency="row_count"
    )
    return create_single_row_df(
        frequency_table.sparkSession,
        row_count=F.lit(row_count).cast("long"),
        tot_sum=F.lit(tot_sum).cast("long"),
        tot_mean=F.lit(tot_mean).cast("double"),
        tot_median=F.lit(medians["value"][0]).cast("double"),
    )


def fact_overview(
    measures: DataFrame, calendar: DataFrame, code_cardinality: DataFrame
) -> DataFrame:
    """Combine the measure summary, calendar profile and code cardinality into a single row."""
    combined = measures.withColumns(
        {
            "calendar": as_struct_subquery(calendar),
            "codes": as_struct_subquery(code_cardinality),
        }
    )
    return combined.select(
        "row_count", "calendar.*", "codes.*", "tot_sum", "tot_mean", "tot_median"
    )


def compute_house_distribution(
    facts: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Rank houses by row count, with each one's percentage of all rows, including null houses.

    Rows are weighted by ``weight_col`` if given, and otherwise count once.
    """
    house_counts = facts.groupBy("house").agg(
        F.sum(weight_col or F.lit(1)).alias("row_count")
    )
    # Unpartitioned windows are safe here because there is only one row per house.
    rank_window = Window.orderBy(F.col("house").isNull(), F.desc("row_count"), "house")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return house_counts.select(
        "*",
        percentage("row_count", F.sum("row_count").over(total_window)).alias("row_pct"),
        F.row_number().over(rank_window).alias("position"),
    ).filter(F.col("house").isNotNull())


def level_profile(code_totals: DataFrame) -> DataFrame:
    """Count the rows with a segment and the distinct segments (not paths) at each level."""
    segments = with_segments(code_totals).unpivot(
        "row_count", list(LEVELS), "level", "segment"
    )
    level_stats = (
        segments.filter(F.col("segment").isNotNull())
        .groupBy("level")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("segment").alias("distinct_segments"),
        )
    )
    levels = create_value_grid(code_totals.sparkSession, level=LEVELS)
    return levels.join(level_stats, "level", "left").fillna(0)


def get_top_codes(code_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` codes by row count and their share of all rows, including null codes."""
    total_rows = code_totals.agg(F.sum("row_count")).scalar()
    # Rank the null code last instead of filtering it out first, so both branches share one scan.
    ranked = top_k(code_totals, k, F.col("tid").isNull(), F.desc("row_count"), "tid")
    return ranked.filter(F.col("tid").isNotNull()).select(
        "position",
        "tid",
        "row_count",
        percentage("row_count", total_rows).alias("row_pct"),
    )

"""Document-level summaries, TF-IDF ranking and outlier detection.

Row counts here scale with the fact table. Per-code statistics are aggregated first and joined
back with ``join_lookup`` to avoid skew, so no task holds all the documents for a hot key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup
from taxotrend.core.partitions import repartition_by_row_count
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import materialise
from taxotrend.functions.stats import (
    comparison_key,
    exceeds,
    spread_or_one,
    total,
    z_score,
)
from taxotrend.operators.sittings import SITTING_KEY, aggregate_mentions


def catalogue(facts: DataFrame) -> DataFrame:
    """Summarise each document's counts and assign it to the sitting with the most of its rows.

    Ties go to the earliest sitting. ``unplaced_rows`` counts rows with a null date or house, and
    ``stray_rows`` counts rows that belong to a different sitting.
    """
    document_facts = facts.filter(F.col("filename").isNotNull())
    sitting = F.when(
        F.col("date").isNotNull() & F.col("house").isNotNull(), F.struct(*SITTING_KEY)
    )
    has_sitting = F.col("sitting").isNotNull()
    row_count = F.col("rows")
    sitting_row_count = F.when(has_sitting, row_count)
    documents = (
        document_facts.groupBy("filename", sitting.alias("sitting"))
        .agg(F.count("*").alias("rows"), total("tot").alias("count"))
        .groupBy("filename")
        .agg(
            F.min(F.when(has_sitting, F.struct(-row_count, "sitting")))[
                "sitting"
            ].alias("chosen"),
            F.count("sitting").alias("sitting_count"),
            F.sum(row_count).alias("row_count"),
            (F.sum(row_count) - total(sitting_row_count)).alias("unplaced_rows"),
            F.zeroifnull(F.sum(sitting_row_count) - F.max(sitting_row_count)).alias(
                "stray_rows"
            ),
            F.sum("count").alias("total_count"),
        )
    )
    code_counts = document_facts.groupBy("filename").agg(
        F.count_distinct("tid").alias("code_count")
    )
    count_cols = ("sitting_count", "row_count", "unplaced_rows", "stray_rows")
    return documents.join(code_counts.hint("merge"), "filename").select(
        "filename", "chosen.*", *count_cols, "code_count", "total_count"
    )


def get_top_tfidf_codes(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's top ``k`` codes by TF-IDF ``weight``."""
    document_window = Window.partitionBy("filename")
    counts = materialise(
        aggregate_mentions(facts, ["filename"]).select(
            "*",
            F.sum("count").over(document_window).alias("total_count"),
            (F.col("tid") == F.first("tid").over(document_window)).alias(
                "stands_for_document"
            ),
        )
    )
    document_count = counts.agg(F.count_if("stands_for_document")).scalar()
    idf_by_code = (
        counts.groupBy("tid")
        .agg(F.count("*").alias("holders"))
        .select("tid", F.ln(document_count / F.col("holders")).alias("rarity"))
    )
    tfidf = F.col("count") / F.col("total_count") * F.col("rarity")
    weighted = join_lookup(counts, idf_by_code, ["tid"]).withColumn("weight", tfidf)
    ranked = top_k_per_group(
        weighted, ["filename"], k, comparison_key("weight").desc(), "tid"
    )
    return ranked.select("filename", "position", "tid", "count", "weight")


def code_outliers(
    facts: DataFrame, min_documents: int = 10, z_threshold: float = 2.0
) -> DataFrame:
    """Find documents whose count for a code is a high or low outlier among those containing it."""
    key_cols = ["filename", "tid"]
    mentions = repartition_by_row_count(
        facts.select(*key_cols, "tot").dropna(subset=key_cols), facts.count(), *key_cols
    )
    counts = materialise(mentions.groupBy(*key_cols).agg(total("tot").alias("count")))
    baselines = (
        _compute_code_statistics(counts)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        join_lookup(counts, baselines, ["tid"])
        .select("filename", "tid", "count", "mean", "std_dev", "percentile_95")
        .withColumn("z_score", z_score())
        .filter(exceeds(F.abs("z_score"), z_threshold))
    )


def _compute_code_statistics(counts: DataFrame) -> DataFrame:
    """Compute exact statistics per code from a histogram of its counts.

    The histogram stays small because a code has O(sqrt(total count)) distinct counts.
    """
    code_window = Window.partitionBy("tid")
    count = F.col("count").cast("double")
    frequency = F.col("weight")
    histogram = (
        counts.groupBy("tid", "count")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "mean",
            F.sum(count * frequency).over(code_window)
            / F.sum(frequency).over(code_window),
        )
    )
    variance = F.try_divide(
        F.sum(frequency * (count - F.col("mean")) ** 2), F.sum(frequency) - 1
    )
    return histogram.groupBy("tid", "mean").agg(
        F.sum(frequency).alias("documents"),
        spread_or_one(F.when(F.count("*") > 1, F.sqrt(variance))).alias("std_dev"),
        F.percentile("count", 0.95, frequency).alias("percentile_95"),
    )

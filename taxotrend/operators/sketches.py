"""Approximate aggregations using mergeable sketches.

Facts are scanned once, and only the sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.functions.codes import code_at
from taxotrend.functions.columns import quoted_column
from taxotrend.operators.rollup import explode_levels
from taxotrend.operators.sittings import ROOT_DEPTH

# A HyperLogLog sketch with 2^p registers has a standard error of 1.04 / sqrt(2^p).
COLUMN_PRECISION = 15
DOCUMENT_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A frequent-items sketch that tracks this many codes overestimates by under 0.09% of the rows.
MAX_TRACKED_CODES = 3000


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_column(name)).alias("value_count"),
            F.hll_sketch_estimate(
                _build_sketch(quoted_column(name), COLUMN_PRECISION)
            ).alias("distinct_estimate"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def estimate_count_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of ``tot`` per root code."""
    values = facts.select(code_at("tid", ROOT_DEPTH).alias("tid"), "tot").dropna()
    quantiles = F.percentile_approx("tot", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return values.groupBy("tid").agg(
        F.count("*").alias("value_count"),
        F.min("tot").alias("minimum"),
        F.max("tot").alias("maximum"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_documents_per_code(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct documents that mention each code, per level and year.

    A null year represents all years. One sketch is built per full code and year, and the rollups
    are unions of those sketches.
    """
    sketches = (
        facts.filter(F.col("tot") > 0)
        .dropna(subset=["filename", "date"])
        .groupBy("tid", "year")
        .agg(
            F.count("*").alias("row_count"),
            _build_sketch(F.col("filename"), DOCUMENT_PRECISION).alias("sketch"),
        )
    )
    return (
        explode_levels(sketches)
        .withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("level", "tid", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("document_estimate"),
        )
    )


def frequent_codes(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return each house's exact row count and the ``codes`` in at least ``min_share`` of its rows.

    Counts are never underestimated, so there are no false negatives. ``facts`` may be a streaming
    DataFrame, in which case the state is one fixed-size sketch per house.
    """
    # Request twice as many codes as can reach min_share to leave room for overestimated ones.
    max_candidates = F.lit(min(2 * math.ceil(1 / min_share), MAX_TRACKED_CODES))
    candidates = F.call_function(
        "approx_top_k", F.col("tid"), max_candidates, F.lit(MAX_TRACKED_CODES)
    )
    house_stats = (
        facts.dropna(subset=["house", "tid"])
        .groupBy("house")
        .agg(F.count("*").alias("house_rows"), candidates.alias("codes"))
    )
    frequent_codes = F.filter(
        "codes", lambda code: code["count"] / F.col("house_rows") >= min_share
    )
    return house_stats.withColumn(
        "codes", frequent_codes.cast("array<struct<tid:string,row_estimate:long>>")
    )


def _build_sketch(column: Column, precision: int) -> Column:
    """Build an HLL sketch of the non-null values, hashed to support any type and empty strings."""
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), precision)

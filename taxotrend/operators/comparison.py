"""Find distinctive codes per house, similar sittings and correlated themes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.matrices import find_nearest_neighbours
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.stats import comparison_key
from taxotrend.operators.sittings import SITTING_KEY, build_sitting_calendar
from taxotrend.operators.trends import compute_observed_shares, compute_share_moments


def find_distinctive_codes(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return each house's ``k`` most overrepresented codes, given counts per house and code.

    Codes are ranked by log-likelihood (Rayson and Garside, 2000).
    """
    counts = checkpoint(counts.withColumnRenamed("count", "house_count"))
    house_totals = counts.groupBy("house").agg(
        F.sum("house_count").alias("house_total")
    )
    with_totals = counts.join(
        materialise_with_join_hint(house_totals), "house"
    ).withColumns(
        {
            "code_total": F.sum("house_count").over(Window.partitionBy("tid")),
            "grand_total": counts.agg(F.sum("house_count")).scalar(),
        }
    )
    house_count = F.col("house_count")
    house_total = F.col("house_total")
    other_count = F.col("code_total") - house_count
    other_total = F.col("grand_total") - house_total
    overall_rate = F.col("code_total") / F.col("grand_total")

    def log_likelihood_term(observed: Column, total: Column) -> Column:
        return F.when(
            observed > 0, observed * F.ln(observed / (total * overall_rate))
        ).otherwise(0)

    overrepresented = with_totals.filter(
        house_count / house_total > F.try_divide(other_count, other_total)
    ).select(
        "house",
        "tid",
        "house_count",
        other_count.alias("other_count"),
        (
            2
            * (
                log_likelihood_term(house_count, house_total)
                + log_likelihood_term(other_count, other_total)
            )
        ).alias("log_likelihood"),
    )
    sort_key = comparison_key("log_likelihood", decimals=6)
    ranked = top_k_per_group(overrepresented, ["house"], k, sort_key.desc(), "tid")
    return ranked.select("house", "position", *overrepresented.drop("house").columns)


def similar_sittings(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return each sitting's ``k`` nearest neighbours by cosine similarity.

    ``counts`` has one row per sitting and code.
    """
    l2_norm = F.sqrt(F.sum(F.col("count") ** 2))
    vectors = (
        counts.groupBy(*SITTING_KEY)
        .agg(
            F.collect_list(F.struct("tid", "count")).alias("entries"),
            l2_norm.alias("length"),
        )
        .select(
            *SITTING_KEY,
            F.col("entries.tid").alias("dimensions"),
            F.transform("entries.count", lambda count: count / F.col("length")).alias(
                "values"
            ),
            F.lit(0.0).alias("offset"),
        )
    )
    return find_nearest_neighbours(
        vectors, group=(), key=SITTING_KEY, k=k, only_positive=True
    )


def find_correlated_codes(
    counts: DataFrame, k: int = 5, min_sittings: int = 10
) -> DataFrame:
    """Return the top ``k`` codes by Pearson correlation of shares, for each house and code.

    To keep the vectors sparse, mean-centring is applied by subtracting the product of two offsets
    from the dot product. This can lose precision for codes present in every sitting, so those are
    centred explicitly.
    """
    counts = checkpoint(counts)
    entries = F.collect_list(F.struct("sitting_no", "share")).alias("entries")
    moments = compute_share_moments(
        compute_observed_shares(counts, build_sitting_calendar(counts)), entries
    )
    present_count = F.col("sittings_present")
    sitting_count = F.col("sitting_count")
    mean_share = F.col("mean_share")
    l2_norm = F.sqrt("squares")
    shift = F.when(present_count == sitting_count, mean_share).otherwise(0.0)
    vectors = moments.filter((present_count >= min_sittings) & (l2_norm > 0)).select(
        "house",
        "tid",
        F.col("entries.sitting_no").alias("dimensions"),
        F.transform("entries.share", lambda share: (share - shift) / l2_norm).alias(
            "values"
        ),
        (F.sqrt(sitting_count) * (mean_share - shift) / l2_norm).alias("offset"),
    )
    neighbours = find_nearest_neighbours(vectors, group=["house"], key=["tid"], k=k)
    return neighbours.withColumnRenamed("similarity", "correlation")

"""Predict a document's house with naive Bayes over its codes at every taxonomy level.

The model is a DataFrame keyed by house and code, so it scales to any cardinality of either. Each
house's code distribution is smoothed towards the global one (Jelinek and Mercer, 1980). An unseen
code then carries the same penalty for every house, so only observed pairs need a row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup
from taxotrend.core.scratch import checkpoint, materialise
from taxotrend.functions.codes import code_prefixes

# Weight of a house's own counts in its smoothed code distribution.
HOUSE_SMOOTHING_WEIGHT = 0.5
# Log odds are summed as fixed-point integers, so summation order cannot change a prediction.
_FIXED_POINT_SCALE = 1 << 30
# Sentinel code absent from the facts, added to every document so it joins to the most common house.
_WILDCARD_CODE = ""


def build_document_features(facts: DataFrame) -> DataFrame:
    """Return each document's minimum ``house``, earliest ``year`` and distinct ``codes``.

    Only code presence is kept, because counts are bursty and say little about the house.
    """
    full_codes = F.collect_set(F.when(F.col("tot") > 0, F.col("tid")))
    documents = facts.filter(F.col("filename").isNotNull()).groupBy("filename")
    return documents.agg(
        F.min("house").alias("house"),
        F.year(F.min("date")).alias("year"),
        F.array_distinct(F.flatten(F.transform(full_codes, code_prefixes))).alias(
            "codes"
        ),
    )


def predict_houses(training: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``predicted_house`` and its ``confidence``; both are null without training documents."""
    exploded_codes = F.explode(F.array_append("codes", _WILDCARD_CODE)).alias("tid")
    scores = (
        join_lookup(
            documents.select("filename", exploded_codes),
            _compute_log_odds(training),
            ["tid"],
        )
        .groupBy("filename", "house", "prior")
        .agg((F.log("prior") + F.sum("log_odds") / _FIXED_POINT_SCALE).alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy("filename")))
    )
    # Houses that share no code with a document contribute only their prior to the normaliser.
    unmatched_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(-F.max("best"))
    predictions = scores.groupBy("filename").agg(
        F.min(F.struct(-F.col("score"), "house"))["house"].alias("predicted_house"),
        F.round(
            1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_mass), 9
        ).alias("confidence"),
    )
    return documents.join(predictions.hint("merge"), "filename", "left")


def predict_latest_year(facts: DataFrame) -> DataFrame:
    """Train on labelled documents from before the latest year, and predict all others.

    Undated documents are excluded from training because they might belong to the latest year.
    """
    documents = materialise(build_document_features(facts))
    (latest_year,) = documents.agg(F.max("year")).first()
    is_earlier = F.coalesce(F.col("year") < F.lit(latest_year), F.lit(False))
    is_training = F.col("house").isNotNull() & is_earlier
    return predict_houses(
        documents.filter(is_training), documents.filter(~is_training)
    ).drop("codes")


def _compute_log_odds(training: DataFrame) -> DataFrame:
    """Compute the house ``prior`` and ``log_odds`` contribution of each observed (code, house)."""
    code_counts = checkpoint(
        training.select("house", F.explode("codes").alias("tid"))
        .groupBy("house", "tid")
        .count()
    )
    house_totals = checkpoint(
        training.groupBy("house").agg(
            F.count("*").alias("documents"), F.sum(F.size("codes")).alias("house_uses")
        )
    )
    total_documents, total_occurrences = house_totals.agg(
        F.sum("documents"), F.sum("house_uses")
    ).first()
    lift = (F.col("count") / F.col("house_uses")) / (
        F.col("code_uses") / (total_occurrences or 1)
    )
    log_odds = F.rint(
        F.log1p(lift * HOUSE_SMOOTHING_WEIGHT / (1 - HOUSE_SMOOTHING_WEIGHT))
        * _FIXED_POINT_SCALE
    ).cast("long")
    observed_pairs = (
        code_counts.withColumn(
            "code_uses", F.sum("count").over(Window.partitionBy("tid"))
        )
        .join(house_totals, "house")
        .select("tid", "house", "documents", log_odds.alias("log_odds"))
    )
    most_common_house = house_totals.orderBy(F.desc("documents"), "house").limit(1)
    model = observed_pairs.union(
        most_common_house.select(F.lit(_WILDCARD_CODE), "house", "documents", F.lit(0))
    )
    return model.withColumn("prior", F.col("documents") / (total_documents or 1)).drop(
        "documents"
    )

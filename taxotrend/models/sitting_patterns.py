"""Detect outlier sittings using PCA reconstruction error."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.scratch import checkpoint
from taxotrend.functions.columns import array_literal
from taxotrend.models import features
from taxotrend.operators.sittings import SITTING_KEY

# Residuals up to this value are floating-point error and are treated as zero.
_NUMERICAL_TOLERANCE = 1e-14


def unusual_sittings(
    facts: DataFrame, headings: DataFrame, num_components: int = 5
) -> DataFrame:
    """Compute outlier scores from each sitting's distribution over root codes.

    ``deviation`` is the squared distance from the mean distribution. ``residual`` is the part of
    that distance not explained by the top principal components.
    """
    distributions, root_count = features.compute_root_distributions(
        facts, SITTING_KEY, headings
    )
    dense_array = vector_to_array(features.to_sparse_vector("mix", root_count))
    sittings = checkpoint(distributions.withColumn("mix", dense_array))
    sitting_count = sittings.count()
    if sitting_count:
        mean = sittings.agg(
            vector_to_array(Summarizer.mean(array_to_vector("mix")))
        ).first()[0]
        mean_array = array_literal(mean, "array<double>")
        sittings = sittings.withColumn("mix", features.difference("mix", mean_array))
    scored = sittings.withColumn("deviation", features.dot("mix", "mix"))

    residual = F.lit(0.0)
    if min(root_count, sitting_count) > num_components:
        vectors = scored.withColumn("vector", array_to_vector("mix"))
        model = PCA(k=num_components, inputCol="vector", outputCol="projection").fit(
            vectors
        )
        scored = model.transform(vectors).withColumn(
            "fit", vector_to_array("projection")
        )
        squared_error = F.col("deviation") - features.dot("fit", "fit")
        residual = F.when(
            squared_error > _NUMERICAL_TOLERANCE, squared_error
        ).otherwise(0.0)
    return scored.select(
        *SITTING_KEY, "total_count", "deviation", residual.alias("residual")
    )

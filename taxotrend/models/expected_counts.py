"""Estimate a code's expected count in a sitting of a given length.

For each house and code the model is ``count = scale * sitting_total ** elasticity``. Debate topics
scale with sitting length (elasticity 1) while procedural codes do not (0). For each candidate
elasticity the scale is the median over the training sittings, which is robust to bursts. The
candidate with the lowest absolute error is selected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.scratch import checkpoint
from taxotrend.functions.stats import comparison_key
from taxotrend.operators.sittings import SITTING_KEY
from taxotrend.operators.trends import compute_zero_filled_shares

ELASTICITIES = (0.0, 0.5, 1.0)

_SERIES_KEY = ["house", "tid"]


def fit(training: DataFrame, min_sittings: int = 10) -> DataFrame:
    """Fit a model for each house and code present in at least ``min_sittings`` sittings.

    ``training`` comes from ``trends.compute_zero_filled_shares``.
    """
    length_factor = F.pow("sitting_total", "elasticity")
    candidate_window = Window.partitionBy(*_SERIES_KEY, "elasticity")
    relative_error = F.try_divide(
        F.sum(F.abs(F.col("count") - F.col("scale") * length_factor)), F.sum("count")
    )
    return (
        training.repartition(*_SERIES_KEY)
        .withColumn("elasticity", F.explode(F.lit(list(ELASTICITIES))))
        .withColumn(
            "scale",
            F.percentile(F.col("count") / length_factor, 0.5).over(candidate_window),
        )
        .groupBy(*_SERIES_KEY, "elasticity", "scale")
        .agg(
            F.count_if(~F.col("was_absent")).alias("present"),
            comparison_key(relative_error).alias("error"),
        )
        .filter(F.col("present") >= min_sittings)
        .groupBy(*_SERIES_KEY)
        .agg(F.min(F.struct("error", "elasticity", "scale")).alias("best"))
        .select(*_SERIES_KEY, "best.elasticity", "best.scale")
    )


def predict(sittings: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``expected_count`` from ``sitting_total`` alone, dropping rows with no model."""
    expected = F.col("scale") * F.pow("sitting_total", "elasticity")
    return sittings.join(model, _SERIES_KEY).withColumn("expected_count", expected)


def forecast_latest_year(counts: DataFrame, min_sittings: int = 10) -> DataFrame:
    """Forecast the latest year's counts per sitting and code, training on earlier years."""
    zero_filled = checkpoint(
        compute_zero_filled_shares(counts).select(
            *SITTING_KEY, "tid", "count", "was_absent", "sitting_total"
        )
    )
    is_latest_year = F.year("date") == zero_filled.agg(F.year(F.max("date"))).scalar()
    model = fit(zero_filled.filter(~is_latest_year), min_sittings)
    forecast = predict(zero_filled.filter(is_latest_year), model)
    return forecast.select(*SITTING_KEY, "tid", "count", "expected_count")

"""Cluster debates with k-means on each document's root code distribution."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.scratch import materialise
from taxotrend.functions.columns import array_literal
from taxotrend.models import features


def cluster_documents(
    facts: DataFrame, headings: DataFrame, clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Assign each document a ``cluster_id`` and compute its ``distance`` to the centroid."""
    distributions, root_count = features.compute_root_distributions(
        facts, ["filename"], headings
    )
    documents = materialise(distributions)
    document_count = documents.count()
    if not document_count:
        return documents.drop("mix").withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )

    vectors = documents.withColumn(
        "features", features.to_sparse_vector("mix", root_count)
    )
    vectors = features.repartition_deterministically(vectors, document_count)
    model = KMeans(k=clusters, seed=seed, predictionCol="cluster_id").fit(vectors)
    assigned = model.transform(vectors)

    # Recompute the centroids, because the model's centres predate the final assignment.
    # Rounding removes floating-point differences caused by summation order.
    means_by_cluster = dict(
        assigned.groupBy("cluster_id").agg(Summarizer.mean(F.col("features"))).collect()
    )
    centroids = [
        (
            means_by_cluster[i].toArray().round(12).tolist()
            if i in means_by_cluster
            else []
        )
        for i in range(clusters)
    ]
    distance = _distance_to_centroid(centroids).alias("distance")
    return assigned.select("filename", "total_count", "cluster_id", distance)


def _distance_to_centroid(centroids: list[list[float]]) -> Column:
    """Compute the Euclidean distance from the sparse ``mix`` to its cluster centroid.

    Squared differences are summed separately for roots present in and absent from ``mix``.
    """
    cluster_id = F.col("cluster_id")
    centroid = array_literal(centroids, "array<array<double>>")[cluster_id]
    centroid_at_indices = F.transform("mix", lambda entry: centroid[entry["index"]])
    delta = features.difference("mix.value", centroid_at_indices)
    # Match Spark's summation order below, so the remainder is exactly zero when ``mix`` contains
    # every root in the centroid.
    squared_norms = [
        reduce(lambda acc, x: acc + x * x, values, 0.0) for values in centroids
    ]
    remaining_squared_norm = array_literal(squared_norms, "array<double>")[
        cluster_id
    ] - features.dot(centroid_at_indices, centroid_at_indices)
    return F.sqrt(
        features.dot(delta, delta) + F.greatest(remaining_squared_norm, F.lit(0.0))
    )

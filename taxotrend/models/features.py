"""Feature engineering and vector helpers for the models."""

import math
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxotrend.core.joins import join_lookup
from taxotrend.core.scratch import checkpoint, materialise
from taxotrend.functions.columns import ColumnOrName, as_column
from taxotrend.operators.sittings import ROOT_DEPTH, aggregate_mentions
from taxotrend.schemas import LEVELS

DOCUMENTS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8


def compute_root_distributions(
    facts: DataFrame, by: Sequence[str], headings: DataFrame
) -> tuple[DataFrame, int]:
    """Return each group's root code distribution, and the number of distinct roots observed.

    Only roots listed in ``headings`` are counted. Each group has a ``total_count`` and a sparse
    ``mix``: an array with the ``index`` and share (``value``) of each root present in the group.
    """
    counts = materialise(aggregate_mentions(facts, by, ROOT_DEPTH))
    listed_roots = headings.select(F.col(LEVELS[0]).alias("tid")).filter(
        F.col("tid") != ""
    )
    # The unpartitioned window is safe: it has at most one row per listed root.
    index = F.row_number().over(Window.orderBy("tid")) - 1
    roots = checkpoint(
        listed_roots.intersect(counts.select("tid").distinct()).withColumn(
            "index", index
        )
    )
    group_counts = (
        join_lookup(counts, roots, ["tid"])
        .groupBy(*by)
        .agg(
            F.sum("count").alias("total_count"),
            collect_sparse_entries("count").alias("mix"),
        )
    )
    shares = F.transform(
        "mix", lambda e: e.withField("value", e["value"] / F.col("total_count"))
    )
    return group_counts.withColumn("mix", shares), roots.count()


def collect_sparse_entries(value: ColumnOrName) -> Column:
    """Aggregate a group into an array of (``index``, ``value``) structs, sorted by index."""
    entry = F.struct("index", as_column(value).cast("double").alias("value"))
    return F.sort_array(F.collect_list(entry))


def to_sparse_vector(entries: ColumnOrName, size: int) -> Column:
    """Convert ``collect_sparse_entries`` output to a Spark ML vector without leaving the JVM."""
    entries = as_column(entries)
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": entries["index"],
        "values": entries["value"],
    }
    vector_struct = F.struct(*(column.alias(name) for name, column in fields.items()))
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def repartition_deterministically(
    documents: DataFrame, document_count: int
) -> DataFrame:
    """Repartition and sort documents by filename.

    Seeded training samples by partition and row position, so this makes a model independent of the
    input's storage layout and of the cluster size.
    """
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(document_count / DOCUMENTS_PER_PARTITION)
    )
    repartitioned = documents.repartition(
        num_partitions, "filename"
    ).sortWithinPartitions("filename")
    return checkpoint(repartitioned)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise difference ``left - right`` of two arrays of doubles."""
    return F.zip_with(left, right, lambda a, b: a - b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

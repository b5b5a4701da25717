"""Check that peak task memory stays bounded as input grows, even with a single input partition."""

import pytest
from pyspark import SparkContext

from taxotrend.core import partitions
from taxotrend.operators import documents, network
from tests.support import capture_task_metrics


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", (40_000, 40_000))
    # Higher parallelism would mask memory growth at these input sizes.
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


def measure_memory_growth(spark, operator):
    def measure_peak_memory(num_rows):
        facts = spark.range(num_rows, numPartitions=1).selectExpr(
            "'document ' || (id DIV 10) AS filename",
            "concat('A', id DIV 10 % 3, ':', pmod(hash(id), 30)) AS tid",
            "1 + id % 7 AS tot",
        )
        task_metrics = capture_task_metrics(spark, lambda: operator(facts).toArrow())
        return max(metrics.peakExecutionMemory() for metrics in task_metrics)

    return measure_peak_memory(600_000) / measure_peak_memory(39_000)


def test_community_detection_task_memory_is_bounded(spark):
    assert (
        measure_memory_growth(
            spark, lambda df: network.communities(network.build_theme_network(df))
        )
        < 1.5
    )


def test_outlier_detection_task_memory_is_bounded(spark):
    assert measure_memory_growth(spark, documents.code_outliers) < 1.5

"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from taxotrend.plans import ingest
from taxotrend.queries import inputs
from taxotrend.queries.catalogue import discover_queries
from tests.support import get_final_plan


def execute_and_get_plan(df):
    df.toArrow()
    return get_final_plan(df)


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("split_code", 0),
        ("daily_s3", 1),
        ("active_days", 2),
        ("zscores_by_house", 3),
        ("zscores_pooled", 3),
        ("top_anomalies_abs", 3),
        ("compare_scoring_variants", 3),
        ("share_based_scores", 3),
        ("robust_scores", 3),
        ("clipped_baselines", 3),
    ],
)
def test_all_levels_use_single_scan_and_expected_shuffle_count(
    spark, odd_dir, name, shuffles
):
    plan = execute_and_get_plan(discover_queries()[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("+- Exchange") == shuffles
    assert "filename" not in plan


def test_partial_aggregation_precedes_shuffle_and_explode(spark, odd_dir):
    plan = execute_and_get_plan(inputs.daily(spark, odd_dir))
    operators = re.findall("FileScan|partial_sum|Exchange|Generate", plan)
    assert operators[::-1][:3] == ["FileScan", "partial_sum", "Exchange"]


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = execute_and_get_plan(
        discover_queries()["anomaly_source_documents"](spark, odd_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_level_filter_prunes_partitions(spark, warehouse, odd_dir):
    ingest.store_daily(warehouse, inputs.facts(spark, odd_dir))
    plan = execute_and_get_plan(warehouse.daily.read().filter("level = 's2'"))
    assert re.search(r"PartitionFilters: \[[^]]*= s2", plan)


def test_skew_join_is_used_when_changes_are_too_large_to_broadcast(
    spark, warehouse, settings
):
    # Scale the AQE skew-join size thresholds down to fit this small table.
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8)
    df = df.selectExpr(
        "if(id % 3 = 0, id, 7) AS id", "sha2(string(id), 256) AS filename"
    )
    warehouse.validated.overwrite(df)
    warehouse.validated.upsert(
        spark.range(100, 1_500_000).withColumn("filename", F.lit(""))
    )
    assert "skew=true" in execute_and_get_plan(
        warehouse.validated.read().filter("filename <> ''")
    )

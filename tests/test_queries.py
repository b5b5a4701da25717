"""Check the built-in queries against their reference SQL."""

import pytest

from taxotrend.queries.catalogue import discover_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# The main jobs, plus queries whose cutoffs and tiling are only exercised at realistic data sizes.
REALISTIC_DATA_QUERIES = [
    "ingest_tag_exports",
    "build_daily_rollups",
    "detect_anomalies_by_house",
    "anomaly_summary_by_house",
    "anomaly_summary_pooled",
    "describe_numeric_columns",
    "anomaly_episodes",
    "theme_cooccurrence",
    "theme_series_correlation",
    "refresh_daily_rollups",
]
# Queries that return rows even for empty input, or that evaluate their input eagerly.
EMPTY_DATA_QUERIES = [
    "ingest_tag_exports",
    "column_profile",
    "describe_numeric_columns",
    "describe_text_columns",
    "fact_overview",
    "level_profile",
    "export_data_manifest",
    "exports_to_top_anomalies",
    "detection_run_report",
    "level_summary",
    "threshold_sweep",
    "anomaly_summary_by_house",
    "anomaly_episodes",
    "similar_sittings",
    "append_feed_to_baselines",
    "stream_leading_themes",
    "theme_centrality",
    "theme_communities",
    "expected_theme_counts",
    "predict_document_house",
    "cluster_documents",
    "unusual_sittings",
    "document_topics",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    query = QUERIES[name]
    result = query(spark, odd_dir)
    assert assert_matches_sql(result, get_reference_sql(query), odd_dir) > 0
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_final_plan(result)
    ]


@pytest.mark.parametrize("name", REALISTIC_DATA_QUERIES)
def test_query_matches_reference_sql_on_realistic_data(spark, sample_dir, name):
    query = QUERIES[name]
    assert (
        assert_matches_sql(
            query(spark, sample_dir), get_reference_sql(query), sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", EMPTY_DATA_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    expected = (
        run_sql(get_reference_sql(query), empty_dir) if get_reference_sql(query) else []
    )
    assert_same_rows(query(spark, empty_dir), expected)

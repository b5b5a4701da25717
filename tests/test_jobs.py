"""Test the batch jobs by checking their output files."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taxotrend.operators import rollup
from taxotrend.plans import data_folder, detect, ingest, publish, staged_run
from taxotrend.rules import BY_HOUSE, POOLED
from taxotrend.schemas import FACT_COLUMNS, FACTS_SCHEMA, HEADINGS_SCHEMA
from taxotrend.sources.headings import HEADING_FIELDS
from tests.support import (
    assert_same_rows,
    make_fact,
    make_df,
    read_json,
    capture_scan_locations,
    series,
    validated,
    write_csv,
)

SPIKE_FACTS = series("AA:01", [10] * 9 + [50])


@pytest.fixture
def exports_path(tmp_path):
    # The last row is a synthetic malformed line.
    rows = [
        *SPIKE_FACTS,
        make_fact("bad code", 1, id=7),
        make_fact("NULL", 2, house=None, id=8),
        ("stray text",),
    ]
    write_csv(tmp_path / "exports" / "a.csv", FACT_COLUMNS, rows)
    return str(tmp_path / "exports")


def store_without_level(spark, warehouse, level, facts=SPIKE_FACTS):
    daily_df = rollup.to_storage_schema(
        rollup.compute_daily_totals(validated(spark, facts), with_full=True)
    )
    remaining_levels = [
        name for name in warehouse.daily.partitions["level"] if name != level
    ]
    table = replace(warehouse.daily, partitions={"level": remaining_levels})
    table.overwrite(daily_df.filter(daily_df.level != level))


def test_ingest_stores_all_records_and_reports_validation_errors(
    warehouse, exports_path, tmp_path
):
    headings_path = write_csv(
        tmp_path / "headings.csv", HEADING_FIELDS, [("AA", "01"), ("AB",)]
    )
    report = ingest.ingest(
        replace(warehouse, compression="gzip"), exports_path, headings_path
    )

    assert report == read_json(warehouse.path(ingest.VALIDATION_REPORT_FILE))
    assert (report["overview"]["row_count"], report["overview"]["tot_sum"]) == (12, 143)
    assert report["rejected_lines"] == 1
    assert {c["column_name"]: c["missing_count"] for c in report["columns"]}[
        "house"
    ] == 1
    assert report["invalid_codes"] == {
        "row_count": 2,
        "examples": [
            {"id": 7, "filename": None, "tid": "bad code", "reason": "malformed"},
            {"id": 8, "filename": None, "tid": None, "reason": "missing"},
        ],
    }
    assert (report["coverage"]["matched"], report["coverage"]["unmatched"]) == (1, 2)
    assert report["coverage"]["unmatched_examples"] == ["bad code"]

    (rejected_row,) = warehouse.rejected_lines.read().collect()
    assert (Path(rejected_row.export_name).name, *rejected_row[1:]) == (
        "a.csv",
        "stray text",
        "bad_number",
    )
    part_file = next(Path(warehouse.validated.folders()[0]).glob("part-*"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "GZIP"
    partition_dirs = Path(warehouse.daily.folders()[0]).glob("level=*")
    assert [pq.read_table(path).num_rows for path in sorted(partition_dirs)] == [
        12,
        11,
        10,
        0,
        0,
        0,
    ]


def test_ingest_scans_exports_once_and_validated_table_three_times(
    spark, warehouse, exports_path, tmp_path
):
    headings_path = write_csv(tmp_path / "headings.csv", HEADING_FIELDS, [("AA",)])
    scans = capture_scan_locations(
        spark, lambda: ingest.ingest(warehouse, exports_path, headings_path)
    )
    assert [
        sum(scan.endswith(suffix) for scan in scans)
        for suffix in ("/exports", "/validated")
    ] == [1, 3]


def test_detection_reports_retained_counts_and_warns_on_empty_levels(
    spark, warehouse, caplog
):
    facts = [
        *SPIKE_FACTS,
        *series("AB:01:a", [1] * 9),
        *series("AC:01", [2] * 12),
        make_fact("AC:01", 3, house=None),
    ]
    facts += [make_fact("AC:01", -2, day=12), make_fact("AC:01", 5, year=None)]
    store_without_level(spark, warehouse, "s1", facts)
    detect.detect_anomalies(warehouse, BY_HOUSE)
    expected = [(level, 0, 0, 0, 0, 0, 0, None, 0, 0.0) for level in ("s1", "s4", "s5")]
    expected += [
        ("s2", 33, 11, 31, 3, 2, 21, 10.5, 1, 100 / 21),
        ("s3", 9, 9, 9, 1, 0, 0, None, 0, 0.0),
    ]
    assert_same_rows(detect.read_run_report(warehouse, BY_HOUSE), expected)
    assert {
        "Level s1 has no daily table",
        "Level s3 keeps none of its 1 series",
    } < set(caplog.messages)


def test_publish_folder_overwrites_previous_output(spark, tmp_path):
    for facts, root in ((SPIKE_FACTS, "AA"), ([], "AB")):
        headings_df = make_df(spark, [(1, root, *[None] * 5)], HEADINGS_SCHEMA)
        data_folder.publish_folder(
            make_df(spark, facts, FACTS_SCHEMA), headings_df, str(tmp_path)
        )
    json_stems = ["anomaly_summary", "data_manifest", "hierarchy", "tid_labels"]
    assert {path.stem for path in tmp_path.glob("[!.]*")} == {
        *data_folder.COUNT_COLUMNS,
        *json_stems,
    }
    assert [pq.read_table(path).num_rows for path in tmp_path.glob("*.parquet")] == [
        0
    ] * 12
    assert pq.read_table(tmp_path / "daily_s2.parquet").column_names == [
        "date",
        "house",
        "s1",
        "s2",
        "total_count",
    ]
    assert read_json(tmp_path / "tid_labels.json") == {"AB": None}
    assert (
        read_json(tmp_path / "anomaly_summary.json")["metadata"]["total_anomalies"] == 0
    )
    assert (
        data_folder.compute_table_stats(spark, str(tmp_path))
        .filter("row_count = 0")
        .count()
        == 12
    )


def test_stage_reruns_when_output_is_missing_or_overwritten(
    spark, warehouse, exports_path
):
    staged_run.run_stages(warehouse, exports_path)
    Path(warehouse.summary_path(BY_HOUSE)).unlink()
    assert staged_run.run_stages(warehouse, exports_path) == ["summarise"]
    ingest.store_validated(
        warehouse, make_df(spark, series("ZZ", [1] * 9 + [9]), FACTS_SCHEMA)
    )
    assert staged_run.run_stages(warehouse, exports_path) == list(staged_run.STAGES)
    anomalous_days = read_json(warehouse.summary_path(BY_HOUSE))[
        "top_50_most_anomalous_days"
    ]
    assert [day["tid"] for day in anomalous_days] == ["AA", "AA:01"]


def test_ingest_writes_nothing_when_headings_file_is_missing(
    warehouse, exports_path, tmp_path
):
    with pytest.raises(FileNotFoundError, match="Headings"):
        ingest.ingest(warehouse, exports_path, str(tmp_path / "absent.csv"))
    assert not Path(warehouse.root).exists()


def test_each_detection_rule_publishes_separate_summary(spark, warehouse):
    store_without_level(spark, warehouse, "s1")
    house_summary = detect.detect_anomalies(warehouse, BY_HOUSE)
    pooled_summary = detect.detect_anomalies(warehouse, POOLED)
    assert house_summary == read_json(warehouse.summary_path(BY_HOUSE))
    assert warehouse.scores(BY_HOUSE).version() == 1

    z_score = pytest.approx(2.84605)
    spike_day = {
        "date": "2001-01-10",
        "house": "Upper",
        "level": "s2",
        "tid": "AA:01",
        "count": 50,
    }
    assert house_summary["metadata"].pop("generated_at")
    assert house_summary == {
        "metadata": {
            "z_threshold": 2.0,
            "min_observations": 10,
            "total_anomalies": 1,
            "unique_tids_with_anomalies": 1,
            "unique_dates_with_anomalies": 1,
        },
        "top_50_most_anomalous_days": [
            spike_day | {"mean": 14.0, "z_score": z_score, "abs_z_score": z_score}
        ],
        "top_50_tids_by_anomaly_count": [{"tid": "s2:AA:01", "anomaly_count": 1}],
        "top_50_dates_by_anomaly_count": [{"date": "2001-01-10", "anomaly_count": 1}],
        "date_ranges_with_most_anomalies": [
            {
                "center_date": "2001-01-10",
                "anomaly_count_7day_window": 1,
                "anomaly_count_single_day": 1,
            }
        ],
    }
    assert pooled_summary["parameters"] == {"min_occurrences": 2, "z_threshold": 2.0}
    assert pooled_summary["by_level"]["s1"]["total_observations"] == 0
    assert pooled_summary["by_level"]["s2"]["anomaly_rate"] == "10.00%"
    assert pooled_summary["top_anomalous_days"] == [
        spike_day | {"mean_count": 14.0, "z_score": z_score}
    ]
    assert pooled_summary["date_ranges_with_most_anomalies"] == [
        {"week_start": "2001-01-08", "week_end": "2001-01-14", "anomaly_count": 1}
    ]


@pytest.mark.parametrize("rule", [BY_HOUSE, POOLED])
def test_rerun_without_anomalies_writes_empty_summary_lists(spark, warehouse, rule):
    ingest.store_daily(warehouse, validated(spark, SPIKE_FACTS))
    detect.detect_anomalies(warehouse, rule)
    detect.detect_anomalies(warehouse, replace(rule, z_threshold=3))
    summary_lists = [
        v
        for v in read_json(warehouse.summary_path(rule)).values()
        if isinstance(v, list)
    ]
    assert len(summary_lists) >= 3 and not any(summary_lists)
    assert_same_rows(
        warehouse.scores(rule).read().groupBy("is_anomaly").count(), [(False, 20)]
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    warehouse, exports_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(detect, "store_scores", raise_interrupted)
        staged_run.run_stages(warehouse, exports_path)
    with pytest.raises(ValueError, match="needs stage score"):
        staged_run.run_stages(warehouse, exports_path, only="summarise")
    assert staged_run.run_stages(warehouse, exports_path) == ["score", "summarise"]
    assert (
        read_json(warehouse.summary_path(BY_HOUSE))["metadata"]["total_anomalies"] == 2
    )
    assert staged_run.run_stages(warehouse, exports_path) == []

    stricter_rule = replace(BY_HOUSE, z_threshold=3)
    assert staged_run.run_stages(
        warehouse, exports_path, stricter_rule, only="score"
    ) == ["score"]
    assert staged_run.run_stages(warehouse, exports_path, stricter_rule) == [
        "summarise"
    ]

    write_csv(Path(exports_path, "b.csv"), FACT_COLUMNS, series("AB", [1] * 9 + [9]))
    assert staged_run.run_stages(warehouse, exports_path) == list(staged_run.STAGES)
    assert (
        read_json(warehouse.summary_path(BY_HOUSE))["metadata"]["total_anomalies"] == 3
    )


def test_hierarchy_and_labels_are_published_as_plain_json(spark, warehouse):
    label = ' "a" \\ é𝔸\n'
    rows = [
        (1, "AA", None, None, None, None, label),
        (2, "AA", "02", "a", None, None, ""),
        (3, "AA", "01", None, None, None, None),
        (4, "AA0", None, None, None, None, "Sorts between"),
    ]
    publish.publish_labels(
        warehouse, make_df(spark, [(1, "OLD", *[None] * 5)], HEADINGS_SCHEMA)
    )
    publish.publish_labels(warehouse, make_df(spark, rows, HEADINGS_SCHEMA))
    assert (
        publish.publish_hierarchy(warehouse, make_df(spark, rows, HEADINGS_SCHEMA)) == 3
    )

    expected_labels = {"AA": label, "AA0": "Sorts between", "AA01": None, "AA02a": ""}
    assert read_json(warehouse.path(publish.LABELS_FILE)) == expected_labels
    expected_children = {
        "01": {"label": None, "children": {}},
        "02": {"label": None, "children": {"a": {"label": "", "children": {}}}},
    }
    assert read_json(warehouse.path(publish.HIERARCHY_FILE)) == {
        "AA": {"label": label, "children": expected_children},
        "AA0": {"label": "Sorts between", "children": {}},
    }


def test_hierarchy_written_by_multiple_tasks_is_single_json_document(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [
        (n, "AA", f"{n // 10}", f"{n % 10}", None, None, f"{n}") for n in range(100)
    ]
    publish.publish_hierarchy(warehouse, make_df(spark, rows, HEADINGS_SCHEMA))
    s2_nodes = read_json(warehouse.path(publish.HIERARCHY_FILE))["AA"][
        "children"
    ].values()
    leaf_labels = [
        leaf["label"] for node in s2_nodes for leaf in node["children"].values()
    ]
    assert leaf_labels == [f"{n}" for n in range(100)]

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from taxotrend import cli
from taxotrend.rules import POOLED
from taxotrend.schemas import FACT_COLUMNS, FEED_SCHEMA
from taxotrend.sources.headings import HEADING_FIELDS
from tests.support import (
    make_arrow_table,
    make_fact,
    read_json,
    series,
    write_csv,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args], spark) == status
        return capsys.readouterr()

    return run_command


def test_builds_publishes_and_updates_warehouse(run, warehouse, tmp_path):
    exports_path = write_csv(
        tmp_path / "facts.csv", FACT_COLUMNS, series("AA", [1, 1, 1, 9])
    )
    headings_path = write_csv(
        tmp_path / "headings.csv", HEADING_FIELDS, [("AA", *[""] * 4, "First")]
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    feed_row = (*make_fact("AA", -8, day=4), datetime(2001, 2, 1))
    pq.write_table(make_arrow_table([feed_row], FEED_SCHEMA), feed_dir / "0.parquet")
    root = warehouse.root

    report = json.loads(
        run("ingest", root, "--exports", exports_path, "--headings", headings_path).out
    )
    assert report["coverage"]["matched_pct"] == 100
    rule_args = ["--variant", "pooled", "--min-observations", 4, "--threshold", 1.2]
    assert (
        len(json.loads(run("detect", root, *rule_args).out)["top_anomalous_days"]) == 1
    )
    export_output = run(
        "export", root, "--output", tmp_path / "plain", "--variant", "pooled"
    ).out
    assert len(export_output.split()) == 11
    scores = pq.read_table(tmp_path / "plain" / "anomalies_s1.parquet")
    assert scores.column_names[:5] == ["date", "house", "s1", "count", "mean_count"]
    run("hierarchy", root, "--headings", headings_path)
    assert read_json(warehouse.path("tid_labels.json")) == {"AA": "First"}
    run("charts", root)
    assert warehouse.theme_series.read().first().points[-1].running_total == 12
    assert json.loads(run("manifest", root).out)["missing_tables"] == []

    run("update", root, "--feed", feed_dir)
    assert read_json(warehouse.summary_path(POOLED))["top_anomalous_days"] == []
    compaction_report = json.loads(run("compact", warehouse.daily.path).out)
    assert (
        pq.read_table(f"{compaction_report['snapshot']}/level=s1")[
            "total_count"
        ].to_pylist()
        == [1] * 4
    )
    assert compaction_report["snapshot"] == warehouse.daily.path
    run("stream", root, "quality", "--input", feed_dir, "--headings", headings_path)
    preview = run(
        "preview", warehouse.path("live/quality"), "--order", "hour_start"
    ).out
    assert "2001-02-01 00:00:00" in preview and "p50" in preview


def test_parquet_readers_see_only_latest_run(run, spark, warehouse, tmp_path):
    headings_path = write_csv(tmp_path / "headings.csv", HEADING_FIELDS, [("AA",)])
    for code in ("AA:01", "AB"):
        exports_path = write_csv(
            tmp_path / f"{code[:2]}.csv", FACT_COLUMNS, series(code, [1] * 10)
        )
        run(
            "ingest",
            warehouse.root,
            "--exports",
            exports_path,
            "--headings",
            headings_path,
        )
        run("detect", warehouse.root)
        run("export", warehouse.root, "--output", warehouse.path("plain"))
    row_counts = {
        "validated": 10,
        "daily": 20,
        "by_house/scores": 10,
        "plain/anomalies_s1.parquet": 10,
        "plain/daily_s2.parquet": 0,
    }
    for name, row_count in row_counts.items():
        path = warehouse.path(name)
        for table in (pq.read_table(path), spark.read.parquet(path).toArrow()):
            assert table["s1"].to_pylist() == ["AB"] * row_count


def test_loading_reordered_columns_requires_by_header_flag(run, warehouse, tmp_path):
    row = make_fact("AA", 7, day=5, filename="a")
    exports_path = write_csv(tmp_path / "reversed.csv", FACT_COLUMNS[::-1], [row[::-1]])
    assert (
        "reversed.csv"
        in run("load", warehouse.root, "--exports", exports_path, status=1).err
    )
    run("load", warehouse.root, "--exports", exports_path, "--by-header")
    run("catalogue", warehouse.root)
    (document,) = warehouse.catalogue.read().collect()
    assert (document.date.day, document.total_count) == (5, 7)


def test_applies_corrections_and_builds_charts_from_external_archive(
    run, warehouse, tmp_path
):
    noon = datetime(2001, 2, 1, 12)
    write_tables(
        tmp_path,
        tag_counts=[
            make_fact("AA", 1),
            make_fact("AA", 2, id=1),
            make_fact("AA", 4, id=2),
        ],
        tag_corrections=[
            (1, noon, False, *make_fact("AA", 8, id=1)),
            (2, noon, True, *make_fact(None, None, id=2)),
        ],
        tag_feed=[(*make_fact("AA", 16), noon)] * 2,
    )
    common_args = [warehouse.root, "--archive", tmp_path / "tag_counts.parquet"]
    corrections_path = tmp_path / "tag_corrections.parquet"
    feed_path = tmp_path / "tag_feed.parquet"
    run("rollup", *common_args)
    run("update", *common_args, "--corrections", corrections_path, "--feed", feed_path)
    run("charts", *common_args)
    assert warehouse.theme_series.read().first().points[0].running_total == 25
    assert warehouse.periods.read().select("total_count").distinct().collect() == [
        (25,)
    ]


def test_missing_input_reports_error_without_traceback(run, warehouse):
    assert "Stored table not found" in run("detect", warehouse.root, status=1).err
    assert (
        "absent.csv"
        in run("run", warehouse.root, "--exports", "absent.csv", status=1).err
    )


def test_lists_and_runs_built_in_queries(run, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "level_profile: How many" in capsys.readouterr().out
    run("query", "level_profile", odd_dir, "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 5

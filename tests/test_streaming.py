"""Check that streaming jobs match batch results despite out-of-order input and mid-run failures."""

import random
from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from taxotrend.plans import detect, ingest
from taxotrend.queries import inputs, streams
from taxotrend.rules import BY_HOUSE
from taxotrend.schemas import CORRECTIONS_SCHEMA, FACT_COLUMNS, FEED_SCHEMA
from taxotrend.sources.exports import stream_export_lines
from taxotrend.sources.tables import stream_parquet, stream_table
from taxotrend.sources.versioned import VersionedTable
from taxotrend.streaming import deliveries, exports, totals
from taxotrend.streaming.runner import await_all
from taxotrend.streaming.tables import get_live_table
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_fact,
    to_sorted_rows,
    run_sql,
    series,
    validated,
    write_csv,
)

NOON = datetime(2001, 6, 1, 12)

JOBS = {
    "facts": (deliveries.start_fact_store, streams.STREAM_STORE_FEED_SQL),
    "quality": (deliveries.start_quality_report, streams.STREAM_FEED_QUALITY_SQL),
    "transfers": (deliveries.start_transfers, streams.STREAM_DOCUMENT_TRANSFERS_SQL),
    "corrections": (
        deliveries.start_latest_corrections,
        streams.STREAM_APPLY_CORRECTIONS_SQL,
    ),
    "daily": (totals.start_daily_totals, streams.STREAM_DAILY_ROLLUPS_SQL),
    "alerts": (totals.start_alerts, streams.STREAM_ANOMALY_ALERTS_SQL),
    "running_baselines": (
        totals.start_running_baselines,
        streams.STREAM_RUNNING_BASELINES_SQL,
    ),
    "leading_themes": (totals.start_leading_themes, streams.STREAM_LEADING_THEMES_SQL),
}


class FileStreamHarness:
    """Write Parquet input files and run a streaming job over them, one file per micro-batch."""

    def __init__(self, folder, warehouse, start, schema=FEED_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.warehouse = warehouse
        self.start = start
        self.schema = schema

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )

    def run(self):
        stream = stream_parquet(self.warehouse.spark, str(self.folder), self.schema, 1)
        self.start(stream, self.warehouse).awaitTermination()


def store_baselines(warehouse, facts):
    ingest.store_daily(warehouse, facts)
    detect.store_baselines(warehouse, [BY_HOUSE])


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_reordering_and_restart(
    spark, warehouse, odd_dir, tmp_path, monkeypatch, name
):
    start_job, sql = JOBS[name]
    rows, schema = odd_tables.feed(), FEED_SCHEMA
    if name == "corrections":
        rows = odd_tables.corrections()
        schema = CORRECTIONS_SCHEMA
    if name == "quality":
        start_job = partial(start_job, headings=inputs.headings(spark, odd_dir))
    if name == "alerts":
        store_baselines(warehouse, inputs.facts(spark, odd_dir))
    random.Random(0).shuffle(rows)
    harness = FileStreamHarness(tmp_path / "inbox", warehouse, start_job, schema)

    original_upsert = VersionedTable.upsert

    def fail_after_second_upsert(table, *args):
        original_upsert(table, *args)
        if table.version() == 2:
            raise InterruptedError("halted")

    harness.deliver(rows[10::2])
    harness.deliver(rows[11::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="halted"
    ):
        patch.setattr(VersionedTable, "upsert", fail_after_second_upsert)
        harness.run()
    harness.deliver(rows[:10])
    harness.run()

    expected = run_sql(sql, odd_dir)
    assert_same_rows(
        get_live_table(warehouse, name).read().select(*expected.column_names), expected
    )


def test_alert_is_cleared_when_remaining_sitting_rows_arrive(
    spark, warehouse, tmp_path
):
    store_baselines(warehouse, validated(spark, series("AA", [10] * 10)))
    harness = FileStreamHarness(tmp_path / "inbox", warehouse, totals.start_alerts)
    for count, expected in ((2, [(2, -8.0)]), (7, [])):
        harness.deliver(
            [
                (*make_fact("AA", count, day=20, year=year), NOON)
                for year in (2001, None)
            ]
        )
        harness.run()
        assert_same_rows(
            get_live_table(warehouse, "alerts").read().select("count", "z_score"),
            expected,
        )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, odd_dir
):
    query = deliveries.start_frequent_codes(
        stream_table(spark, odd_dir, "tag_feed"), warehouse
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_fails_when_totals_are_ahead_of_checkpoint(spark, warehouse, tmp_path):
    get_live_table(warehouse, "leading_themes_totals").overwrite(
        spark.range(1), {"batches": 5}
    )
    harness = FileStreamHarness(
        tmp_path / "inbox", warehouse, totals.start_leading_themes
    )
    harness.deliver([(*make_fact("AA:01", 1), NOON)])
    with pytest.raises(StreamingQueryException, match="kept or discarded together"):
        harness.run()


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(
    warehouse, tmp_path
):
    # AA accounts for exactly 0.5% of its house's rows, and AB for just under 0.4%.
    counts = Counter({"AA": 200, "AB": 159, "AC": 13_000})
    counts |= Counter(f"rare:{n}" for n in range(40_000 - counts.total()))
    rows = [(*make_fact(code, None), NOON) for code in counts.elements()]
    rows += [
        (*make_fact(c, 1, house=h), NOON)
        for c in ("AD", "", "NULL")
        for h in ("Lower", None)
    ]
    random.Random(0).shuffle(rows)
    harness = FileStreamHarness(
        tmp_path / "inbox", warehouse, deliveries.start_frequent_codes
    )
    for batch_index in range(2):
        harness.deliver(rows[batch_index::2])
        harness.run()

    df = get_live_table(warehouse, "frequent_codes").read()
    result = (
        df.select("house", "house_rows", F.inline("codes")).orderBy("tid").collect()
    )
    assert result == [
        ("Upper", 40_000, "AA", pytest.approx(200, abs=40)),
        ("Upper", 40_000, "AC", pytest.approx(13_000, abs=40)),
        ("Lower", 1, "AD", 1),
    ]


def test_frequent_code_estimates_are_within_error_bounds(spark, data_dir):
    query = """SELECT house, tid, count(*), (sum(count(*)) OVER (PARTITION BY house))::BIGINT
        FROM tag_feed WHERE house IS NOT NULL AND tid NOT IN ('', 'NULL') GROUP BY house, tid"""
    exact = {row[:2]: row[2:] for row in to_sorted_rows(run_sql(query, data_dir))}
    approx = {
        row[:2]: row[2:]
        for row in to_sorted_rows(streams.approx_frequent_codes(spark, data_dir))
    }
    assert all(
        key in approx for key, (count, total) in exact.items() if count >= 0.005 * total
    )
    for key, (estimate, house_rows) in approx.items():
        count, total = exact[key]
        assert house_rows == total and count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


def test_exports_are_ingested_exactly_once_across_restarts(spark, warehouse, tmp_path):
    folder = tmp_path / "exports"
    for file_index, code in enumerate(["AA:01", "aa"]):
        # The last row is a deliberately malformed CSV record.
        rows = [make_fact(code, 1), make_fact(code, 1), (f"stray {file_index}",)]
        write_csv(folder / f"{file_index}.csv", FACT_COLUMNS, rows)
        await_all(
            exports.start_export_ingest(
                stream_export_lines(spark, str(folder)), warehouse
            )
        )

    ingested = exports.read_ingested(warehouse).select("tid", "s2", "code_status")
    assert_same_rows(
        ingested, [("AA:01", "01", "valid"), ("aa", None, "malformed")] * 2
    )
    rejected = exports.read_ingested(warehouse, exports.REJECTED_LINES_TABLE).select(
        "line_text"
    )
    assert_same_rows(rejected, [("stray 0",), ("stray 1",)])

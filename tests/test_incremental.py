"""Test that incremental refreshes produce the same tables as a full rebuild."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from taxotrend.plans import detect, incremental, ingest
from taxotrend.rules import BY_HOUSE, POOLED
from taxotrend.schemas import (
    CORRECTIONS_SCHEMA,
    FACTS_SCHEMA,
    FEED_SCHEMA,
    HEADINGS_SCHEMA,
)
from taxotrend.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_fact,
    make_df,
    read_json,
    series,
    validated,
)

NOON = datetime(2001, 6, 1, 12)


def build(warehouse, facts_df):
    ingest.store_validated(warehouse, facts_df)
    ingest.build_daily(warehouse)
    return warehouse


def read_root_totals(warehouse):
    return warehouse.daily.read().filter("level = 's1'").select("tid", "total_count")


def test_refresh_after_corrections_matches_full_rebuild(spark, warehouse, odd_dir):
    def store_derived_tables(target):
        detect.store_baselines(target)
        detect.store_scores(target, POOLED)

    store_derived_tables(build(warehouse, read_table(spark, odd_dir, "tag_counts")))
    incremental.merge_corrections(
        warehouse, read_table(spark, odd_dir, "tag_corrections")
    )
    incremental.refresh(warehouse)

    rebuilt = build(
        replace(warehouse, root=warehouse.path("rebuilt")), warehouse.validated.read()
    )
    store_derived_tables(rebuilt)
    assert_same_rows(warehouse.daily.read(), rebuilt.daily.read())
    assert_same_rows(warehouse.baselines.read(), rebuilt.baselines.read())
    assert_same_rows(warehouse.scores(POOLED).read(), rebuilt.scores(POOLED).read())


def test_replayed_and_stale_corrections_are_ignored(spark, warehouse):
    facts = [
        make_fact("AA", 1, id=1),
        make_fact("AA", 1, id=1),
        make_fact("AB", 0, id=2),
        make_fact("AC", 4),
    ]
    corrections = [
        (3, NOON, False, *make_fact("AD", 5, id=1)),
        (2, NOON, False, *make_fact("AE", 6, id=1)),
        (4, datetime(2001, 5, 1), True, *make_fact(None, None, id=1)),
        (5, NOON, True, *make_fact(None, None, id=2)),
        (6, NOON, True, *make_fact(None, None, id=99)),
    ]
    build(warehouse, make_df(spark, facts, FACTS_SCHEMA))
    for batch in (corrections, corrections, corrections[1:3]):
        incremental.merge_corrections(
            warehouse, make_df(spark, batch, CORRECTIONS_SCHEMA), compact=False
        )
        incremental.refresh_daily(warehouse)
        assert_same_rows(read_root_totals(warehouse), [("AC", 4), ("AD", 5)])


def test_correct_totals_applies_growing_log_without_modifying_archive(spark, warehouse):
    archive_df = validated(
        spark, [make_fact("AA", 1, id=1), make_fact("AA", 1, id=1), make_fact("AB", 4)]
    )
    corrections = [
        (1, NOON, True, *make_fact(None, None, id=1)),
        (2, NOON, False, *make_fact("AC", None, id=2)),
        (3, NOON, False, *make_fact("AB", 5, id=1)),
        (4, NOON, True, *make_fact("AC", 7, id=2)),
    ]
    ingest.store_daily(warehouse, archive_df)
    for num_entries, expected in (
        (2, [("AB", 4), ("AC", 0)]),
        (4, [("AB", 9)]),
        (4, [("AB", 9)]),
    ):
        incremental.correct_totals(
            warehouse,
            archive_df,
            make_df(spark, corrections[:num_entries], CORRECTIONS_SCHEMA),
        )
        assert_same_rows(read_root_totals(warehouse), expected)


def test_day_total_dropping_to_zero_rescores_unchanged_series(spark, warehouse):
    facts = [
        *series("AA", [0] + [9] * 9),
        make_fact("AB", 1, id=1),
        *series("AC", [5] * 12)[1:],
    ]
    rule = replace(BY_HOUSE, z_threshold=2.5)
    detect.store_scores(build(warehouse, make_df(spark, facts, FACTS_SCHEMA)), rule)
    deletion_df = make_df(
        spark, [(1, NOON, True, *make_fact(None, None, id=1))], CORRECTIONS_SCHEMA
    )
    incremental.merge_corrections(warehouse, deletion_df)
    incremental.refresh(warehouse)

    scores_table = warehouse.scores(rule)
    assert_same_rows(scores_table.read().groupBy("tid").count(), [("AC", 11)])
    removed_df, _ = scores_table.difference(since=1)
    assert_same_rows(removed_df.groupBy("tid").count(), [("AA", 10)])
    assert read_json(warehouse.summary_path(rule))["metadata"]["z_threshold"] == 2.5


def test_single_row_correction_writes_and_checkpoints_only_affected_rows(
    spark, warehouse, monkeypatch
):
    facts = [row for n in range(30) for row in series(f"A{n}", range(1, 13))] + [
        make_fact("A0", 1, id=1)
    ]
    detect.store_scores(build(warehouse, make_df(spark, facts, FACTS_SCHEMA)), BY_HOUSE)
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    incremental.merge_corrections(
        warehouse,
        make_df(
            spark, [(1, NOON, False, *make_fact("A0", 99, id=1))], CORRECTIONS_SCHEMA
        ),
    )
    incremental.refresh_daily(warehouse)
    incremental.refresh_scores(warehouse)

    # Only one series is rescored: 12 daily rows plus one tombstone for its old rows.
    for table, expected_row_count in (
        (warehouse.validated, 1),
        (warehouse.daily, 2),
        (warehouse.scores(BY_HOUSE), 13),
    ):
        base_dir, delta_dir = table.folders()
        assert (base_dir, pq.read_table(delta_dir).num_rows) == (
            table.path,
            expected_row_count,
        )
    assert max(df.count() for df in checkpointed_dfs) <= 12


def test_baselines_reflect_day_totals_across_incremental_loads(spark, warehouse):
    ingest.store_daily(warehouse, validated(spark, series("AA", [1, 2, 3])))
    detect.store_baselines(warehouse, [BY_HOUSE])
    for count, expected_observations in ((-2, 2), (5, 3)):
        incremental.append_feed(
            warehouse,
            make_df(spark, [(*make_fact("AB", count, day=2), NOON)], FEED_SCHEMA),
        )
        incremental.refresh_baselines(warehouse)
        assert (
            warehouse.baselines.read().filter("tid = 'AA'").first().observation_count
            == expected_observations
        )


def test_refresh_rebuilds_tables_after_source_overwrite(spark, warehouse):
    detect.store_baselines(
        build(warehouse, make_df(spark, [make_fact("AA", 1)], FACTS_SCHEMA)), [POOLED]
    )
    incremental.append_feed(
        warehouse, make_df(spark, [(*make_fact("AB", 2), NOON)], FEED_SCHEMA)
    )
    ingest.store_validated(
        warehouse, make_df(spark, [make_fact("AC", 3)], FACTS_SCHEMA)
    )
    incremental.refresh(warehouse)
    assert_same_rows(
        warehouse.baselines.read().select("tid", "mean"), [("AB", 2.0), ("AC", 3.0)]
    )


def test_retrying_interrupted_load_is_idempotent(spark, warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    def append_facts(*facts):
        incremental.append_feed(
            warehouse, make_df(spark, [(*fact, NOON) for fact in facts], FEED_SCHEMA)
        )

    first_fact = make_fact("AA", 1)
    second_fact = make_fact("AA", 10, id=2)
    ingest.store_daily(warehouse, validated(spark, [first_fact, first_fact]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "add_totals", raise_interrupted)
        append_facts(first_fact, first_fact)
    append_facts(first_fact, first_fact)
    append_facts(first_fact, second_fact)
    assert_same_rows(read_root_totals(warehouse), [("AA", 13)])


def test_refresh_daily_rejects_totals_not_built_from_validated_table(spark, warehouse):
    ingest.store_daily(warehouse, validated(spark, [make_fact("AA", 1)]))
    ingest.store_validated(
        warehouse, make_df(spark, [make_fact("AA", 1)], FACTS_SCHEMA)
    )
    with pytest.raises(ValueError, match="rebuild"):
        incremental.refresh_daily(warehouse)


@pytest.mark.parametrize(
    ("hours", "sizes"), [([0, 1, 2, 3, 6], [2, 2, 1]), ([5, 5], [0, 0, 2])]
)
def test_split_by_arrival_assigns_each_record_to_one_batch(spark, hours, sizes):
    feed_df = make_df(
        spark,
        [(*make_fact("AA", 1), NOON.replace(hour=hour)) for hour in hours],
        FEED_SCHEMA,
    )
    assert [
        batch_df.count() for batch_df in incremental.split_by_arrival(feed_df, 3)
    ] == sizes


def test_retired_codes_are_soft_deleted_and_can_be_reactivated(spark, warehouse):
    def merge_labels(**labels):
        rows = [
            (n, code, *[None] * 4, label)
            for n, (code, label) in enumerate(labels.items())
        ]
        changes_df = incremental.merge_edition(
            warehouse, make_df(spark, rows, HEADINGS_SCHEMA)
        )
        return dict(changes_df.select("tid", "status").collect())

    merge_labels(AA="kept", AB="old", AC="")
    assert merge_labels(AA="renamed", AC=None) == {
        "AA": "relabelled",
        "AB": "retired",
        "AC": "unchanged",
    }
    assert merge_labels(AA="renamed", AC=None) == {"AA": "unchanged", "AC": "unchanged"}
    expected = [("AA", "renamed", False), ("AB", "old", True), ("AC", None, False)]
    assert_same_rows(warehouse.lookup.read(), expected)
    assert merge_labels(AA="renamed", AB="back", AC=None)["AB"] == "added"

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taxotrend.core import files, scratch
from taxotrend.sources import versioned
from taxotrend.sources.versioned import REMOVED, VersionedTable
from tests.support import assert_same_rows, get_final_plan, make_df

ROW_SCHEMA = "key string, value int"
CHANGES_SCHEMA = f"{ROW_SCHEMA}, {REMOVED} boolean"
INITIAL_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("example", ["key"])
    table.overwrite(make_df(spark, INITIAL_ROWS, ROW_SCHEMA), {"source": 1})
    return table


def test_upsert_replaces_inserts_and_deletes_all_rows_by_key(spark, table):
    table.upsert(
        make_df(
            spark, [("a", 6, False), (None, 0, True), ("c", 7, False)], CHANGES_SCHEMA
        )
    )
    table.upsert(
        make_df(spark, [("c", 8), ("c", 9), (None, 10)], ROW_SCHEMA), {"batch": 2}
    )
    expected = [("a", 6), ("b", 3), ("", 5), ("c", 8), ("c", 9), (None, 10)]
    assert_same_rows(VersionedTable.open(spark, table.path).read(), expected)
    assert_same_rows(table.read(version=1), INITIAL_ROWS)
    lookup_keys = make_df(spark, [("a",), ("c",), ("c",), (None,)], "key string")
    assert_same_rows(
        table.read(matching=lookup_keys), [("a", 6), ("c", 8), ("c", 9), (None, 10)]
    )
    assert table.marks() == {"source": 1, "batch": 2}


def test_compaction_preserves_version_diff(spark, table):
    table.upsert(make_df(spark, [("a", 6, False), ("c", 7, False)], CHANGES_SCHEMA))
    table.upsert(make_df(spark, [("b", 0, True), ("c", 8, False)], CHANGES_SCHEMA))
    table.compact()
    (snapshot,) = table.folders()
    assert_same_rows(pq.read_table(snapshot), [("a", 6), (None, 4), ("", 5), ("c", 8)])

    removed_df, added_df = table.difference(since=1)
    assert_same_rows(removed_df, [("a", 1), ("a", 2), ("b", 3)])
    assert_same_rows(added_df, [("a", 6), ("c", 8)])
    assert all(df.isEmpty() for df in table.difference(since=table.version()))


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    large_df = (
        spark.range(20_000)
        .select(F.col("id").cast("string"), F.lit(0))
        .toDF("key", "value")
    )
    table.overwrite(large_df)
    (snapshot,) = table.folders()
    for step in range(5):
        table.upsert(
            make_df(spark, [(f"{step}", 0, True), ("9", step, False)], CHANGES_SCHEMA)
        )
        assert len(table.folders()) <= 3 and table.folders()[0] == snapshot
    assert_same_rows(table.read().groupBy("value").count(), [(0, 19_994), (4, 1)])

    for value in (1, 2):
        table.upsert(large_df.withColumn("value", F.lit(value)))
    assert snapshot not in table.folders()
    assert_same_rows(table.read().groupBy("value").count(), [(2, 20_000)])


def test_merge_on_read_scans_snapshot_once(spark, table):
    table.upsert(make_df(spark, [("a", 6)], ROW_SCHEMA))
    df = table.read()
    df.collect()
    assert get_final_plan(df).count("FileScan") == 3


def test_overwrite_replaces_all_rows_marks_and_files(spark, table):
    table.upsert(make_df(spark, [("a", 6)], ROW_SCHEMA))
    assert_same_rows(pq.read_table(table.path), INITIAL_ROWS)
    build_id = table.build()
    table.overwrite(make_df(spark, [("z", 0)], ROW_SCHEMA))
    for result in (
        table.read(),
        spark.read.parquet(table.path),
        pq.read_table(table.path),
    ):
        assert_same_rows(result, [("z", 0)])
    assert len(list(Path(table.path).parent.rglob("*.parquet"))) == 1
    assert table.marks() == {} and table.build() != build_id
    with pytest.raises(ValueError, match="has been replaced"):
        table.difference(since=2)


def test_flatten_exposes_changes_to_parquet_readers_and_drops_history(spark, table):
    table.upsert(make_df(spark, [("a", 6, False), ("b", 0, True)], CHANGES_SCHEMA))
    build_id = table.build()
    table.flatten()
    assert_same_rows(pq.read_table(table.path), [("a", 6), (None, 4), ("", 5)])
    assert not Path(table.path, "_history").exists()
    assert (table.build(), table.marks(), table.remembers(1)) == (
        build_id,
        {"source": 1},
        False,
    )

    table.upsert(make_df(spark, [("a", 7)], ROW_SCHEMA))
    removed_df, added_df = table.difference(since=2)
    assert_same_rows(removed_df, [("a", 6)])
    assert_same_rows(added_df, [("a", 7)])


def test_failure_while_replacing_table_directory_preserves_new_rows(
    spark, table, monkeypatch
):
    original_write = VersionedTable._write

    def fail_on_table_dir_write(self, df, name, *partitions):
        failing_df = df.withColumn("value", F.raise_error("stopped").cast("int"))
        return original_write(
            self, failing_df if name == "example" else df, name, *partitions
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedTable, "_write", fail_on_table_dir_write)
        table.overwrite(make_df(spark, [("z", 0)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("z", 0)])
    table.flatten()
    assert_same_rows(pq.read_table(table.path), [("z", 0)])


def test_overwrite_refuses_to_replace_unmanaged_files(spark, warehouse):
    files.write_text(spark, warehouse.path("feed/notes.txt"), "keep")
    with pytest.raises(ValueError, match="not this table's"):
        warehouse.feed.overwrite(spark.range(1))
    assert Path(warehouse.path("feed/notes.txt")).read_text() == "keep"


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch.ScratchTable(spark.range(3).repartition(1)) as df:
        (file_path,) = df.inputFiles()
        assert df.count() == 3
    assert not files.exists(spark, file_path)


@pytest.mark.parametrize("write", [VersionedTable.overwrite, VersionedTable.upsert])
def test_failed_write_preserves_previous_version(spark, table, write):
    value = F.when(F.col("id") < 7, 1).otherwise(F.raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        write(
            table, spark.range(8).select(F.lit("a").alias("key"), value.alias("value"))
        )
    assert_same_rows(table.read(), INITIAL_ROWS)
    write(table, make_df(spark, [("a", 0)], ROW_SCHEMA))
    assert_same_rows(table.read().filter("key = 'a'"), [("a", 0)])


def test_partitions_are_individually_readable_even_if_empty(spark, warehouse):
    table = warehouse.table("levels", level=["s1", "s2"])
    table.overwrite(make_df(spark, [("s1", 1)], "level string, value int"))
    (snapshot,) = table.folders()
    assert pq.read_table(f"{snapshot}/level=s1").to_pydict() == {"value": [1]}
    assert pq.read_table(f"{snapshot}/level=s2").to_pydict() == {"value": []}
    assert_same_rows(table.read(), [("s1", 1)])


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="daily"):
        warehouse.daily.read()


def test_write_text_overwrites_unless_replace_is_false(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.txt")
    files.write_text(spark, path, "first")
    files.write_text(spark, path, "é𝔸")
    with pytest.raises(Exception, match="already exists"):
        files.write_text(spark, path, "third", replace=False)
    assert (
        files.read_text(spark, path) == Path(path).read_text(encoding="utf-8") == "é𝔸"
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file_path,) = scratch.materialise(spark.range(3).coalesce(1)).inputFiles()
    assert Path(file_path).is_relative_to(spark.sparkContext.getCheckpointDir())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

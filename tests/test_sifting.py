"""Check that shuffle size scales with the changes, not the table, when they cannot be broadcast."""

from taxotrend.sources import versioned
from tests.support import assert_same_rows, make_df, measure_shuffle_bytes

ROW_SCHEMA = "id long, filename string"


def test_unchanged_rows_are_read_without_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr(versioned, "join_strategy", lambda _: "merge")
    base_rows = [(n, f"old {n}") for n in (*range(100_000), 1, 500, None, None)]
    first_batch = [(n, "first") for n in (*range(-500, 100_000, 500), None)]
    second_batch = [(500, "second", False), (1_000, None, True), (3, None, True)]
    table = warehouse.validated
    table.overwrite(make_df(spark, base_rows, ROW_SCHEMA))
    table.upsert(make_df(spark, first_batch, ROW_SCHEMA))
    table.upsert(
        make_df(spark, second_batch, f"{ROW_SCHEMA}, {versioned.REMOVED} boolean")
    )

    latest_by_id = dict(first_batch) | {n: name for n, name, _ in second_batch}
    expected = [row for row in base_rows if row[0] not in latest_by_id]
    expected += [row for row in latest_by_id.items() if row[1]]
    assert measure_shuffle_bytes(
        spark, lambda: assert_same_rows(table.read(), expected)
    ) < len(base_rows)

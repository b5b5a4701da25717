"""Helpers for comparing results and for building small tables."""

import csv
import json
import math
import re
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxotrend.functions.dates import MONTHS
from taxotrend.operators.validation import validate
from taxotrend.schemas import FACT_COLUMNS, FACTS_SCHEMA
from taxotrend.sources.tables import TABLE_SCHEMAS


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has no SQL equivalent."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding error does not reorder them."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def get_sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=get_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, including duplicates. Floats are compared within `tolerance`."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, expected):
        is_equal = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(values_match, row, expected_row))
        )
        assert (
            is_equal
        ), f"{row} != {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the SQL result's columns, types and rows. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


def make_fact(
    tid: str | None,
    tot: int | None,
    day: int = 1,
    house: str | None = "Upper",
    **overrides,
):
    """Build a fact row for the given day number, where day 1 is Monday, 1 January 2001."""
    fact_date = nth_day(day)
    values = {
        "year": fact_date.year,
        "mon": MONTHS[fact_date.month - 1],
        "day": fact_date.day,
    }
    values |= {"house": house, "tid": tid, "tot": tot} | overrides
    return tuple(values.get(name) for name in FACT_COLUMNS)


def nth_day(day: int) -> date:
    return date(2001, 1, 1) + timedelta(days=day - 1)


def series(tid: str, counts: Iterable[int], house: str = "Upper") -> list[tuple]:
    """Build one fact row per count, on consecutive days."""
    return [make_fact(tid, count, day, house) for day, count in enumerate(counts, 1)]


def validated(spark: SparkSession, facts: Iterable[Sequence]) -> DataFrame:
    return validate(make_df(spark, facts, FACTS_SCHEMA))


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_json(path: str):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def capture_scan_locations(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run `job` and return the location of every file scan it triggered."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_plans_after(execution_id: int) -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        plans = {}
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() > execution_id
        ):
            plans[execution.executionId()] = execution.physicalPlanDescription()
            if execution_id < 0:
                break
        return plans

    spark.range(1).collect()
    (last_execution_id,) = get_plans_after(-1)
    job()
    plans = "\n".join(get_plans_after(last_execution_id).values())
    return re.findall(r"(?m)^Location: \w+ \[(.*)\]$", plans)


def capture_task_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run `job` and return the metrics of every Spark task it triggered."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    job()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = [
        context.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    ]
    optional_metrics = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    return [metrics.get() for metrics in optional_metrics if metrics.isDefined()]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(
        metrics.shuffleWriteMetrics().bytesWritten()
        for metrics in capture_task_metrics(spark, job)
    )


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan after adaptive query execution. `df` must already be executed."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1  .*\n)*", "", plan)

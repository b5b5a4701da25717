"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# By default, Parquet checks sizes at most every 100 rows and holds each row group's min/max
# statistics in memory until the file is closed. Neither is suitable for multi-megabyte values.
LARGE_VALUE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.column.statistics.enabled": False,
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="taxotrend-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder for the lifetime of the application."""
    return files.SessionFolder(spark, get_shared_folder(spark), purpose).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to truncate lineage. Use for aggregates and iterative state."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but stored as compressed Parquet. Use for fact-table-sized data."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """An intermediate result, written as compressed Parquet so its shuffle files can be freed.

    ``rows`` stays readable for the lifetime of the application. As a context manager, the table
    yields ``rows`` and is deleted on exit, so a job's peak disk usage is that of its largest step.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self, rows: DataFrame, options: Mapping[str, int | bool] | None = None
    ) -> None:
        spark = rows.sparkSession
        self._folder = files.SessionFolder(spark, get_shared_folder(spark), "step")
        path = f"{self._folder.path}/rows"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            rows.write.options(**_FAST_ZSTD_OPTIONS, **(options or {})).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self._folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

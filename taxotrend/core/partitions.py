"""Scale the partition count with the row count to keep per-task memory bounded."""

from pyspark.sql import DataFrame

# Lower and upper targets for the average number of rows per partition.
ROWS_PER_PARTITION = (50_000, 1_000_000)


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows so per-key aggregations and windows need no new shuffle.

    By default, Spark partially aggregates each file split, which can hold tens of millions of rows.
    With high-cardinality keys, that uses gigabytes of memory and barely reduces the shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    max_partitions, min_partitions = (
        1 + row_count // size for size in ROWS_PER_PARTITION
    )
    return rows.repartition(
        max(min(max_partitions, parallelism), min_partitions), *keys
    )

"""Shared helpers for streaming jobs: triggers, checkpoints, state and replay handling.

Jobs never drop late rows, so none sets a watermark. The resulting state is stored in RocksDB on
the executors' disks and checkpointed to the warehouse alongside the job's output.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taxotrend.session import apply_default_settings
from taxotrend.sources.warehouse import Warehouse

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the named checkpoint if it exists.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available files and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger)
    with _use_state_defaults(warehouse.spark):
        return writer.start(
            checkpointLocation=warehouse.path(f"checkpoints/{checkpoint_name}")
        )


def start_update_stream(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows and id to ``process_batch``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, warehouse, checkpoint_name, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies on start."""
    applied_keys = apply_default_settings(spark, _STATE_DEFAULTS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)

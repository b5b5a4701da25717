"""SparkSession setup with recommended defaults. The library also works with any other session."""

from pyspark.sql import SparkSession

from taxotrend.core.joins import BROADCAST_BYTES

_STARTUP_SETTINGS = {
    "spark.app.name": "taxotrend",
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TUNING_DEFAULTS = {
    # Choose broadcast joins from AQE runtime statistics, never from static size estimates.
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_BYTES,
    # Sketches and percentiles are aggregated per code. By default, Spark falls back to
    # sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 16_384,
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with tuning defaults. ``settings`` and cluster config take priority."""
    spark = SparkSession.builder.config(
        map=_STARTUP_SETTINGS | (settings or {})
    ).getOrCreate()
    apply_default_settings(spark, _TUNING_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: dict[str, str | int]
) -> list[str]:
    """Apply defaults for any unset config keys and return those keys.

    In local mode, also default to one shuffle partition per thread instead of Spark's 200.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults = {"spark.sql.shuffle.partitions": sc.defaultParallelism} | defaults
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys

"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless it is already configured.

    Spark's default allows document batches of up to 64 MB, and every task holds several off-heap
    copies. The setting is not restored afterwards, because plans only read it at execution time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)

import pyarrow as pa
from pyspark.sql import functions as F

from taxotrend.llm.batches import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size


def get_batch_sizes(session, num_rows, text_bytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.num_rows * text_bytes]})

    df = session.range(num_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), text_bytes)
    )
    return [row.size for row in df.mapInArrow(measure_batches, "size long").collect()]


def test_limits_arrow_batch_size_without_splitting_long_texts(spark):
    session, text_bytes = spark.newSession(), 100_000
    limit_arrow_batch_size(session)
    sizes = get_batch_sizes(session, 100, text_bytes)
    assert sum(sizes) == 100 * text_bytes and max(sizes) <= BATCH_BYTES + text_bytes
    assert get_batch_sizes(session, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "16m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "16m"

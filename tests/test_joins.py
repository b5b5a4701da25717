import pytest
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup, join_null_safe
from tests.support import assert_same_rows, get_final_plan, make_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot join key in a third of its rows and nulls in another third."""
    row_id = F.col("id")
    join_key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(0, 30_000, numPartitions=12).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    return spark.range(10_000).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("v")
    )


def test_small_lookup_is_broadcast(skewed, lookup, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = join_lookup(skewed, lookup, ["key"])
    assert_same_rows(joined_df, skewed.join(lookup, "key"))
    assert "BroadcastHashJoin" in get_final_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_join_distributes_hot_keys_across_partitions(
    skewed, lookup, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = join_lookup(skewed, lookup, ["key"], how, broadcast_bytes=1000)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))
    assert "Broadcast" not in get_final_plan(joined_df)
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 5000


def test_stream_static_join_supports_large_lookup(spark, skewed, lookup, tmp_path):
    skewed.write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "rows"))
    writer = join_lookup(
        stream_df, lookup, ["key"], "left", broadcast_bytes=1000
    ).writeStream
    writer.trigger(availableNow=True).start(
        format="memory", queryName="joined"
    ).awaitTermination()
    assert_same_rows(spark.table("joined"), skewed.join(lookup, "key", "left"))


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("a", 3)], "key string, left int")
    right_df = make_df(spark, [(None, 4), ("b", 5)], "key string, right int")
    expected = [(None, 1, 4), ("", 2, None), ("a", 3, None), ("b", None, 5)]
    assert_same_rows(join_null_safe(left_df, right_df, ["key"], "full"), expected)

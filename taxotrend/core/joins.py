"""Join utilities that handle null and skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.scratch import checkpoint

BROADCAST_BYTES = 32 << 20
# A key is hot if it accounts for this fraction of a sample; at most 1 / HOT_KEY_THRESHOLD keys can.
HOT_KEY_THRESHOLD = 0.001
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_SALT_BUCKETS = 1024
# A stream cannot be sampled in advance, so all its keys are salted, using fewer buckets.
STREAM_SALT_BUCKETS = 16
# Size the Bloom filter's 64-bit word count to the broadcast limit. Each key sets bits in one word.
_BLOOM_FILTER_WORDS = BROADCAST_BYTES // 24
_BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is checkpointed and its size estimated first. A small lookup is broadcast to avoid
    shuffling ``df``; otherwise the hot keys of ``df`` are salted. ``how`` must be ``inner`` or one
    of the left joins.
    """
    lookup = checkpoint(lookup)
    if join_strategy(lookup, broadcast_bytes) == "broadcast":
        return df.join(F.broadcast(lookup), list(on), how)
    return _join_salted(df, lookup, on, how)


def join_strategy(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> str:
    """Return the join hint for a flat DataFrame: ``broadcast`` if small enough, else ``merge``.

    Spark's own estimate uses compressed file sizes, which can be fifty times too low.
    """
    (size_bytes,) = df.agg(_estimate_size_bytes(df)).first()
    return _choose_join_strategy(size_bytes, broadcast_bytes)


def materialise_with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and hint a broadcast join if it is small, else a sort-merge join."""
    df = checkpoint(df)
    return df.hint(join_strategy(df))


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in on}
    predicates = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(right_aliases), predicates, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def get_range_filter_and_join_hint(keys: DataFrame) -> tuple[Column, str]:
    """Compute a min/max filter for Parquet data skipping and a join hint in one pass over ``keys``.

    Every row that matches one of the keys passes the filter.
    """
    dtypes = {
        name: dtype
        for name, dtype in keys.dtypes
        if dtype in ("bigint", "date", "string")
    }
    # Collect the bounds as strings so that dates of any century round-trip unchanged.
    bound_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<string>") for name in dtypes
    )
    size_bytes, *ranges = keys.agg(_estimate_size_bytes(keys), *bound_exprs).first()
    range_filter = F.lit(size_bytes > 0)
    for (name, dtype), bounds in zip(dtypes.items(), ranges):
        low, high = (F.lit(bound).cast(dtype) for bound in bounds)
        range_filter &= F.col(name).between(low, high) | F.col(name).isNull()
    return range_filter, _choose_join_strategy(size_bytes, BROADCAST_BYTES)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the keys and rows that definitely do not.

    The keys are broadcast as a bounded-size Bloom filter, so ``df`` is not shuffled. Key types must
    match those in ``df``. Nulls match each other. Ten million keys give about 3% false positives.
    """
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _BLOOM_FILTER_WORDS
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _estimate_size_bytes(df: DataFrame) -> Column:
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = (F.zeroifnull(F.octet_length(name)) for name in var_length_cols)
    return F.zeroifnull(F.sum(sum(byte_lengths, F.lit(8 * (len(df.columns) + 1)))))


def _choose_join_strategy(size_bytes: int, broadcast_bytes: int) -> str:
    return "broadcast" if size_bytes <= broadcast_bytes else "merge"


def _join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in on))
    if df.isStreaming:
        num_buckets = F.lit(STREAM_SALT_BUCKETS)
    else:
        sample = df.select(key_hash.alias("key")).sample(
            HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        (hot_keys,) = sample.freqItems(["key"], HOT_KEY_THRESHOLD).first()
        num_buckets = F.when(key_hash.isin(hot_keys), HOT_KEY_SALT_BUCKETS).otherwise(1)
    # Unlike a random number, the partition id gives a row the same salt when its task is retried.
    salted = df.withColumn("_lane", F.spark_partition_id() % num_buckets)
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*on, "_lane"], how).drop("_lane")

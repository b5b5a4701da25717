"""Row key helpers and salted joins for skewed group keys.

To attach a group aggregate to every row, include ``salt_bitmask`` in the aggregation and pass the
result to ``join_groups_salted``. The aggregation is combined map-side before the shuffle. The join
spreads each group's rows across salt buckets and replicates its aggregate only to non-empty ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.graph import connected_components
from taxotrend.functions.columns import ColumnOrName, as_column, quoted_column

SALT_BUCKETS = 64


def row_key(identifier: ColumnOrName, *content: ColumnOrName) -> Column:
    """Build a non-null join key whose content hash distinguishes rows that share an id."""
    columns = [as_column(column) for column in content]
    digest = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return F.struct(as_column(identifier).alias("id"), digest.alias("digest"))


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted_column, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and add extra columns, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in extra_columns.items()
    }
    return rows.select(*columns.values())


def salt_bitmask(salt_by: ColumnOrName) -> Column:
    """Aggregate a group's non-empty salt buckets into a bitmask column named ``lanes``."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt_bucket(salt_by))
    ).alias("lanes")


def join_groups_salted(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Salt and join rows to ``groups``, which must have one row per key and a ``salt_bitmask``."""
    used_buckets = F.filter(
        F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)),
        lambda i: F.getbit("lanes", i) == 1,
    )
    replicated_groups = groups.withColumn("lane", F.explode(used_buckets)).drop("lanes")
    salted_rows = rows.withColumn("lane", _salt_bucket(salt_by))
    return salted_rows.join(replicated_groups.hint("merge"), [*on, "lane"], how).drop(
        "lane"
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    node_components = connected_components(edges).join(
        nodes.select("node", "first_id").hint("merge"), "node"
    )
    min_ids = node_components.groupBy("component").agg(
        F.min("first_id").alias("least"), salt_bitmask("node")
    )
    node_min_ids = join_groups_salted(
        node_components, min_ids, ["component"], "node"
    ).select("node", "least")
    return (
        nodes.join(node_min_ids.hint("merge"), "node", "left")
        .withColumn("component_id", F.coalesce("least", "first_id"))
        .drop("least")
    )


def _salt_bucket(salt_by: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)).cast("int")

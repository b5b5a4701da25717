"""Tiling for all-pairs comparisons. A tile pairs two blocks of rows, bounding the work per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName


def assign_block(id_column: ColumnOrName, num_blocks: Column) -> Column:
    """Hash a row into one of ``num_blocks`` blocks, deterministically across task retries."""
    return F.pmod(F.xxhash64(id_column), num_blocks.cast("long"))


def explode_blocks(num_blocks: Column) -> Column:
    """Return a generator column that replicates a row for each block of the other side."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_blocks.cast("long") - 1))


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    num_left_blocks: Column,
    num_right_blocks: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``left_block`` and ``right_block`` so each left/right pair shares exactly one tile."""
    return (
        left.withColumn(
            "left_block", assign_block(id_column, num_left_blocks)
        ).withColumn("right_block", explode_blocks(num_right_blocks)),
        right.withColumn(
            "right_block", assign_block(id_column, num_right_blocks)
        ).withColumn("left_block", explode_blocks(num_left_blocks)),
    )

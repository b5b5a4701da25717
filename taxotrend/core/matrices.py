"""Exact pairwise co-occurrence counts and similarities, computed as tiled matrix products.

Pairs are never materialised by a join. Spark splits the input into tiles of bounded size, and each
task multiplies its tiles and emits only partial sums or the top k results per row.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.kernels import (
    dot_products,
    build_item_tiles,
    top_k_per_row,
    build_sparse_vectors,
)
from taxotrend.functions.stats import comparison_key

# Target number of vectors along one side of a tile, and the budget for their total entries.
TILE_SIZE = 1024
TILE_ENTRIES = 4_000_000
# Arrow batches combined per matrix product, so that each output row pre-aggregates many sets.
BATCHES_PER_PRODUCT = 16


def count_cooccurrences(item_sets: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """For each pair of strings ``a`` < ``b``, count the rows whose ``items`` array contains both."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_PRODUCT):
            tiles = build_item_tiles(
                pa.chunked_array([batch["items"] for batch in chunk]), tile_size
            )
            for (left_items, left), (
                right_items,
                right,
            ) in combinations_with_replacement(tiles, 2):
                cooccurrences = dot_products(left, right)
                row_idx, col_idx = np.nonzero(
                    np.triu(cooccurrences, 1) if left is right else cooccurrences
                )
                counts = cooccurrences[row_idx, col_idx].astype(np.int64)
                pairs = [left_items.take(row_idx), right_items.take(col_idx), counts]
                yield pa.record_batch(pairs, names=["one", "other", "shared"])

    return (
        item_sets.select("items")
        .mapInArrow(count_pairs, "one string, other string, shared bigint")
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.sum("shared").alias("shared"))
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    group: Sequence[str],
    key: Sequence[str],
    k: int,
    only_positive: bool = False,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each sparse vector's ``k`` nearest neighbours within its group, by ``similarity``.

    A vector consists of ``dimensions`` and ``values`` arrays and a scalar ``offset``. Similarity is
    the dot product minus the product of the offsets. Ties are broken by ascending key.
    """
    neighbour_key = [f"other_{name}" for name in key]

    def find_top_k_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in key])
        dimensions = pc.unique(pc.list_flatten(tile["dimensions"]))
        queries = tile.filter(tile["is_own"])
        targets = tile.filter(pc.invert(tile["is_own"]))
        left, right = (
            build_sparse_vectors(t["dimensions"], t["values"], dimensions)
            for t in (queries, targets)
        )
        similarity = dot_products(left, right) - np.outer(
            queries["offset"], targets["offset"]
        )
        if tile["own_block"][0] == tile["other_block"][0]:
            np.fill_diagonal(similarity, -np.inf)
        if only_positive:
            similarity[similarity <= 0] = -np.inf
        row_idx, col_idx = top_k_per_row(similarity, k)
        key_arrays = queries.select([*group, *key]).take(row_idx).columns
        key_arrays += targets.select(list(key)).take(col_idx).columns
        names = [*group, *key, *neighbour_key, "similarity"]
        return pa.table([*key_arrays, similarity[row_idx, col_idx]], names=names)

    neighbour_cols = (
        F.col(name).alias(alias) for name, alias in zip(key, neighbour_key)
    )
    output_template = vectors.select(
        *group, *key, *neighbour_cols, F.col("offset").alias("similarity")
    )
    candidates = (
        _assign_tiles(checkpoint(vectors), group, key, tile_size)
        .groupBy(*group, "own_block", "other_block")
        .applyInArrow(find_top_k_in_tile, output_template.schema.toNullable())
    )
    ranked = top_k_per_group(
        candidates,
        [*group, *key],
        k,
        comparison_key("similarity").desc(),
        *neighbour_key,
    )
    return ranked.select(*group, *key, "position", *neighbour_key, "similarity")


def _assign_tiles(
    vectors: DataFrame, group: Sequence[str], key: Sequence[str], block_size: int
) -> DataFrame:
    """Hash vectors into blocks of about ``block_size``; replicate each to its tile row and column."""
    required_blocks = F.greatest(
        F.count("*") / block_size, F.sum(F.size("values")) / TILE_ENTRIES
    )
    blocks_per_group = vectors.groupBy(*group).agg(required_blocks.alias("needed"))
    num_blocks = math.ceil(blocks_per_group.agg(F.max("needed")).first()[0] or 1)
    block = F.pmod(F.hash(*key), F.lit(num_blocks))
    other_block = F.col("partner")
    tile_assignments = F.stack(
        F.lit(2), block, other_block, F.lit(True), other_block, block, F.lit(False)
    )
    return (
        vectors.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .select("*", tile_assignments.alias("own_block", "other_block", "is_own"))
        .drop("partner")
    )

"""Near-duplicate vector detection within spherical k-means cells (Abbas et al., 2023)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import min_per_group, flatten_lists, matrix_to_list_array
from taxotrend.llm.keys import join_groups_salted, salt_bitmask, with_component_ids
from taxotrend.llm.tiles import assign_tiles
from taxotrend.llm.vectors import is_finite

BLOCK_ROWS = 2048
SAMPLE_PER_CELL = 64
KMEANS_ITERATIONS = 4
# Every task holds all centroids, so the cell count is capped to keep them within this many bytes.
CENTROID_BYTES = 32 << 20
_PRODUCT_ENTRIES = 1 << 21
# Unit vectors are summed as fixed-point integers so centroids do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24
_TILE_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbour": pa.int64(), "links": pa.int64()}
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    probes: int | None = None,
    sample_per_cell: int = SAMPLE_PER_CELL,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two compared rows are linked if their double-precision cosine similarity is at least
    ``threshold``. Each connected component is labelled with its smallest id, and that row is kept.

    ``cells`` centroids (by default the square root of the number of distinct vectors) are fitted on
    about ``sample_per_cell`` vectors each. Every vector is assigned to its nearest cell and
    compared with the vectors assigned to its ``probes`` nearest cells. The default probe count
    gives over 95% recall at a similarity of exactly 0.9 and near-perfect recall for closer pairs;
    probing every cell is exact. Identical vectors are deduplicated before comparison, large cells
    are split into tiles of ``block_rows`` per side, and a tile emits one row per linked vector
    rather than one per pair.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link with each other. A row with a null id is
    linked like any other but never kept. Other columns are ignored. Empty input gives empty output.
    """
    vector = F.col(vector_column)
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).alias("id"), F.when(is_valid, vector).alias("vector")
    )
    nodes = ScratchTable(
        rows.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            salt_bitmask("id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    ).rows

    centroids = fit_centroids(nodes, cells, sample_per_cell)
    probes = min(
        probes or math.ceil(1.5 * math.log2(len(centroids) + 1)), len(centroids)
    )
    unassigned = nodes.select("node", "copies", "vector")
    schema = unassigned.withColumn("cells", F.array(F.lit(0))).schema
    assign_cells = partial(_assign_cells, centroids=centroids, probes=probes)
    with ScratchTable(unassigned.mapInArrow(assign_cells, schema)) as assigned:
        matches = ScratchTable(
            _compare_within_cells(assigned, threshold, block_rows)
        ).rows

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_nodes = with_component_ids(
        nodes, matches.select("node", "neighbour")
    ).join(link_counts.hint("merge"), "node", "left")
    component_id = F.coalesce("component_id", "id")
    return join_groups_salted(rows, labelled_nodes, ["vector"], "id", "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def fit_centroids(
    vectors: DataFrame, cells: int | None = None, sample_per_cell: int = SAMPLE_PER_CELL
) -> np.ndarray:
    """Fit unit-length spherical k-means centroids on a sample of the non-zero ``vector`` column."""
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count == 0:
        return np.ones((1, 1))
    cells = max(1, min(cells or math.isqrt(count), CENTROID_BYTES // (8 * dimensions)))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("vector"), 11) / 2.0**53
    sampled_vectors = vectors.select("vector").filter(
        uniform_hash < cells * sample_per_cell / count
    )
    with ScratchTable(sampled_vectors) as sample:
        seeds = sample.orderBy(uniform_hash).limit(cells).toArrow()["vector"]
        centroids = _l2_normalise(
            _to_scaled_matrix(seeds, dimensions)
            if len(seeds)
            else np.ones((1, dimensions))
        )
        for _ in range(KMEANS_ITERATIONS):
            sum_by_cell = partial(_sum_by_cell, centroids=centroids)
            totals = (
                sample.mapInArrow(sum_by_cell, "cell long, sum array<long>")
                .select("cell", F.posexplode("sum").alias("dimension", "part"))
                .groupBy("cell", "dimension")
                .sum("part")
                .toArrow()
            )
            cell, dimension, total = (column.to_numpy() for column in totals.columns)
            sums = np.zeros_like(centroids)
            sums[cell, dimension] = total
            centroids = _l2_normalise(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
    return centroids


def _compare_within_cells(
    assigned: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    queries = assigned.withColumn("cell", F.explode("cells"))
    candidates = assigned.withColumn("cell", F.col("cells")[0])
    # Safe to broadcast: with one row per cell, this is smaller than the centroids.
    block_counts = queries.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("cells")[0]) / block_rows).alias(
            "left_blocks"
        ),
        F.ceil(F.count("*") / block_rows).alias("right_blocks"),
    )
    block_counts = F.broadcast(block_counts.filter(F.col("left_blocks") > 0))
    sides = (side.join(block_counts, "cell") for side in (candidates, queries))
    left, right = (
        side.toDF(*side.columns).groupBy("cell", "left_block", "right_block")
        for side in assign_tiles(
            *sides, "node", F.col("left_blocks"), F.col("right_blocks")
        )
    )

    def compare(candidate_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _compare_tile(candidate_rows, query_rows, threshold)

    return left.cogroup(right).applyInArrow(
        compare, "node long, neighbour long, links long"
    )


def _compare_tile(
    candidates: pa.Table, queries: pa.Table, threshold: float
) -> pa.Table:
    """Return each linked node in a tile with its smallest connected node and local link count."""
    if candidates.num_rows == 0 or queries.num_rows == 0:
        return _TILE_RESULT_SCHEMA.empty_table()
    sides = (candidates, queries)
    vectors = pa.chunked_array(
        [*candidates["vector"].chunks, *queries["vector"].chunks]
    )
    left, right = np.split(_to_scaled_matrix(vectors), [candidates.num_rows])
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    left_nodes, right_nodes = (side["node"].to_numpy() for side in sides)
    adjacency = (left @ right.T / norms >= threshold) & (
        left_nodes[:, None] != right_nodes
    )
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[rows][:, columns]
    left_nodes = left_nodes[rows]
    right_nodes = right_nodes[columns]

    # Vectors that probe each other's primary cell are compared twice, so count the link only in
    # the primary cell of the smaller node id.
    left_cells, right_cells = (
        flatten_lists(side["cells"])[0].reshape(side.num_rows, -1) for side in sides
    )
    for cell in left_cells[rows].T:
        adjacency &= (cell[:, None] != right_cells[columns, 0]) | (
            left_nodes[:, None] < right_nodes
        )

    left_copies, right_copies = (side["copies"].to_numpy() for side in sides)
    link_counts = np.concatenate(
        [adjacency @ right_copies[columns], left_copies[rows] @ adjacency]
    )
    nodes = np.concatenate([left_nodes, right_nodes])
    return pa.table(
        [nodes, min_per_group(nodes, _find_component_roots(adjacency)), link_counts],
        _TILE_RESULT_SCHEMA,
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the smallest row index in its connected component."""
    height, width = adjacency.shape
    roots = np.arange(height + width)
    unvisited_rows = np.ones(height, bool)
    unvisited_columns = np.ones(width, bool)
    for root in range(height):
        rows = [root] if unvisited_rows[root] else []
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_rows[rows] = unvisited_columns[columns] = False
            roots[rows] = roots[height + columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return roots


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centroids.shape, np.int64)
    for _, unit_vectors, similarities in _compute_centroid_similarities(
        batches, centroids
    ):
        np.add.at(
            sums,
            similarities.argmax(axis=1),
            np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64),
        )
    nonzero_cells = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"cell": nonzero_cells, "sum": matrix_to_list_array(sums[nonzero_cells])}
    )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch, _, similarities in _compute_centroid_similarities(batches, centroids):
        nearest_cells = np.argpartition(-similarities, [0, probes - 1], axis=1)[
            :, :probes
        ]
        yield batch.append_column(
            "cells", matrix_to_list_array(nearest_cells.astype(np.int32))
        )


def _compute_centroid_similarities(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    chunk_size = max(1, _PRODUCT_ENTRIES // max(centroids.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = _l2_normalise(
                _to_scaled_matrix(chunk["vector"], centroids.shape[1])
            )
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int = 0
) -> np.ndarray:
    """Stack vectors as matrix rows, scaling each by a power of two so squaring cannot overflow."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), dimensions or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return matrix * np.ldexp(1.0, -exponents.clip(-1000, 1000))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

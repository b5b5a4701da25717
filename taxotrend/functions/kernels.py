"""Array kernels that run inside Spark tasks, each on a single series or tile."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMALS = 9
_DIMENSIONS_PER_PRODUCT = 4096


class SparseVectors(NamedTuple):
    """``size`` vectors in COO format: (vector, dimension, value) entries sorted by dimension."""

    size: int
    vectors: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray


def build_sparse_vectors(
    names: pa.ChunkedArray, values: pa.ChunkedArray, vocabulary: pa.Array
) -> SparseVectors:
    """Build one vector per row of two list columns, indexing dimensions by ``vocabulary``."""
    vector_ids = pc.list_parent_indices(names).to_numpy()
    dimensions = pc.index_in(pc.list_flatten(names), vocabulary).to_numpy()
    order = np.argsort(dimensions)
    flat_values = pc.list_flatten(values).to_numpy()
    return SparseVectors(
        len(names), vector_ids[order], dimensions[order], flat_values[order]
    )


def build_item_tiles(
    sets: pa.ChunkedArray, tile_size: int
) -> list[tuple[pa.Array, SparseVectors]]:
    """Build tiles of up to ``tile_size`` items, each encoded as a binary set-membership vector.

    Items are sorted by descending frequency, so later tiles reference few sets.
    """
    members = pc.list_flatten(sets)
    item_counts = pc.value_counts(members)
    items = item_counts.field("values").take(
        np.argsort(-item_counts.field("counts").to_numpy())
    )
    item_ids = pc.index_in(members, items).to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    tiles = []
    for start in range(0, len(items), tile_size):
        names = items[start : start + tile_size]
        indices = np.flatnonzero((item_ids >= start) & (item_ids < start + tile_size))
        ones = np.ones(len(indices), np.float32)
        vectors = SparseVectors(
            len(names), item_ids[indices] - start, set_ids[indices], ones
        )
        tiles.append((names, vectors))
    return tiles


def dot_products(left: SparseVectors, right: SparseVectors) -> np.ndarray:
    """Compute the matrix of pairwise dot products, accumulated over blocks of shared dimensions."""
    products = np.zeros((left.size, right.size))
    shared_dims = np.intersect1d(left.dimensions, right.dimensions)
    for start in range(0, len(shared_dims), _DIMENSIONS_PER_PRODUCT):
        block_dims = shared_dims[start : start + _DIMENSIONS_PER_PRODUCT]
        dense = _to_dense(left, block_dims)
        products += dense.T @ (dense if right is left else _to_dense(right, block_dims))
    return products


def _to_dense(sparse: SparseVectors, block_dims: np.ndarray) -> np.ndarray:
    start, end = np.searchsorted(sparse.dimensions, [block_dims[0], block_dims[-1] + 1])
    indices = start + np.flatnonzero(np.isin(sparse.dimensions[start:end], block_dims))
    rows = np.searchsorted(block_dims, sparse.dimensions[indices])
    dense = np.zeros((len(block_dims), sparse.size), sparse.values.dtype)
    dense[rows, sparse.vectors[indices]] = sparse.values[indices]
    return dense


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, omitting non-finite ones.

    Ties are broken by the lowest column index.
    """
    top_indices = np.argsort(-scores.round(_DECIMALS), axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    )
    return rows, top_indices[rows, ranks]


def clip_outliers(
    counts: np.ndarray, max_z_score: float
) -> tuple[int, int, float, float]:
    """Sigma-clip the counts until none is beyond ``max_z_score`` standard deviations of the mean.

    Returns the number of inliers, the number of passes that removed outliers, and the final mean
    and standard deviation.
    """
    inliers = np.sort(counts).astype(float)
    passes = 0
    while True:
        mean = inliers.mean()
        std_dev = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 1.0
        is_inlier = (np.abs(inliers - mean) / std_dev).round(_DECIMALS) <= max_z_score
        if is_inlier.all():
            return len(inliers), passes, mean, std_dev
        inliers = inliers[is_inlier]
        passes += 1


def find_period_bounds(series: np.ndarray, min_length: int) -> list[int]:
    """Find change points by binary segmentation; return each period's start, then the series end.

    A period is split at the point that most reduces its squared error, provided the reduction,
    divided by the variance of the whole series, exceeds the Schwarz (BIC) penalty of 2 ln(n).
    """
    bounds = [0, len(series)]
    pending = [(0, len(series))] if series.min() < series.max() else []
    while pending:
        start, end = pending.pop()
        length = end - start
        if length < 2 * min_length:
            continue
        left_sizes = np.arange(min_length, length - min_length + 1)
        cusum = np.cumsum(series[start:end] - series[start:end].mean())[left_sizes - 1]
        error_reductions = cusum**2 * length / (left_sizes * (length - left_sizes))
        gains = (error_reductions / series.var(ddof=1)).round(_DECIMALS)
        if gains.max() > 2 * np.log(len(series)):
            change_point = start + int(left_sizes[gains.argmax()])
            bounds.append(change_point)
            pending += [(start, change_point), (change_point, end)]
    return sorted(bounds)

"""Exact top-k search by integer inner product, using term-at-a-time scoring.

A sparse vector row has an ``id`` and two integer arrays of equal length, ``terms`` and ``weights``.
"""

import math
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group
from taxotrend.llm.arrays import flatten_lists
from taxotrend.llm.tiles import assign_tiles
from taxotrend.llm.vectors import is_finite

TILE_POSTINGS = 1 << 21
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantise(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse vector rows with weights ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped. Lengths may differ;
    missing components are treated as zero.
    """
    vector = F.col(vector_column)
    return vectors.filter(is_finite(vector)).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, index: index).alias("terms"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tile_postings: int = TILE_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Every row is a candidate, even with a score of zero, and ties go to the smaller id. Both inputs
    are split into blocks of about ``tile_postings`` postings, so either may be of any size. Each
    task scores one query block against one corpus block, and only its local top ``k`` are merged.

    Rows containing nulls or arrays of unequal length are dropped. Rows with the same id are
    deduplicated, keeping the highest score. Other columns are ignored, and an empty input gives no
    hits. Scores that overflow are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    query_blocks = _block_count(queries, tile_postings)
    cores_per_query_block = (
        corpus.sparkSession.sparkContext.defaultParallelism // query_blocks
    )
    corpus_blocks = max(_block_count(corpus, tile_postings), cores_per_query_block)
    left, right = (
        side.groupBy("left_block", "right_block")
        for side in assign_tiles(
            queries, corpus, "id", F.lit(query_blocks), F.lit(corpus_blocks)
        )
    )

    def search(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, corpus_rows, k, exclude_self)

    hits = left.cogroup(right).applyInArrow(
        search, "query_id long, id long, score long"
    )
    merged = top_k_per_group(hits, ["query_id"], k, F.desc("score"), "id")
    return merged.select("query_id", F.col("position").alias("rank"), "id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    arrays = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    terms_valid, weights_valid = (
        F.forall(array, lambda x: x.isNotNull()) for array in arrays
    )
    is_valid = (
        F.col("id").isNotNull()
        & terms_valid
        & weights_valid
        & (F.size("terms") == F.size("weights"))
    )
    return (
        rows.filter(is_valid)
        .select(F.col("id").cast("long"), *arrays)
        .toDF("id", "terms", "weights")
    )


def _block_count(rows: DataFrame, tile_postings: int) -> int:
    (num_postings,) = rows.agg(F.sum(F.size("terms") + 1)).first()
    return math.ceil((num_postings or 1) / tile_postings)


class _InvertedIndex:
    """Inverted index for one block, mapping each term to its rows and their weights."""

    def __init__(self, rows: pa.Table) -> None:
        terms, offsets = flatten_lists(rows["terms"])
        weights, _ = flatten_lists(rows["weights"])
        row_indices = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        self.size = rows.num_rows
        self.terms = terms[order]
        self.rows = row_indices[order]
        self.weights = weights[order]
        self.heaviest_row = np.bincount(row_indices, np.abs(weights, dtype=float)).max(
            initial=0
        )

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of one query with every row."""
        if np.abs(weights, dtype=float).sum() * self.heaviest_row < 2.0**62:
            return self._accumulate(terms, weights, np.int64)
        limits = np.iinfo(np.int64)
        return (
            self._accumulate(terms, weights, object)
            .clip(limits.min, limits.max)
            .astype(np.int64)
        )

    def _accumulate(
        self, terms: np.ndarray, weights: np.ndarray, dtype: type
    ) -> np.ndarray:
        scores = np.zeros(self.size, dtype)
        find_bounds = partial(np.searchsorted, self.terms, terms)
        for start, end, weight in zip(
            find_bounds("left"), find_bounds("right"), weights.tolist()
        ):
            products = self.weights[start:end].astype(dtype, copy=False) * weight
            np.add.at(scores, self.rows[start:end], products)
        return scores


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if queries.num_rows == 0 or corpus.num_rows == 0:
        return _HITS_SCHEMA.empty_table()
    queries = queries.sort_by("id")
    corpus = corpus.sort_by("id")
    index = _InvertedIndex(corpus)
    ids, first_rows = np.unique(corpus["id"].to_numpy(), return_index=True)
    terms, offsets = flatten_lists(queries["terms"])
    weights, _ = flatten_lists(queries["weights"])
    query_slices = zip(queries["id"].to_pylist(), map(slice, offsets, offsets[1:]))

    hits = []
    for query_id, group in groupby(query_slices, key=lambda row: row[0]):
        scores = np.max(
            [index.scores(terms[span], weights[span]) for _, span in group], axis=0
        )
        if len(ids) < len(scores):
            scores = np.maximum.reduceat(scores, first_rows)
        top_idx = _top_k_indices(scores, k + 1)
        top_idx = (top_idx[ids[top_idx] != query_id] if exclude_self else top_idx)[:k]
        hits.append(
            np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
        )
    return pa.table(list(np.hstack(hits)), _HITS_SCHEMA)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first; ties go to the lower index."""
    kth = max(len(scores) - k, 0)
    candidates = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return candidates[np.argsort(~scores[candidates], kind="stable")[:k]]

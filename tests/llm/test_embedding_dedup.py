from collections import Counter

import numpy as np

from taxotrend.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpus import add_colliding_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_probing_all_cells_with_small_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 6))
    dense_cluster = vectors[0] + 0.05 * rng.normal(size=(80, 6))
    matrix = rng.permutation(
        np.vstack(
            [vectors, dense_cluster, vectors[:9], vectors[[1] * 40], 3 * vectors[:5]]
        )
    )
    edges = brute_force.find_similar_pairs(matrix, 0.9)
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force.find_connected_components(range(len(matrix)), edges)
    result = find_near_duplicate_vectors(
        make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA),
        cells=5,
        probes=5,
        block_rows=40,
    )
    assert_same_rows(
        result, [(i, degrees[i], root, i == root) for i, root in components.items()]
    )


def test_default_probes_find_near_threshold_pairs_without_double_counting(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(3_000, 64)))
    noise = rng.normal(size=(3_000, 64))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3_000) < 2_000, 0.9001, 0.8999)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result = find_near_duplicate_vectors(
        make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    ).collect()
    found_pairs = {(row.component_id, row.vec_id) for row in result if not row.kept}
    true_pairs = set(map(tuple, brute_force.find_similar_pairs(matrix, 0.9)))
    assert found_pairs <= true_pairs and len(found_pairs) >= 0.95 * len(true_pairs)
    assert sum(row.n_links for row in result) == 2 * len(found_pairs)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
    ]
    similar_rows = [
        (7, [1e300, 0.0]),
        (8, [1e-300]),
        (9, [2.0, -0.0, 0.1]),
        (9, [2.0, 0.0, 0.1]),
        (None, [1.0]),
    ]
    result = find_near_duplicate_vectors(
        add_colliding_columns(
            make_df(spark, [*enumerate(invalid_vectors), *similar_rows], VECTORS_SCHEMA)
        )
    )
    expected = [(i, 0, i, True) for i in range(7)] + [
        (i, 4, 7, i == 7) for i, _ in similar_rows
    ]
    assert_same_rows(result, expected)

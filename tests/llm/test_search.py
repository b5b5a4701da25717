import random

from taxotrend.llm import queries, search
from tests.llm import brute_force
from tests.llm.corpus import add_colliding_columns
from tests.support import assert_matches_sql, assert_same_rows, make_df

SPARSE_VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def test_tiled_top_k_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            {
                term: rng.randint(-2, 2)
                for term in rng.sample(range(12), rng.randint(0, 5))
            },
        )
        for i in range(-20, 130)
    ]
    vectors_df = add_colliding_columns(
        make_df(
            spark,
            [(i, list(vector), list(vector.values())) for i, vector in rows],
            SPARSE_VECTORS_SCHEMA,
        )
    )
    hits_df = search.top_k(
        vectors_df.filter("id < 40"), vectors_df, k=7, tile_postings=80
    )
    assert_same_rows(hits_df, brute_force.top_k(rows[:60], rows, 7))


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    vectors = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = add_colliding_columns(
        make_df(spark, vectors, "vec_id long, embedding array<float>")
    )
    quantised_df = search.quantise(embeddings_df, scale=10)
    hits_df = search.top_k(quantised_df.filter("id in (0, 4, 6)"), quantised_df)
    assert_same_rows(hits_df, [(0, 1, 1, 50), (0, 2, 2, 0), (0, 3, 3, -10)])


def test_deduplicates_ids_and_clamps_scores_on_overflow(spark):
    corpus = [
        (1, [0], [1]),
        (1, [0], [3]),
        (2, [0], [2**62]),
        (3, [0], [-(2**62)]),
        (4, [0], []),
    ]
    query_df = make_df(spark, [(1, [0], [4]), (1, [0], [4])], SPARSE_VECTORS_SCHEMA)
    hits_df = search.top_k(
        query_df, make_df(spark, corpus, SPARSE_VECTORS_SCHEMA), exclude_self=False
    )
    assert_same_rows(
        hits_df, [(1, 1, 2, 2**63 - 1), (1, 2, 1, 12), (1, 3, 3, -(2**63))]
    )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, sample_dir) > 0

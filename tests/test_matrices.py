"""Compare tiled matrix products with brute-force results, using tiles far smaller than the input."""

import random
from collections import Counter
from itertools import combinations

import pytest

from taxotrend.core.matrices import find_nearest_neighbours, count_cooccurrences
from tests.support import assert_same_rows, make_df


def test_cooccurrence_counts_match_brute_force(spark):
    rng = random.Random(0)
    items = [f"t{n}" for n in range(40)] + ["", "Ａ", "𝔸"]
    itemsets = [rng.sample(items, rng.randint(0, 4)) for _ in range(9000)] + [items]
    expected = Counter(
        pair for itemset in itemsets for pair in combinations(sorted(itemset), 2)
    )
    itemsets_df = make_df(
        spark, [(itemset,) for itemset in itemsets], "items array<string>"
    ).coalesce(2)
    assert_same_rows(
        count_cooccurrences(itemsets_df, tile_size=16),
        [(*pair, count) for pair, count in expected.items()],
    )


@pytest.mark.parametrize("only_positive", [False, True])
def test_nearest_neighbours_match_brute_force(spark, only_positive):
    rng = random.Random(1)
    group_sizes = {"a": 40, "b": 3, "c": 1}
    keys = [
        (group, f"v{n}") for group, size in group_sizes.items() for n in range(size)
    ]
    # Use small integers to produce many exact ties.
    vectors = {
        key: {dim: rng.randint(1, 2) for dim in rng.sample(range(12), 2)}
        for key in keys
    }
    offsets = {key: rng.randint(0, 1) for key in keys}

    expected = []
    for key, vector in vectors.items():
        negated_scores = [
            (
                offsets[key] * offsets[other_key]
                - sum(
                    vector.get(dim, 0) * value for dim, value in other_vector.items()
                ),
                other_key[1],
            )
            for other_key, other_vector in vectors.items()
            if other_key[0] == key[0] and other_key != key
        ]
        nearest = sorted(
            pair for pair in negated_scores if pair[0] < 0 or not only_positive
        )[:3]
        expected += [
            (*key, rank, tid, float(-negated_score))
            for rank, (negated_score, tid) in enumerate(nearest, 1)
        ]

    vectors_df = make_df(
        spark,
        [
            (*key, list(vector), list(vector.values()), offsets[key])
            for key, vector in vectors.items()
        ],
        "house string, tid string, dimensions array<int>, values array<double>, offset double",
    )
    result_df = find_nearest_neighbours(
        vectors_df, ["house"], ["tid"], 3, only_positive, tile_size=8
    )
    assert_same_rows(result_df, expected)

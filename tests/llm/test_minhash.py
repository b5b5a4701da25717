import random

import numpy as np
import pyarrow as pa
import pytest

from taxotrend.llm import minhash, queries
from taxotrend.llm.shingles import build_shingle_sets, signatures
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_column,
    words,
)
from tests.support import assert_same_rows


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def assert_matches_brute_force(result, texts, threshold_percent):
    expected = brute_force.near_duplicates(texts, threshold_percent)
    assert_same_rows(result, [(doc_id, *row) for doc_id, row in expected.items()])


def test_signature_collisions_follow_binomial_distribution():
    texts = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 94)
        for n in range(400)
        for shift in (0, 10)
    ]
    signature_matrix = signatures(build_shingle_sets(pa.array(texts), 5), 128)
    collisions = (signature_matrix[0::2] == signature_matrix[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 128, abs=1)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.15)
    assert collisions.min() > minhash.SimilarityConfig(80).min_collisions()


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    long_text = generate_text(0, 150_000)
    texts = {
        1: make_numbered_words(0, 104),
        2: make_numbered_words(0, 89),
        3: make_numbered_words(200, 304),
        4: make_numbered_words(200, 288),
        **{20 - n: make_numbered_words(500 + 6 * n, 600 + 6 * n) for n in range(6)},
        **{
            30: None,
            31: "",
            32: " \t\n",
            33: "A\vb  C",
            34: " a b c\r",
            35: "a b",
            36: "a b",
        },
        **{
            40: "É",
            41: "é",
            42: "x " * 9,
            43: "x " * 5,
            50: long_text,
            51: f"{long_text} end",
        },
    }
    result = minhash.find_near_duplicates(
        documents(spark, texts), minhash.SimilarityConfig(85)
    ).toArrow()
    assert_matches_brute_force(result, texts, 85)
    components = dict(
        zip(result["doc_id"].to_pylist(), result["component_id"].to_pylist())
    )
    assert [components[i] for i in (2, 4, 20, 31, 34, 41, 43, 51)] == [
        1,
        4,
        15,
        31,
        33,
        41,
        42,
        50,
    ]


def test_large_near_duplicate_cluster_split_into_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    variants = [words(rng, 110)]
    for _ in range(150):
        variant = list(rng.choice(variants[-12:] + variants[:1] * 12))
        for _ in range(rng.choice([1, 1, 2, 3])):
            variant[rng.randrange(len(variant))] = rng.choice("abc")
        variants.append(variant)
    texts = dict(zip(rng.sample(range(1000), len(variants)), map(" ".join, variants)))
    result = minhash.find_near_duplicates(
        documents(spark, texts), minhash.SimilarityConfig(85), block_shingles=2_000
    )
    assert_matches_brute_force(result, texts, 85)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} x"),
        (None, text_a),
        (6, text_b),
        (7, None),
        (8, None),
    ]
    result = minhash.drop_near_duplicates(documents(spark, rows)).toArrow()
    assert_same_rows(
        result.select(["doc_id", "text"]),
        [(5, text_a), (6, text_b), (7, None), (8, None)],
    )
    assert_colliding_columns_preserved(result)


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    assert_matches_brute_force(
        queries.near_duplicate_documents(spark, sample_dir), texts, 85
    )

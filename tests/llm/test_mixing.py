import random
from collections import Counter
from itertools import batched, cycle

import pytest
from pyspark.sql import functions as F

from taxotrend.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

DOC_SIZES_SCHEMA = "doc_id long, source string, n long"
WEIGHTS = {"a": 7.0, "b": 3.1, "c": 1.0, "d": 0.13}
RULE = mixing.MixRule(total_ratio=0.8, max_epochs=3, shards=8, block_tokens=10)


@pytest.fixture(scope="module")
def rows(spark):
    """Return document sizes for four sources of 600 tokens each."""
    sizes = [0, 1, 9, 25, 40] * 8
    return make_df(
        spark,
        [(100 * ord(s) + n, s, size) for s in WEIGHTS for n, size in enumerate(sizes)],
        DOC_SIZES_SCHEMA,
    )


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def mix(rows, weights):
    return mixing.SourceMix(add_colliding_columns(rows), weights, "n", RULE)


def test_quotas_match_sainte_lague_allocation(mix):
    shards = enumerate(batched(brute_force.sainte_lague(WEIGHTS, 192), 24))
    assert_same_rows(
        mix.quotas,
        [
            (n, s, block_sources.count(s))
            for n, block_sources in shards
            for s in WEIGHTS
        ],
    )


def test_pieces_fill_quotas_without_repeating_tokens_within_an_epoch(mix):
    pieces = mix.pieces().collect()
    token_usage = Counter()
    tokens_by_quota = Counter()
    tokens_by_doc = Counter()
    for piece in pieces:
        assert 0 <= piece.first_token < piece.first_token + piece.tokens <= piece.n
        tokens_by_quota[piece.shard, piece.source] += piece.tokens
        tokens_by_doc[piece.doc_id] += piece.tokens
        token_usage.update(
            (piece.source, piece.doc_id, piece.first_token + n)
            for n in range(piece.tokens)
        )
    assert tokens_by_quota == Counter(
        {(q.shard, q.source): 10 * q.blocks for q in mix.quotas.collect()}
    )
    assert tokens_by_doc == Counter(
        dict(mix.documents().select("doc_id", "taken").collect())
    )
    # The first source's 120 blocks are exactly two epochs.
    assert {(key[0], n) for key, n in token_usage.items()} == {
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    }


def test_whole_documents_are_repeated_by_rounded_epoch_count(mix):
    expected = {
        row.doc_id: int(row.taken / row.n + 0.5)
        for row in mix.documents().collect()
        if row.n
    }
    result = mix.whole_documents().toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(expected)
    assert_colliding_columns_preserved(result)


def test_result_is_independent_of_input_partitioning(mix, rows, weights):
    repartitioned_mix = mixing.SourceMix(rows.repartition(5, "n"), weights, "n", RULE)
    assert_same_rows(
        *(m.documents().select("doc_id", "taken") for m in (mix, repartitioned_mix))
    )


def test_handles_edge_case_rows_and_zero_or_missing_weights(spark):
    rows = [
        (None, None, 5),
        (None, None, 5),
        (1, "a", None),
        (2, "a", -4),
        (3, "b", 9),
        (4, "c", 9),
    ]
    weights = make_df(
        spark,
        [(None, 1.0), ("a", 1.0), ("b", 0.0), ("z", 5.0)],
        "source string, weight double",
    )
    mix = mixing.SourceMix(
        make_df(spark, rows, DOC_SIZES_SCHEMA),
        weights,
        "n",
        mixing.MixRule(9.0, max_epochs=2),
    )
    expected = [(None, 5, 20.0, 10)] * 2 + [
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (3, 9, 0.0, 0),
        (4, 9, 0.0, 0),
    ]
    assert_same_rows(
        mix.documents().select("doc_id", "size", "target", "taken"), expected
    )


def test_query_redistributes_excess_over_cap_and_meets_targets(spark, tmp_path):
    rng = random.Random(0)
    # Sorted by code point; the last two would sort differently in UTF-16.
    sources = ["", "B", "a", "hot", "Ａ", "𝔸", None]
    texts = [
        None,
        "",
        " a b\vc ",
        generate_text(0, 20_000),
        *(generate_text(n, rng.randrange(200)) for n in range(400)),
    ]
    rows = [
        (n, text, None, rng.choice(sources + ["hot"] * 3), None)
        for n, text in enumerate(texts)
    ]
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(brute_force.WORD_PATTERN.findall(text or ""))
    targets = brute_force.compute_source_targets(
        sizes, dict(zip(sources, cycle([5, 2, 1]))), 1.5, 2
    )

    result = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    source_totals = result.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        F.bool_and(F.col("taken") <= 2 * F.col("size")).alias("capped"),
    )
    for row in source_totals.collect():
        assert (row.source_size, row.target) == (
            sizes.pop(row.source),
            pytest.approx(targets[row.source]),
        )
        assert row.capped and row.taken == pytest.approx(row.target, rel=0.01)
    assert not sizes

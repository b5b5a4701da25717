import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from taxotrend.core.scratch import ScratchTable, materialise
from taxotrend.llm import queries, suffix_dedup
from taxotrend.llm.batches import BATCH_BYTES, BATCH_SETTING
from taxotrend.llm.block_sort import BlockSorter
from taxotrend.llm.byte_records import dense_ranks, to_numbers
from taxotrend.llm.difference_cover import suffix_order
from taxotrend.llm.text_blocks import iter_blocks, pack_blocks, window_starts
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_column,
)
from tests.support import assert_same_rows, make_df


def to_result_tuples(result):
    return [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["removed"]],
            row["kept"],
        )
        for row in result.to_pylist()
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(
        np.uint8,
        st.tuples(st.integers(0, 300), st.integers(1, 20)),
        elements=st.sampled_from([0, 1, 255]),
    )
)
def test_dense_ranks_orders_byte_rows_lexicographically(rows):
    distinct = sorted(set(map(bytes, rows)))
    assert dense_ranks(rows).tolist() == [distinct.index(bytes(row)) for row in rows]


def test_difference_cover_suffix_ranks_match_naive_sort_across_blocks(spark):
    rng, depth = random.Random(0), 50
    texts = [
        bytes(rng.choices(b"\x00a\xff", [1, 60, 1], k=rng.randint(depth, 700)))
        for _ in range(12)
    ]
    chunks_df = make_df(
        spark,
        [(0, 0, 0, text) for text in texts],
        "id long, digest long, start long, text binary",
    )
    blocks_df = materialise(pack_blocks(chunks_df, depth, block_bytes=400))
    sorter = BlockSorter.fitted_to(blocks_df, range_records=300)
    with suffix_order(blocks_df, sorter, depth) as (prepared, ordering):
        ranked, rank_width = sorter.with_ranks(
            prepared, ordering, "ranks", blocks_df.columns
        )

    actual = [
        (bytes(block["text"][offset : offset + depth]), rank)
        for block in iter_blocks(ranked.rows.toArrow())
        for offset, rank in zip(
            window_starts(block, depth),
            to_numbers(block["ranks"].reshape(-1, rank_width)),
        )
    ]
    prefixes = [
        text[n : n + depth] for text in texts for n in range(len(text) - depth + 1)
    ]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert sorted(actual) == sorted((prefix, ranks[prefix]) for prefix in prefixes)


@pytest.mark.parametrize("min_bytes", [3, 13, 50])
def test_small_blocks_and_ranges_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    source = generate_text(0, 300)
    texts = {
        -(2**63): "ab" * 40,
        2**63 - 1: "ba" * 40 + "!",
        1: None,
        2: "",
        3: "ab",
        4: "ab",
    }
    for doc_id in rng.sample(range(5, 999), 60):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 5))]
        texts[doc_id] = rng.choice(["", "😀"]).join(
            source[n : n + rng.randint(30, 90)] for n in starts
        )
    texts |= {
        1000: source * 3,
        1001: source * 3,
        1002: "z" * 5_000,
        1003: "z" * 49,
        1004: "z" * 50,
    }
    docs_df = documents(spark, texts).repartition(3)
    result = suffix_dedup.remove_duplicate_substrings(
        docs_df, min_bytes, block_bytes=1_500, range_records=900
    ).toArrow()
    expected = brute_force.remove_repeated_spans(texts, min_bytes)
    assert_same_rows(
        to_result_tuples(result), [(doc_id, *row) for doc_id, row in expected.items()]
    )
    assert_colliding_columns_preserved(result)


def test_matches_respect_document_boundaries_and_require_lower_doc_id(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "bcde"),
        (None, "wxyz"),
        (4, "wxyzwxyz"),
        (4, "wxyzwxyz"),
    ]
    rows += [(4, "wxyz"), (5, "-wxyz"), (5, "other")]
    result = suffix_dedup.remove_duplicate_substrings(
        documents(spark, rows), min_bytes=4
    ).toArrow()
    unchanged = [
        (doc_id, [], text.encode()) for doc_id, text in rows if text != "-wxyz"
    ]
    assert_same_rows(to_result_tuples(result), [*unchanged, (5, [(1, 5)], b"-")])


def test_blocks_per_row_group_are_bounded(spark, monkeypatch):
    row_group_sizes = []
    original_init = ScratchTable.__init__

    def init_and_record_sizes(table, *args):
        original_init(table, *args)
        if "lengths" in table.rows.columns:
            for footer in map(pq.read_metadata, table.rows.inputFiles()):
                row_group_sizes.extend(
                    group["num_rows"] for group in footer.to_dict()["row_groups"]
                )

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_sizes)
    session = spark.newSession()
    text = generate_text(0, 2_000)
    docs_df = documents(session, {1: text, 2: f"{text}!"})
    result_df = suffix_dedup.remove_duplicate_substrings(
        docs_df, min_bytes=8, block_bytes=200
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, text.encode()), (2, b"!")]
    )
    assert sum(row_group_sizes) > 100 and max(row_group_sizes) <= 4
    assert session.conf.get(BATCH_SETTING) == str(BATCH_BYTES)


def test_small_arrow_batches_are_packed_into_full_blocks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    columns = ("id", "id AS digest", "id AS start", "binary(repeat('x', 100)) AS text")
    chunks_df = spark.range(40, numPartitions=1).selectExpr(*columns)
    assert [
        len(row.text) for row in pack_blocks(chunks_df, 50, block_bytes=1_000).collect()
    ] == [1_000] * 4


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    expected = []
    for doc_id, (spans, deduplicated) in brute_force.remove_repeated_spans(
        texts, 50
    ).items():
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)

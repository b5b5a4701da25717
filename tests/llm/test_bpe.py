import hashlib
import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from taxotrend.llm import bpe, queries
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_column,
)
from tests.support import assert_same_rows, get_final_plan, make_df

TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "It's  ΟΔΟΣ İstanbul's 1234... é ́x\r\n\nend    tab\there "),
    (5, "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> 😀漢字\x00\x1c"),
    (6, "x" * 20_000),
    (7, generate_text(0, 300_000)),
    (8, "the same row"),
    (8, "the same row"),
    (8, "another text of that id"),
    (None, "no id at all"),
    (None, "no id either"),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(
    ("name", "common_words"), [("word_bpe_49k.json", 500), ("byte_bpe_50k.json", 0)]
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, common_words):
    vocabulary = bpe.Vocabulary(name)
    tokenizer = load_reference_tokenizer(name)
    encoded = bpe.encode(documents(spark, TEXTS), vocabulary, common_words)
    result = bpe.decode(
        encoded.withColumn("encoded", encoded["ids"]), vocabulary
    ).toArrow()
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in TEXTS
    ]
    expected = [
        (i, ids, tokenizer.decode(ids, False))
        for (i, _), ids in zip(TEXTS, expected_ids)
    ]
    assert_same_rows(result.select(["doc_id", "encoded", "text"]), expected)
    assert_colliding_columns_preserved(result)


def test_decode_skips_unknown_ids_and_handles_truncated_utf8_without_shuffle(spark):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    truncated_ids = tokenizer.encode("a😀").ids[:-1]
    rows = [(1, None), (2, []), (3, [None, -1, 64, 10**6]), (4, truncated_ids)]
    decoded = bpe.decode(
        make_df(spark, rows, "doc_id long, ids array<int>"),
        bpe.Vocabulary("byte_bpe_50k.json"),
    )
    assert_same_rows(
        decoded, [(1, ""), (2, ""), (3, "a"), (4, tokenizer.decode(truncated_ids))]
    )
    assert "BroadcastHashJoin" in get_final_plan(
        decoded
    ) and "+- Exchange" not in get_final_plan(decoded)


def test_round_trip_query_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = load_reference_tokenizer(queries.VOCABULARY_FILE)
    expected = []
    for doc_id, text in read_column(sample_dir, "documents", "text").items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def megabytes_after_each_task(tasks):
    """Encode one partition of random words per task and return the process RSS (MiB) after each."""
    vocabulary = bpe.Vocabulary(queries.VOCABULARY_FILE)
    rng = np.random.default_rng(0)
    rss_mib = []
    for _ in range(tasks):
        letters = rng.integers(ord("a"), ord("z"), (10_000, 10), np.uint8)
        batches = iter(
            [pa.record_batch({"word": [bytes(word).decode() for word in letters]})]
        )
        (encoded,) = bpe._encode_words(
            batches, vocabulary.definition, vocabulary.id_type
        )
        assert encoded.num_rows == len(letters)
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        rss_mib.append(resident_pages * os.sysconf("SC_PAGE_SIZE") >> 20)
    return rss_mib


def test_reused_worker_does_not_leak_memory_across_tasks():
    # Use a fresh process, since memory freed by other tests would hide the growth.
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        rss_mib = worker.submit(megabytes_after_each_task, 20).result()
    assert rss_mib[-1] - rss_mib[1] < 20

"""All credentials in these tests are fake, and most are randomly generated."""

import hashlib
import math
import random
import string

import pytest

from taxotrend.llm import automata, queries, secret_scan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_column,
)
from tests.support import make_df


def generate_fake_keys(seed, count):
    rng = random.Random(seed)
    return [
        "demo_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def formats(spark):
    examples = [("demo", key) for key in generate_fake_keys(0, 100)] + [
        (None, "x"),
        ("demo", None),
    ]
    background_words = secret_scan.sample_background_words(
        documents(spark, {1: generate_text(0, 3_000), 2: None})
    )
    return secret_scan.fit_formats(
        make_df(spark, examples, "kind string, value string"), background_words
    )


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)
    model = automata.infer_automaton(
        "xy" + "ab" * int(rng.expovariate(math.log(2))) for _ in range(5_000)
    )
    assert len(model.moves) == 4
    for repeats in (0, 3, 30):
        expected = (repeats + 1) * math.log(0.5)
        assert model.log_likelihood("xy" + "ab" * repeats) == pytest.approx(
            expected, rel=0.05
        )
    assert model.log_likelihood("yxab") < -10


def test_learned_format_detects_unseen_keys_without_false_positives(spark, formats):
    texts = {n: f"😀 {key}." for n, key in enumerate(generate_fake_keys(1, 50))}
    texts[50] = "kalominerusavowizuba 12345678901234567890 " + generate_text(9, 5_000)
    result = secret_scan.find_secrets(documents(spark, texts), formats).collect()
    actual = [
        [(s.kind, s.start, s.end, s.format) for s in row.secrets] for row in result
    ]
    assert actual == [[("format", 2, 31, "demo")]] * 50 + [[]]


def test_rule_based_matches_are_always_retained(spark, formats):
    hex_key = "0123456789abcdef" * 2
    texts = [
        None,
        "",
        f'é😀 API_KEY\' :  "{hex_key}" {hex_key[1:]} {hex_key.upper()}',
        "token=short12 token=secret=1 toKen=ab, toKen=12345678 passwd\t=12345678",
        "AKIA" + "0" * 11 + " xAKIAAKIA" + "0" * 8,
        generate_text(0, 200_000) + " password=" + "z" * 100_000,
    ]
    rows = [(None, text) for text in texts * 2]
    result = secret_scan.find_secrets(documents(spark, rows), formats).toArrow()
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in secrets if s["kind"] != "format"]
        for secrets in result["secrets"].to_pylist()
    ]
    assert actual == [brute_force.find_secret_matches(text) for _, text in rows]
    assert list(map(len, actual)) == [0, 0, 2, 1, 1, 1] * 2
    assert_colliding_columns_preserved(result)


def test_secret_spans_matches_brute_force(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "text")
    result = queries.secret_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        rule_matches = brute_force.find_secret_matches(texts[row.doc_id])
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in rule_matches
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )

"""These tests use nonsense words as placeholders for offensive terms."""

import os
import random
import zlib

import numpy as np
import pytest

from taxotrend.llm import crf, queries, toxic_cues, toxicity
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_column,
    words,
    write_corpus,
)
from tests.support import make_df

LABELLED_TEXT_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def make_labelled_corpus(size):
    """Build a corpus with insults in every fifth text: a fixed word or a randomly suffixed stem."""
    rng, rows = random.Random(0), []
    for doc_id in range(size):
        tokens = words(rng, rng.randint(10, 120))
        for _ in range(2 if doc_id % 5 == 0 else 0):
            insult = "Grubnik" if doc_id % 10 else "xorph" + words(rng, 1)[0]
            tokens.insert(rng.randrange(len(tokens)), insult)
        rows.append((doc_id, " ".join(tokens), int(doc_id % 5 == 0)))
    return rows


@pytest.mark.parametrize("transition", [-3.0, 0.0, 9.0])
def test_vectorised_forward_backward_matches_brute_force(transition):
    scores = np.random.default_rng(0).normal(-transition, 3, 11)
    is_start = np.arange(11) % 7 == 0
    marginals, pair_count, log_normaliser = brute_force.compute_chain_posterior(
        scores, is_start, transition
    )
    posterior = crf.forward_backward(
        np.tile(scores, 30), np.tile(is_start, 30), transition
    )
    assert posterior.marginals == pytest.approx(np.tile(marginals, 30))
    assert posterior[1:] == pytest.approx((30 * pair_count, 30 * log_normaliser))


def test_tagger_learns_labelled_spans_and_returns_code_point_offsets(spark):
    training_rows = [
        (None, None),
        ("", []),
        ("odd spans", [None, {"start": 5, "end": 2}, {"start": 99, "end": 200}]),
    ]
    for seed in range(40):
        prefix = generate_text(seed, 9) + " "
        span = {"start": len(prefix), "end": len(prefix) + 11}
        training_rows += [
            (f"{prefix}zorp glimmo {generate_text(-seed, 5)}", [span]),
            (generate_text(seed + 50, 60), None),
        ]
    model = toxicity.Model(
        toxicity.fit_tagger(make_df(spark, training_rows, LABELLED_TEXT_SCHEMA))
    )

    long_text = generate_text(1, 200_000)
    texts = [
        (1, "😀 «ZORP glimmo»!"),
        (1, "😀 «ZORP glimmo»!"),
        (2, None),
        (3, ""),
        (None, "?!"),
    ]
    texts += [(4, long_text), (5, f"{long_text} zorp glimmo")]
    result = toxicity.score_documents(documents(spark, texts), model).toArrow()
    spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in result["spans"].to_pylist()
    ]
    assert spans == [[(3, 14)]] * 2 + [[]] * 4 + [
        [(len(long_text) + 1, len(long_text) + 12)]
    ]
    assert result["score"].to_pylist() == pytest.approx([1, 1, 0, 0, 0, 0, 1], abs=0.05)
    assert_colliding_columns_preserved(result)


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = make_labelled_corpus(400)
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, text, None, None, None) for doc_id, text, _ in rows],
        labels=[
            (i, None, 1 - toxic if i in held_out_ids else toxic) for i, _, toxic in rows
        ]
        + [(999, 1, None)],
    )
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert [predictions[doc_id].predicted for doc_id, _, _ in rows] == [
        toxic for _, _, toxic in rows
    ]


def test_benign_words_in_near_duplicate_toxic_texts_are_not_cues(spark):
    rows = [(text, bool(toxic)) for _, text, toxic in make_labelled_corpus(300)]
    rows += [(f"quillet {generate_text(0, 80)} grubnik {i}", True) for i in range(150)]
    labelled_rows = toxic_cues.mark_cues(
        make_df(spark, rows, "text string, toxic boolean")
    ).collect()
    cues = {
        row.text[span.start : span.end].lower()[:5]
        for row in labelled_rows
        for span in row.spans
    }
    assert cues == {"grubn", "xorph"}


def test_held_out_accuracy_on_realistic_data(spark):
    # Smaller datasets have too few labels to cover every insult type.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_column(data_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 0.01 * outcomes.count((0, 0))
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0))

"""Toxic span detection and document scoring with a conditional random field (CRF).

``fit_tagger`` trains on texts with annotated spans. When only document-level labels are available,
``fit_model`` first annotates the words that explain those labels, then fits a document classifier
on the span evidence. ``score_documents`` applies the trained model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import (
    list_array,
    flatten_lists,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from taxotrend.llm.batches import limit_arrow_batch_size
from taxotrend.llm.crf import Tagger, fit
from taxotrend.llm.keys import unpack_row, pack_row
from taxotrend.llm.optimise import fit_logistic, sigmoid
from taxotrend.llm.token_features import NUM_FEATURES, Tokeniser, Tokens
from taxotrend.llm.toxic_cues import mark_cues

DOCUMENTS_PER_LABEL = 5_000
PASSAGES_PER_KIND = 4_096
PASSAGE_TOKENS = 16
SPAN_PROBABILITY = 0.3
_L2_PENALTY = 0.05
_MAX_ITERATIONS = 150
# Regularisation penalties for the document-level features (signals), in order: evidence of the
# strongest span, evidence of the remaining spans, document length and intercept.
_SIGNAL_PENALTIES = np.array([0.3, 0.3, 3.0, 0.01])
_SCORED_SCHEMA = """
    score double, spans array<struct<start: long, end: long, probability: double>>,
    signals array<double>
"""
_PASSAGES_SCHEMA = (
    "kind string, difficulty double, features array<long>, tags array<boolean>"
)


@dataclass(frozen=True)
class Model:
    """A span tagger plus logistic regression weights that map document signals to a label.

    A span's evidence is the negative log probability that it is not toxic. Without weights, a
    document's score is the probability that at least one of its spans is toxic.
    """

    tagger: Tagger
    document_weights: np.ndarray | None = None


def fit_model(sample: DataFrame) -> Model:
    """Fit a model on a bounded ``text``/``toxic`` sample, e.g. from ``sample_labelled_documents``.

    A tagger is overconfident on its training data, so the regression uses two-fold cross-fitting:
    each fold is scored by a tagger trained on the other. Unless the sample contains both labels,
    the model flags nothing as toxic.
    """
    with ScratchTable(mark_cues(sample)) as annotated:
        tagger = fit_tagger(annotated)
        if len(tagger.features) == 0:
            return Model(tagger)
        fold_a, fold_b = (
            annotated.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == n) for n in (0, 1)
        )
        holdout = pa.concat_tables(
            [
                _compute_holdout_signals(fold_a, fold_b),
                _compute_holdout_signals(fold_b, fold_a),
            ]
        )
    signals = flatten_lists(holdout["signals"])[0].reshape(holdout.num_rows, -1)
    order = np.lexsort(signals.T)
    weights = fit_logistic(
        signals[order], holdout["toxic"].to_numpy()[order], _SIGNAL_PENALTIES
    )
    return Model(tagger, weights)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Sample up to ``documents_per_label`` documents per class, returning ``text`` and ``toxic``.

    Sampling is by id hash. Null ids, labels and texts are dropped. An id with multiple labels is
    toxic if any label is 1; an id with multiple texts keeps the first in sort order.
    """
    doc_id = F.col(id_column).alias("id")
    label = F.col(label_column).cast("int")
    valid_labels = labels.select(doc_id, (label == 1).alias("toxic")).dropna()
    labels_by_id = valid_labels.groupBy("id").agg(F.bool_or("toxic").alias("toxic"))
    toxic, clean = (
        labels_by_id.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("id"))
        .limit(documents_per_label)
        for is_toxic in (True, False)
    )
    texts = documents.select(doc_id, F.col(text_column).alias("text")).dropna()
    sampled = texts.join(F.broadcast(toxic.union(clean)), "id")
    return top_k_per_group(sampled, ["id"], 1, "text").select("text", "toxic")


def fit_tagger(
    annotated: DataFrame, passages_per_kind: int = PASSAGES_PER_KIND
) -> Tagger:
    """Fit a tagger on ``text`` and toxic ``spans``, each with a ``start`` and exclusive ``end``.

    Training uses passages of ``PASSAGE_TOKENS`` tokens, with up to ``passages_per_kind`` each of
    positives (any toxic token), negatives, and hard negatives (the clean passages scored highest by
    an initial fit). Null texts and spans are treated as empty. If no token is toxic, the tagger
    flags nothing as toxic.
    """
    limit_arrow_batch_size(annotated.sparkSession)
    spans = F.transform("spans", lambda span: F.array(span["start"], span["end"]))
    valid_spans = F.filter(spans, lambda bounds: bounds[0] < bounds[1])
    examples = annotated.select(
        F.make_valid_utf8("text").alias("text"),
        F.flatten(valid_spans).cast("array<long>").alias("ends"),
    )
    tagger, samples = None, []
    for kinds in (["toxic", "clean"], ["clean"]):
        candidates = examples.mapInArrow(
            partial(_extract_tagged_passages, tagger=tagger), _PASSAGES_SCHEMA
        )
        for kind in kinds:
            kind_candidates = candidates.filter(F.col("kind") == kind)
            ranked = kind_candidates.orderBy(
                F.desc("difficulty"), F.xxhash64("features")
            )
            samples.append(ranked.limit(passages_per_kind).toArrow())
        passages = pa.concat_tables(samples)
        features, _ = flatten_lists(passages["features"])
        tags, offsets = flatten_lists(passages["tags"])
        is_passage_start = np.isin(np.arange(len(tags)), offsets)
        tagger = fit(
            features.reshape(-1, NUM_FEATURES),
            is_passage_start,
            tags.astype(bool),
            _L2_PENALTY,
            _MAX_ITERATIONS,
        )
    return tagger


def score_documents(
    documents: DataFrame,
    model: Model,
    span_probability: float = SPAN_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1 and the toxic ``spans`` to each row.

    A span is a run of tokens with marginals of at least ``span_probability``. It has a ``start``
    and an exclusive ``end`` in code points, and its maximum marginal as ``probability``. A text
    with no spans uses only its maximum marginal as evidence, so length alone cannot make it toxic.
    Null texts and texts with no words score 0. Rows are scored independently, without a shuffle.
    Other columns are preserved unless overwritten by an output column.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = documents.select(
        pack_row(documents),
        _build_score_column(model, span_probability, text_column).alias("found"),
    )
    return unpack_row(scored, score=F.col("found.score"), spans=F.col("found.spans"))


def _compute_holdout_signals(training: DataFrame, holdout: DataFrame) -> pa.Table:
    prediction = _build_score_column(
        Model(fit_tagger(training)), SPAN_PROBABILITY, "text"
    )
    return holdout.select(
        prediction["signals"].alias("signals"), F.col("toxic").cast("double")
    ).toArrow()


def _build_score_column(
    model: Model, span_probability: float, text_column: str
) -> Column:
    @F.arrow_udf(_SCORED_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = Tokeniser()
        for texts in batches:
            chunks = (tokens for _, tokens in tokeniser.in_parts(texts))
            yield pa.concat_arrays(
                [_score_tokens(tokens, model, span_probability) for tokens in chunks]
            )

    return score_batches(F.make_valid_utf8(text_column))


def _extract_tagged_passages(
    batches: Iterator[pa.RecordBatch], tagger: Tagger | None
) -> Iterator[pa.RecordBatch]:
    """Yield tagged passages; ``difficulty`` is the maximum marginal under ``tagger``, if given."""
    tokeniser = Tokeniser()
    for batch in batches:
        for row_slice, tokens in tokeniser.in_parts(batch["text"]):
            tags = _get_span_token_mask(
                tokens, *flatten_lists(batch["ends"][row_slice])
            )
            positions = np.arange(len(tags)) - tokens.offsets[tokens.owners]
            starts = np.flatnonzero(positions % PASSAGE_TOKENS == 0)
            offsets = np.append(starts, len(tags))
            kinds = np.where(np.logical_or.reduceat(tags, starts), "toxic", "clean")
            marginals = np.zeros(len(tags))
            if tagger:
                marginals = tagger.marginals(tokens.features, tokens.first)
            yield pa.record_batch(
                {
                    "kind": pa.array(kinds, pa.string()),
                    "difficulty": np.maximum.reduceat(marginals, starts),
                    "features": list_array(
                        tokens.features.ravel(), offsets * NUM_FEATURES
                    ),
                    "tags": list_array(tags, offsets),
                }
            )


def _get_span_token_mask(
    tokens: Tokens, bounds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens overlapping a span, given each text's interleaved starts and ends."""
    bounds = (
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32
    ) + bounds.clip(0, 1 << 31)
    span_starts = np.searchsorted(
        (tokens.owners << 32) + tokens.ends, bounds[0::2], "right"
    )
    span_ends = np.searchsorted((tokens.owners << 32) + tokens.starts, bounds[1::2])
    mask = np.zeros(len(tokens.first), bool)
    mask[concat_ranges(span_starts, span_ends - span_starts)] = True
    return mask


def _score_tokens(
    tokens: Tokens, model: Model, span_probability: float
) -> pa.StructArray:
    marginals = model.tagger.marginals(tokens.features, tokens.first)
    span_starts, span_ends = find_true_runs(
        marginals >= span_probability, tokens.offsets
    )
    span_lengths = span_ends - span_starts
    span_maxima = np.maximum.reduceat(
        marginals[concat_ranges(span_starts, span_lengths)],
        lengths_to_offsets(span_lengths)[:-1],
    )
    token_counts = np.diff(tokens.offsets)
    document_maxima = np.zeros(len(token_counts))
    np.maximum.at(document_maxima, tokens.owners, marginals)
    # Average a document's spans that start with the same word, so repeats don't inflate evidence.
    span_keys = np.c_[tokens.owners[span_starts], tokens.features[span_starts, 0]]
    _, key_indices, key_counts = np.unique(
        span_keys, axis=0, return_inverse=True, return_counts=True
    )
    total_evidence = np.bincount(
        tokens.owners[span_starts],
        _neg_log_complement(span_maxima) / key_counts[key_indices],
        len(token_counts),
    )
    max_evidence = _neg_log_complement(document_maxima)
    other_evidence = np.maximum(total_evidence - max_evidence, 0)
    signals = np.c_[
        np.log1p([max_evidence, other_evidence, token_counts / 1000]).T,
        np.ones(len(token_counts)),
    ]
    if model.document_weights is None:
        scores = -np.expm1(-max_evidence - other_evidence)
    else:
        scores = sigmoid(signals @ model.document_weights) * (token_counts > 0)
    spans = pa.StructArray.from_arrays(
        [tokens.starts[span_starts], tokens.ends[span_ends - 1], span_maxima],
        ["start", "end", "probability"],
    )
    spans_by_document = list_array(spans, np.searchsorted(span_starts, tokens.offsets))
    columns = [scores, spans_by_document, matrix_to_list_array(signals)]
    return pa.StructArray.from_arrays(columns, ["score", "spans", "signals"])


def _neg_log_complement(marginals: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.minimum(marginals, 1 - 1e-9))

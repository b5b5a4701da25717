"""Weak supervision: derive token labels from document toxicity labels by finding cue words."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import list_array, flatten_lists, mix64
from taxotrend.llm.batches import limit_arrow_batch_size
from taxotrend.llm.crf import find_feature_occurrences
from taxotrend.llm.token_features import NUM_OWN_FEATURES, Tokeniser

MAX_CUES = 2_000
# A cue must be at least this many times as frequent in toxic documents as in clean ones.
CUE_RATIO = 12
MIN_CUE_DOCUMENTS = 3
# Cap on a feature's count per document. Each distinct context is counted once.
_USES_PER_DOCUMENT = 3


def mark_cues(sample: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Return the ``text``, ``toxic`` label and cue word ``spans`` for a bounded sample.

    A cue is a word or prefix that is significantly overrepresented in toxic documents and rare in
    clean ones; only the ``max_cues`` most significant are considered. Words matching a cue are
    marked in toxic documents only. Near-duplicates are counted once, since they would otherwise
    make all of their words appear significant.
    """
    limit_arrow_batch_size(sample.sparkSession)
    labelled = sample.select(F.make_valid_utf8("text").alias("text"), "toxic").dropna()
    schema = "text string, toxic boolean, family long, features array<long>"
    with_features = labelled.mapInArrow(_extract_features, schema)
    documents = ScratchTable(
        top_k_per_group(with_features, ["family", "toxic"], 1, "text")
    ).rows
    cues = _filter_independent_cues(
        documents, _select_significant_features(documents, max_cues)
    )
    return documents.select("text", "toxic").mapInArrow(
        partial(_mark_cue_spans, cues=cues),
        "text string, toxic boolean, spans array<struct<start: long, end: long>>",
    )


def _select_significant_features(documents: DataFrame, max_cues: int) -> np.ndarray:
    """Select the features that pass a likelihood ratio test, corrected for multiple testing."""
    is_toxic = F.col("toxic")
    counts = [
        F.count_if(is_toxic).alias("in_toxic"),
        F.count_if(~is_toxic).alias("in_clean"),
    ]
    toxic_feature_count = F.sum(F.when(is_toxic, F.size("features")))
    num_toxic, num_clean, num_tests = documents.agg(
        *counts, toxic_feature_count
    ).first()
    if not (num_clean and num_tests):
        return np.zeros(0, np.int64)
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    log_likelihood_ratio = sum(
        F.zeroifnull(
            observed
            * F.log(observed / (in_toxic + in_clean) * (num_toxic + num_clean) / total)
        )
        for observed, total in ((in_toxic, num_toxic), (in_clean, num_clean))
    )
    frequencies = (
        documents.select(is_toxic, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*counts)
    )
    # By Zipf's law, about num_tests / in_toxic**2 features are as frequent as this one.
    is_significant = log_likelihood_ratio >= F.greatest(
        math.log(num_tests) - 2 * F.log(in_toxic), F.lit(math.log(20))
    )
    candidates = frequencies.filter(
        (in_toxic / num_toxic >= CUE_RATIO * in_clean / num_clean) & is_significant
    )
    top_features = candidates.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        max_cues
    )
    return top_features.toArrow()["feature"].to_numpy()


def _filter_independent_cues(documents: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Drop cues that have low support or nearly always occur with one at least twice as common."""
    toxic_features = documents.filter("toxic").select("features")
    matches = toxic_features.mapInArrow(
        partial(_find_cues, cues=cues), "cues array<int>"
    ).toArrow()
    indices, offsets = flatten_lists(matches["cues"])
    doc_cue_matrix = np.zeros((matches.num_rows, len(cues)), np.float32)
    doc_cue_matrix[
        np.repeat(np.arange(matches.num_rows), np.diff(offsets)), indices
    ] = 1
    cooccurrence = doc_cue_matrix.T @ doc_cue_matrix
    support = cooccurrence.diagonal()
    is_redundant = (cooccurrence >= 0.95 * support[:, None]) & (
        support >= 2 * support[:, None]
    )
    return cues[(support >= MIN_CUE_DOCUMENTS) & ~is_redundant.any(axis=1)]


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's word features, and a ``family`` MinHash for grouping near-duplicates."""
    tokeniser = Tokeniser()
    for batch in batches:
        for chunk, tokens in tokeniser.in_parts(batch["text"]):
            word, prev_word, next_word = tokens.features.view(np.uint64)[
                :, [0, -2, -1]
            ].T
            trigrams = mix64(mix64(mix64(prev_word) + word) + next_word).view(np.int64)
            min_hashes = np.full(len(tokens.offsets) - 1, np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, tokens.owners, trigrams)
            features = []
            for start, end in pairwise(tokens.offsets):
                positions = start + np.unique(trigrams[start:end], return_index=True)[1]
                hashes, counts = np.unique(
                    tokens.features[positions, :NUM_OWN_FEATURES], return_counts=True
                )
                features.append(
                    np.repeat(hashes, np.minimum(counts, _USES_PER_DOCUMENT))
                )
            with_family = batch[chunk].append_column("family", pa.array(min_hashes))
            yield with_family.append_column(
                "features", pa.array(features, pa.list_(pa.int64()))
            )


def _find_cues(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, offsets = flatten_lists(batch["features"])
        positions, indices = find_feature_occurrences(features[:, None], cues)
        yield pa.record_batch(
            {"cues": list_array(indices, np.searchsorted(positions, offsets))}
        )


def _mark_cue_spans(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    tokeniser = Tokeniser()
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk, tokens in tokeniser.in_parts(batch["text"]):
            cue_positions = np.unique(
                find_feature_occurrences(tokens.features, cues)[0]
            )
            cue_positions = cue_positions[is_toxic[chunk][tokens.owners[cue_positions]]]
            spans = pa.StructArray.from_arrays(
                [tokens.starts[cue_positions], tokens.ends[cue_positions]],
                ["start", "end"],
            )
            spans_by_text = list_array(
                spans, np.searchsorted(cue_positions, tokens.offsets)
            )
            yield batch[chunk].append_column("spans", spans_by_text)

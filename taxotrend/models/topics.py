"""Topic modelling of debates with latent Dirichlet allocation (LDA), using codes as terms."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.partitions import repartition_by_row_count
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import checkpoint, materialise
from taxotrend.functions import dirichlet
from taxotrend.functions.columns import ColumnOrName
from taxotrend.operators.rollup import explode_levels
from taxotrend.operators.sittings import aggregate_mentions

# Codes are hashed into a fixed number of buckets to bound the model size.
NUM_HASH_BUCKETS = 1 << 17
# The learning rate at step n (1-based) is (n + LEARNING_OFFSET) ** -LEARNING_DECAY.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# Approximate number of codes in each mini-batch of documents that a task processes.
_CODES_PER_BATCH = 1 << 15

_MIXTURES_SCHEMA = "filename string, topic_id int, weight double"
_TOPIC_CODES_SCHEMA = "topic_id int, position int, tid string, weight double"


@dataclass(frozen=True)
class TopicModelResult:
    """Topic weights per document (summing to 1) and the top codes per topic."""

    mixtures: DataFrame
    codes: DataFrame


@dataclass(frozen=True)
class _Model:
    """LDA state: a bucket-to-index lookup, topic ``affinities`` per index and the mixture prior."""

    indices: np.ndarray
    affinities: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(
        cls, buckets: np.ndarray, bucket_counts: np.ndarray, prior: np.ndarray
    ) -> "_Model":
        indices = np.zeros(NUM_HASH_BUCKETS, np.int32)
        indices[buckets] = np.arange(len(buckets))
        log_weights = dirichlet.dirichlet_expectation(bucket_counts, axis=0)
        return cls(
            indices,
            dirichlet.exp_float32(log_weights - log_weights.max(axis=1, keepdims=True)),
            prior,
        )


def fit_topic_model(
    facts: DataFrame,
    topics: int = 20,
    steps: int = 15,
    codes_per_topic: int = 10,
    seed: int = 0,
) -> TopicModelResult:
    """Fit LDA with variational Bayes (Hoffman, Blei and Bach, 2010) and infer topic mixtures.

    Each step is a full pass over the documents, which include their codes at every level. Tasks
    infer topic mixtures in batches, and Spark aggregates the resulting sufficient statistics.
    """
    if topics < 2:
        raise ValueError(f"topics must be at least 2, not {topics}")
    spark = facts.sparkSession
    documents = materialise(_build_bags_of_codes(facts))
    document_count = documents.count()
    if not document_count:
        return TopicModelResult(
            spark.createDataFrame([], _MIXTURES_SCHEMA),
            spark.createDataFrame([], _TOPIC_CODES_SCHEMA),
        )

    counts = documents.select(
        F.inline(F.arrays_zip("tids", "counts")).alias("tid", "count")
    )
    feature_index = checkpoint(_build_feature_index(counts))
    buckets = np.sort(
        feature_index.select("slot").distinct().toArrow()["slot"].to_numpy()
    )
    bucket_counts = np.random.default_rng(seed % 2**64).gamma(
        100, 1 / 100, (len(buckets), topics)
    )
    prior = np.full(topics, 1 / topics)
    for step in range(1, steps + 1):
        expected_counts, log_weight_sums = _compute_sufficient_stats(
            documents, _Model.of(buckets, bucket_counts, prior)
        )
        learning_rate = (step + LEARNING_OFFSET) ** -LEARNING_DECAY
        bucket_counts += learning_rate * (expected_counts + 1 / topics - bucket_counts)
        updated_prior = prior + learning_rate * dirichlet.prior_newton_step(
            prior, log_weight_sums / document_count
        )
        prior = updated_prior if (updated_prior > 0).all() else prior

    model = spark.sparkContext.broadcast(_Model.of(buckets, bucket_counts, prior))
    mixtures = (
        documents.drop("tids")
        .mapInArrow(
            partial(_infer_mixtures, model=model),
            "filename string, weights array<double>",
        )
        .select("filename", F.posexplode("weights").alias("topic_id", "weight"))
    )
    top_buckets = spark.createDataFrame(
        _get_top_buckets(bucket_counts, codes_per_topic)
    )
    code_weights = top_buckets.join(feature_index, "index").withColumn(
        "weight", F.col("weight") * F.col("share")
    )
    top_codes = top_k_per_group(
        code_weights, ["topic_id"], codes_per_topic, F.desc("weight"), "tid"
    )
    top_codes = checkpoint(top_codes.select("topic_id", "position", "tid", "weight"))
    return TopicModelResult(mixtures, top_codes)


def label_topic_mixtures(
    topics: TopicModelResult, codes_per_label: int = 5
) -> DataFrame:
    """Return the topic mixtures with each topic labelled by its top codes."""
    sorted_codes = F.sort_array(F.collect_list(F.struct("position", "tid")))["tid"]
    codes_by_topic = topics.codes.filter(F.col("position") <= codes_per_label).groupBy(
        "topic_id"
    )
    labels = codes_by_topic.agg(F.array_join(sorted_codes, " ").alias("topic_codes"))
    # The labels have one row per topic, so they are small enough to broadcast.
    return topics.mixtures.join(F.broadcast(labels), "topic_id").select(
        "filename", "topic_id", "weight", "topic_codes"
    )


def _build_bags_of_codes(facts: DataFrame) -> DataFrame:
    """Collect each document's sorted ``tids`` and their ``slots`` and ``counts`` in one shuffle."""
    mentions = facts.select("filename", "tid", "tot").dropna()
    counts = _compute_log_scaled_counts(
        repartition_by_row_count(mentions, facts.count(), "filename")
    )
    bag = F.sort_array(F.collect_list(F.struct("tid", "count"))).alias("bag")
    return (
        counts.groupBy("filename")
        .agg(bag)
        .select(
            "filename",
            F.col("bag.tid").alias("tids"),
            F.transform("bag.tid", _hash_to_bucket).alias("slots"),
            F.col("bag.count").alias("counts"),
        )
    )


def _compute_log_scaled_counts(facts: DataFrame) -> DataFrame:
    """Compute log2-scaled counts (bit length) per document and code to dampen bursts."""
    level_counts = explode_levels(aggregate_mentions(facts, ["filename"]))
    return level_counts.groupBy("filename", "tid").agg(
        F.length(F.bin(F.sum("count"))).alias("count")
    )


def _build_feature_index(counts: DataFrame) -> DataFrame:
    """Map each code to its ``index`` among used buckets and its ``share`` of the bucket's count."""
    totals = counts.groupBy("tid").agg(F.sum("count").alias("count"))
    hashed_codes = checkpoint(totals.withColumn("slot", _hash_to_bucket("tid")))
    bucket_totals = hashed_codes.groupBy("slot").agg(F.sum("count").alias("slot_count"))
    indexed_buckets = bucket_totals.withColumn(
        "index", F.row_number().over(Window.orderBy("slot")) - 1
    )
    share = F.col("count") / F.col("slot_count")
    return hashed_codes.join(indexed_buckets, "slot").select(
        "tid", "slot", "index", share.alias("share")
    )


def _hash_to_bucket(code: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(NUM_HASH_BUCKETS)).cast("int")


def _compute_sufficient_stats(
    documents: DataFrame, model: _Model
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the expected bucket-topic counts and expected log topic weights over all documents."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    partition_stats = documents.select("slots", "counts").mapInArrow(
        partial(_compute_partition_stats, model=broadcast_model),
        "cell long, value double",
    )
    cell_totals = (
        partition_stats.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    broadcast_model.destroy()
    stats = (
        cell_totals.sort_by("cell")["value"].to_numpy().reshape(len(model.prior), -1)
    )
    return stats[:, :-1].T, stats[:, -1]


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a flattened matrix with one row per topic: bucket counts, then the log weight sum."""
    affinities = model.value.affinities
    count_sums = np.zeros(affinities.T.shape)
    log_weight_sums = np.zeros(affinities.shape[1])
    for batch in batches:
        for _, indices, counts, topic_counts in _infer_batch(batch, model.value):
            topic_weights = dirichlet.exp_float32(dirichlet.digamma(topic_counts))
            normalised_counts = dirichlet.normalise_counts(
                affinities.take(indices, axis=0), counts, topic_weights
            )
            for topic_sums, weights in zip(count_sums, topic_weights.T):
                weighted_counts = normalised_counts * weights[:, None]
                topic_sums += np.bincount(
                    indices.ravel(), weighted_counts.ravel(), len(topic_sums)
                )
            log_weight_sums += dirichlet.dirichlet_expectation(topic_counts).sum(axis=0)
    values = np.column_stack([count_sums * affinities.T, log_weight_sums]).ravel()
    yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _infer_mixtures(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    num_topics = len(model.value.prior)
    for batch in batches:
        weights = np.empty((batch.num_rows, num_topics))
        for row_indices, _, _, topic_counts in _infer_batch(batch, model.value):
            weights[row_indices] = topic_counts / topic_counts.sum(
                axis=1, keepdims=True
            )
        weight_lists = pa.FixedSizeListArray.from_arrays(weights.ravel(), num_topics)
        yield pa.record_batch(
            {
                "filename": batch["filename"],
                "weights": weight_lists.cast(pa.list_(pa.float64())),
            }
        )


def _infer_batch(
    batch: pa.RecordBatch, model: _Model
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run inference on mini-batches of documents of similar length.

    Yields row indices, padded feature indices, padded counts and inferred topic counts.
    """
    lengths = batch["slots"].value_lengths().to_numpy()
    flat_indices = model.indices[batch["slots"].flatten().to_numpy()]
    flat_counts = batch["counts"].flatten().to_numpy().astype(np.float32)
    offsets = np.cumsum(lengths) - lengths
    remaining_rows = np.argsort(-lengths, kind="stable")
    while len(remaining_rows):
        positions = np.arange(lengths[remaining_rows[0]])
        row_indices, remaining_rows = np.split(
            remaining_rows, [max(1, _CODES_PER_BATCH // len(positions))]
        )
        valid_mask = positions < lengths[row_indices, None]
        flat_positions = offsets[row_indices, None] + positions * valid_mask
        indices = flat_indices[flat_positions].astype(np.intp)
        counts = flat_counts[flat_positions] * valid_mask
        affinities = model.affinities.take(indices, axis=0)
        yield row_indices, indices, counts, dirichlet.infer_topic_counts(
            affinities, counts, model.prior
        )


def _get_top_buckets(bucket_counts: np.ndarray, k: int) -> pa.Table:
    """Return the ``index`` and ``weight`` of each topic's top ``k`` buckets by weight."""
    weights = (bucket_counts / bucket_counts.sum(axis=0)).T
    indices = np.argsort(-weights, kind="stable")[:, :k]
    topic_ids = np.repeat(np.arange(len(weights), dtype=np.int32), indices.shape[1])
    indices = indices.ravel()
    return pa.table(
        {"topic_id": topic_ids, "index": indices, "weight": weights[topic_ids, indices]}
    )

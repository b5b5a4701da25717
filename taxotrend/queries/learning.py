"""Queries that train machine learning models on the archive and apply them to it."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.models import (
    clusters,
    expected_counts,
    house_classifier,
    sitting_patterns,
    topics,
)
from taxotrend.queries import inputs


def expected_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's root code counts per sitting with forecasts from earlier years."""
    return expected_counts.forecast_latest_year(
        inputs.load_sitting_root_counts(spark, data_dir)
    )


def predict_document_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the house from theme features for documents in the latest year or with no house."""
    return house_classifier.predict_latest_year(inputs.facts(spark, data_dir))


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into 12 clusters by their root code distribution."""
    facts = inputs.facts(spark, data_dir)
    return clusters.cluster_documents(facts, inputs.headings(spark, data_dir))


def unusual_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each sitting's root code distribution deviates from the five main patterns."""
    facts = inputs.facts(spark, data_dir)
    return sitting_patterns.unusual_sittings(facts, inputs.headings(spark, data_dir))


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 topics, labelled by their top codes, and return each document's topic weights."""
    return topics.label_topic_mixtures(
        topics.fit_topic_model(inputs.facts(spark, data_dir))
    )

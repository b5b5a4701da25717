import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxotrend.models import (
    clusters,
    expected_counts,
    house_classifier,
    sitting_patterns,
    topics,
)
from taxotrend.operators.sittings import ROOT_DEPTH, SITTING_KEY, aggregate_mentions
from taxotrend.queries import inputs, learning, sql
from taxotrend.schemas import HEADINGS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_fact,
    make_df,
    to_sorted_rows,
    run_sql,
    series,
    validated,
)


def build_root_count_matrix(data_dir, *keys):
    """Pivot mention counts into one row per key and one column per root in theme_headings."""
    query = f"""WITH {sql.FACTS_CTE} SELECT {", ".join(keys)}, s1, sum(tot)::BIGINT AS n FROM facts
        WHERE tot > 0 AND s1 <> '' AND s1 IN (SELECT s1 FROM theme_headings) GROUP BY ALL"""
    counts = run_sql(query, data_dir).to_pandas().dropna()
    return counts.pivot(index=list(keys), columns="s1", values="n").fillna(0)


def make_headings_df(spark, *roots):
    return make_df(
        spark, [(n, root, *[None] * 5) for n, root in enumerate(roots)], HEADINGS_SCHEMA
    )


def test_expected_counts_beat_mean_baseline_on_holdout_year(spark, sample_dir):
    query = f"""WITH {sql.SITTING_ROOTS_CTE},
        split AS (SELECT *, year(date) = max(year(date)) OVER () AS held_out FROM shares),
        means AS (SELECT house, tid, avg(count) AS mean FROM split WHERE NOT held_out
            GROUP BY ALL HAVING count(*) FILTER (count > 0) >= 10)
        SELECT date, house, tid, count, mean FROM split JOIN means USING (house, tid)
        WHERE held_out"""
    baseline_rows = to_sorted_rows(run_sql(query, sample_dir))
    model_rows = to_sorted_rows(learning.expected_theme_counts(spark, sample_dir))
    assert [row[:-1] for row in model_rows] == [row[:-1] for row in baseline_rows]
    assert min(row[-1] for row in model_rows) >= 0

    def sum_absolute_errors(rows):
        return sum(abs(count - prediction) for *_, count, prediction in rows)

    assert sum_absolute_errors(model_rows) <= 0.75 * sum_absolute_errors(baseline_rows)


def test_expected_counts_use_only_total_mentions_of_holdout_sitting(spark):
    lengths = range(1, 13)
    facts = [*series("AA", [5] * 12), *series("AB", [10 * n for n in lengths])]
    facts += series("AC", [10 * n - 5 for n in lengths]) + [
        make_fact("AD", 1, house=None)
    ]
    facts += [
        make_fact("AA", 999, year=2002),
        make_fact("ZZ", 1, year=2002),
        make_fact("AB", -4, year=2002),
    ]
    counts_df = aggregate_mentions(validated(spark, facts), SITTING_KEY, ROOT_DEPTH)
    forecast_df = expected_counts.forecast_latest_year(counts_df).where("tid <> 'AC'")
    assert_same_rows(
        forecast_df.drop(*SITTING_KEY), [("AA", 999, 5.0), ("AB", 0, 500.0)]
    )


def test_house_classifier_beats_majority_baseline_on_holdout_year(spark, sample_dir):
    query = f"""WITH {sql.FACTS_CTE}
        SELECT filename, min(house), year(min(date)) AS y FROM facts WHERE filename IS NOT NULL
        GROUP BY filename QUALIFY min(house) IS NULL OR y IS NULL OR y = max(y) OVER ()"""
    predictions = learning.predict_document_house(spark, sample_dir).toArrow()
    assert_same_rows(
        predictions.select(["filename", "house", "year"]), run_sql(query, sample_dir)
    )
    labeled = predictions.to_pandas().dropna(subset=["house", "year"])
    baseline_accuracy = labeled["house"].value_counts(normalize=True).max()
    assert (
        labeled["predicted_house"] == labeled["house"]
    ).mean() >= baseline_accuracy + 0.15
    assert labeled["confidence"].between(0, 1).all()


def test_predicts_house_for_documents_missing_house_year_or_codes(spark):
    facts = [
        make_fact("AA", 1, filename="a"),
        make_fact("AA", 1, filename="a2"),
        make_fact("AA", 1, filename="undated", year=None),
        make_fact("AB", 1, house="", filename="b"),
        make_fact("AB", 9, house=None, filename="homeless"),
        make_fact(None, None, house="Lower", filename="silent", year=2002),
        make_fact("AB", 1, year=2003),
    ]
    predictions_df = house_classifier.predict_latest_year(validated(spark, facts))
    expected = [
        ("homeless", None, 2001, ""),
        ("silent", "Lower", 2002, "Upper"),
        ("undated", "Upper", None, "Upper"),
    ]
    assert_same_rows(predictions_df.drop("confidence"), expected)
    untrained_df = house_classifier.predict_latest_year(validated(spark, facts[:1]))
    assert_same_rows(untrained_df, [("a", "Upper", 2001, None, None)])


def test_rare_leaf_code_determines_prediction_among_thousands_of_houses(spark):
    # 4,200 houses with one document each, and 140,000 distinct codes in total.
    train_df = spark.range(140_000).selectExpr(
        "'d' || id % 4200 AS filename",
        "'h' || id % 4200 AS house",
        "DATE '2001-01-01' AS date",
        "'ZZ:1:a:1:' || id AS tid",
        "1 AS tot",
    )
    holdout_df = validated(
        spark, [make_fact("ZZ:1:a:1:99999", 1, filename="new", year=2002)]
    )
    (prediction,) = house_classifier.predict_latest_year(
        train_df.union(holdout_df.select(*train_df.columns))
    ).collect()
    assert (
        prediction.predicted_house == f"h{99_999 % 4200}"
        and 0 < prediction.confidence < 1
    )


def test_clustering_handles_thousands_of_roots(spark):
    roots = [f"R{n}" for n in range(5_000)]
    facts = [
        make_fact(root, 1, filename=f"d{n % 2}{suffix}")
        for n, root in enumerate(roots)
        for suffix in "ab"
    ]
    assignments_df = clusters.cluster_documents(
        validated(spark, facts), make_headings_df(spark, *roots), clusters=2
    )
    _, _, (first, second, third, fourth), distances = zip(
        *to_sorted_rows(assignments_df)
    )
    assert first == second != third == fourth and distances == (0, 0, 0, 0)


def test_clusters_are_compact_with_correct_centroid_distances(spark, data_dir):
    counts = build_root_count_matrix(data_dir, "filename")
    shares = counts.values / counts.values.sum(axis=1, keepdims=True)
    assignments = (
        learning.cluster_documents(spark, data_dir).toPandas().sort_values("filename")
    )
    assert list(assignments["filename"]) == list(counts.index)
    assert list(assignments["total_count"]) == list(counts.sum(axis=1))
    cluster_ids = assignments["cluster_id"].values
    assert set(cluster_ids) == set(range(12))

    centroids = np.array(
        [shares[cluster_ids == cluster].mean(axis=0) for cluster in range(12)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    expected_distances = distances[range(len(shares)), cluster_ids]
    assert assignments["distance"].values == pytest.approx(expected_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (assignments["distance"] ** 2).sum() <= 0.75 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_clustering_is_independent_of_input_partitioning(spark, odd_dir):
    facts_df = inputs.facts(spark, odd_dir)
    headings_df = inputs.headings(spark, odd_dir)
    actual_df = clusters.cluster_documents(facts_df.repartition(5, "tot"), headings_df)
    assert_same_rows(
        actual_df, clusters.cluster_documents(facts_df, headings_df), tolerance=0
    )


def test_each_distinct_vector_gets_own_cluster_when_fewer_than_k(spark):
    facts = [
        make_fact(root, n + 1, filename=f"d{n}")
        for n, root in enumerate(["AA", "AA:01", "AB"])
    ]
    assignments_df = clusters.cluster_documents(
        validated(spark, facts), make_headings_df(spark, "AA", "AB")
    )
    _, _, (first, second, third), distances = zip(*to_sorted_rows(assignments_df))
    assert first == second != third
    assert distances == (0, 0, 0)


def test_residuals_match_numpy_svd(spark, data_dir):
    counts = build_root_count_matrix(data_dir, "date", "house")
    totals = counts.values.sum(axis=1).astype(int)
    centred = counts.values / totals[:, None]
    centred -= centred.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:5]
    residuals = centred - centred @ components.T @ components
    metrics = zip(totals.tolist(), (centred**2).sum(axis=1), (residuals**2).sum(axis=1))
    expected = [(*sitting, *row) for sitting, row in zip(counts.index, metrics)]
    assert_same_rows(learning.unusual_sittings(spark, data_dir), expected)


@pytest.mark.parametrize("days", [1, 12])
def test_low_rank_input_has_zero_residual(spark, days):
    facts_df = validated(
        spark, series("AA", range(1, days + 1)) + series("AB", [3] * days)
    )
    headings_df = make_headings_df(spark, "AA", "AB", "AC", "AD", "AE", "AF", "AG")
    scores_df = sitting_patterns.unusual_sittings(facts_df, headings_df)
    assert to_sorted_rows(scores_df.select("residual")) == [(0.0,)] * days


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    facts = [
        make_fact(f"{root}:{code}:x", rng.randint(1, 9), filename=f"{root}-{n}")
        for root in ("AA", "AB")
        for n in range(60)
        for code in rng.sample(range(8), 6)
    ]
    facts += [
        make_fact("AA:1", 5),
        make_fact(None, 5, filename="none"),
        make_fact("AA:1", 0, filename="none"),
    ]
    model = topics.fit_topic_model(validated(spark, facts), topics=2, steps=10)
    mixtures = topics.label_topic_mixtures(model).toPandas()
    assert mixtures.groupby("filename")["weight"].sum().values == pytest.approx(
        [1.0] * 120
    )
    dominant_topics = mixtures.loc[mixtures.groupby("filename")["weight"].idxmax()]
    assert dominant_topics["weight"].min() > 0.8
    for filename, codes in zip(
        dominant_topics["filename"], dominant_topics["topic_codes"]
    ):
        assert {code[:2] for code in codes.split()} == {filename[:2]}


def test_each_coded_document_has_all_topics_with_weights_summing_to_one(spark, odd_dir):
    query = f"""WITH {sql.FACTS_CTE} SELECT DISTINCT filename, 20, 1::DOUBLE FROM facts
        WHERE tot > 0 AND tid IS NOT NULL AND filename IS NOT NULL"""
    mixtures_by_document = learning.document_topics(spark, odd_dir).groupBy("filename")
    actual_df = mixtures_by_document.agg(F.count_distinct("topic_id"), F.sum("weight"))
    assert_same_rows(actual_df, run_sql(query, odd_dir))

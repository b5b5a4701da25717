import random
from dataclasses import replace

import pytest

from taxotrend.operators import alternative_scores, rollup, scoring
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from tests.support import assert_same_rows, make_fact, nth_day, series, validated

COUNTS_WITH_Z_SCORE_TWO = [3, 5, 5, 5, 5, 5, 5, 5, 7]
FACTS = [
    *series("AA", [10] * 9 + [50]),
    *series("AA", [50] * 10, house="Lower"),
    *series("AB", [50] * 9 + [10]),
    *series("AC", [7] * 10),
    *series("AD", COUNTS_WITH_Z_SCORE_TWO),
    *series("AE", [4]),
]


def make_daily_totals(spark, facts):
    return rollup.compute_daily_totals(validated(spark, facts))


def test_baselines_match_hand_computed_values(spark):
    result = scoring.baselines(
        scoring.select_observations(make_daily_totals(spark, FACTS))
    )
    expected = [
        ("Upper", "AA", 10, 14.0, 12.649111, 10.0, 32.0, True),
        ("Lower", "AA", 10, 50.0, 1.0, 50.0, 50.0, True),
        ("Upper", "AB", 10, 46.0, 12.649111, 50.0, 50.0, True),
        ("Upper", "AC", 10, 7.0, 1.0, 7.0, 7.0, True),
        ("Upper", "AD", 9, 5.0, 1.0, 5.0, 6.2, False),
        ("Upper", "AE", 1, 4.0, 1.0, 4.0, 4.0, False),
    ]
    assert_same_rows(result.drop("level", "last_date"), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    ("rule", "scored", "flagged"),
    [
        (BY_HOUSE, 40, [("AA", 2.84605), ("AB", -2.84605)]),
        (POOLED, 49, [("AB", -2.84605)]),
    ],
)
def test_pooled_scoring_masks_spike_flagged_per_house(spark, rule, scored, flagged):
    scores = scoring.score_daily(make_daily_totals(spark, FACTS), rule)
    assert scores.count() == scored
    assert_same_rows(
        scoring.filter_anomalies(scores).select("tid", "z_score"),
        flagged,
        tolerance=1e-6,
    )


def test_z_score_at_threshold_is_not_flagged_regardless_of_order(spark):
    rng = random.Random(0)
    facts = [
        row
        for n in range(100)
        for row in series(f"C{n}", rng.sample(COUNTS_WITH_Z_SCORE_TWO, 9))
    ]
    daily = make_daily_totals(spark, facts)
    assert scoring.filter_anomalies(scoring.score_daily(daily, POOLED)).count() == 0
    lower_threshold_rule = replace(POOLED, z_threshold=1.999999999)
    assert (
        scoring.filter_anomalies(
            scoring.score_daily(daily, lower_threshold_rule)
        ).count()
        == 200
    )


def test_per_house_observations_include_only_days_with_positive_total(spark):
    facts = [
        *(make_fact("AA", 5, 1), make_fact("AB", 0, 1)),
        *(make_fact("AA", 0, 2), make_fact("AB", 0, 2)),
        *(make_fact("AA", 3, 3), make_fact("AB", -3, 3)),
        *(make_fact("AA", 0, 4), make_fact("AB", 1, 4, house=None)),
        *(make_fact("AA", 1, 5), make_fact("AA:01", 0, 5)),
        make_fact("AA", 9, year=None),
    ]
    result = scoring.select_observations(make_daily_totals(spark, facts)).select(
        "date", "tid", "count"
    )
    expected = [(1, "AA", 5), (1, "AB", 0), (4, "AA", 0), (5, "AA", 1)]
    assert_same_rows(result, [(nth_day(day), *rest) for day, *rest in expected])


@pytest.mark.parametrize("rule", [BY_HOUSE, POOLED])
def test_scoring_against_precomputed_baselines_matches_direct_scoring(spark, rule):
    daily = make_daily_totals(spark, FACTS)
    baselines = scoring.baselines(scoring.select_observations(daily, rule), rule)
    assert_same_rows(
        scoring.score_against_baselines(daily, baselines, rule),
        scoring.score_daily(daily, rule),
    )


def test_zero_filling_flags_stable_code_missing_on_first_or_last_day(spark):
    facts = series("AA", [1] * 30) + series("AB", [9] * 29)[1:]
    counts = scoring.select_observations(make_daily_totals(spark, facts))
    result = alternative_scores.find_zero_filled_anomalies(counts).select(
        "date", "tid", "was_absent"
    )
    assert_same_rows(result, [(nth_day(1), "AB", True), (nth_day(30), "AB", True)])


def test_sigma_clipping_removes_outliers_iteratively(spark):
    facts = series("AA", [5] * 20 + [100, 10_000, 1_000_000])
    result = alternative_scores.clipped_baselines(
        scoring.select_observations(make_daily_totals(spark, facts))
    )
    assert_same_rows(result, [("s1", "Upper", "AA", 23, 20, 3, 5.0, 1.0)])


@pytest.mark.parametrize("parameters", [(0, 2.0), (1, -1.0), (1, float("nan"))])
def test_scoring_rule_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        ScoringRule(True, *parameters)

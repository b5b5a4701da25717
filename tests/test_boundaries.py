"""Hand-computed boundary cases for the explanation and comparison operators."""

import math
from datetime import date

from taxotrend.operators import (
    alternative_scores,
    comparison,
    documents,
    explanation,
    trends,
)
from taxotrend.operators.rollup import compute_daily_totals
from taxotrend.operators.scoring import select_observations
from taxotrend.operators.sittings import SITTING_KEY, THEME_DEPTH, aggregate_mentions
from tests.support import (
    assert_same_rows,
    make_fact,
    make_df,
    nth_day,
    series,
    validated,
)

ANOMALIES_SCHEMA = (
    "level string, date date, house string, tid string, count bigint, z_score double"
)


def make_anomalies_df(spark, *rows):
    """Build an anomalies DataFrame from (day, house, tid, z_score) tuples."""
    anomaly_rows = [
        (f"s{tid.count(':') + 1}", nth_day(day), house, tid, 1, z)
        for day, house, tid, z in rows
    ]
    return make_df(spark, anomaly_rows, ANOMALIES_SCHEMA)


def test_child_mean_includes_parent_days_where_child_is_missing(spark):
    # On day 10, two new child codes tie, AA:1 is unchanged and the previously seen AA:5 is missing.
    facts = [
        *series("AA:1", [5] * 10),
        *series("AA:2", [1] * 9 + [21]),
        make_fact("AA:5", 1),
    ]
    facts += [make_fact("AA:4", 30, day=10), make_fact("AA:3", 30, day=10)]
    result_df = explanation.get_top_child_codes(
        compute_daily_totals(validated(spark, facts))
    )
    expected = [
        ("AA", 1, "AA:3", 30, 27.0),
        ("AA", 2, "AA:4", 30, 27.0),
        ("AA", 3, "AA:2", 21, 18.0),
    ]
    assert_same_rows(result_df.drop("level", *SITTING_KEY, "z_score"), expected)


def test_anomaly_ancestors_match_on_whole_segments_sitting_and_sign(spark):
    anomalies_df = make_anomalies_df(
        spark,
        (1, "Upper", "AA", 3.0),
        (1, "Upper", "AA:10:b", 3.0),
        (1, "Upper", "AA:1", 3.0),
        (1, "Upper", "AA:10", -3.0),
        (1, "Lower", "AA:1:a", 3.0),
        (2, "Upper", "AA", 3.0),
    )
    result_df = explanation.find_deepest_anomalies(anomalies_df).select(
        "tid", "flagged_ancestors", "broadest_tid"
    )
    without_ancestors = [(tid, 0, tid) for tid in ("AA:10", "AA:1:a", "AA")]
    assert_same_rows(
        result_df, [("AA:10:b", 1, "AA"), ("AA:1", 1, "AA"), *without_ancestors]
    )


def test_lagged_spike_is_first_in_another_house_1_to_14_days_later(spark):
    anomalies_df = make_anomalies_df(
        spark,
        (1, "First", "AA", 3.0),
        (1, "Same day", "AA", 3.0),
        (15, "Last day", "AA", 4.0),
        (1, "First", "AB", 3.0),
        (16, "Too late", "AB", 3.0),
        (2, "Dip", "AB", -3.0),
        (1, "First", "AC", 3.0),
        (2, "Twice", "AC", 5.0),
        (3, "Twice", "AC", 9.0),
    )
    result_df = explanation.find_lagged_cross_house_spikes(anomalies_df).select(
        "house", "echo_house", "lag_days", "echo_z_score"
    )
    max_lag_rows = [(house, "Last day", 14, 4.0) for house in ("First", "Same day")]
    assert_same_rows(result_df, [*max_lag_rows, ("First", "Twice", 1, 5.0)])


def test_monthly_changes_skip_empty_months_and_treat_missing_themes_as_zero(spark):
    january = [
        make_fact("AA:1", 2),
        make_fact("AA:2", 1),
        make_fact("AA:3", 1),
        make_fact("AA", 50),
    ]
    april = [
        make_fact(tid, tot, mon="apr")
        for tid, tot in (("AA:1", 4), ("AA:4", 4), ("AA:2", -9))
    ]
    counts_df = aggregate_mentions(
        validated(spark, january + april), SITTING_KEY, THEME_DEPTH
    )
    changes = [
        ("up", 1, "AA:4", 0.5, 0.0, 0.5),
        ("down", 1, "AA:2", 0.0, 0.25, -0.25),
        ("down", 2, "AA:3", 0.0, 0.25, -0.25),
    ]
    assert_same_rows(
        trends.get_top_monthly_changes(counts_df),
        [("Upper", date(2001, 4, 1), *c) for c in changes],
    )


def test_distinctive_codes_require_higher_share_than_in_other_houses(spark):
    upper_facts = [make_fact("AA", 5), make_fact("AB", 5)]
    lower_facts = [
        make_fact("AB", 15, house="Lower"),
        make_fact("AC", 15, house="Lower"),
    ]

    def get_distinctive_codes(rows):
        return comparison.find_distinctive_codes(
            aggregate_mentions(validated(spark, rows), ["house"])
        )

    expected = [
        ("Upper", 1, "AA", 5, 0, 10 * math.log(4)),
        ("Lower", 1, "AC", 15, 0, 30 * math.log(4 / 3)),
    ]
    assert_same_rows(get_distinctive_codes(upper_facts + lower_facts), expected)
    assert get_distinctive_codes(upper_facts).isEmpty()


def test_trailing_window_uses_10_to_30_observations_and_excludes_current_day(spark):
    observations_df = select_observations(
        compute_daily_totals(validated(spark, series("AA", [35] + [5] * 30 + [7])))
    )
    scores_df = alternative_scores.score_by_trailing_window(observations_df)
    assert scores_df.count() == 22
    expected = [
        (nth_day(11), 5, 10, 8.0, math.sqrt(90), -3 / math.sqrt(90), False),
        (nth_day(31), 5, 30, 6.0, math.sqrt(30), -1 / math.sqrt(30), False),
        (nth_day(32), 7, 30, 5.0, 1.0, 2.0, False),
    ]
    boundary_df = scores_df.filter(scores_df["date"].isin([row[0] for row in expected]))
    assert_same_rows(boundary_df.drop("level", "house", "tid"), expected)


def test_catalogue_selects_most_frequent_sitting_and_breaks_ties_by_earliest(spark):
    sittings = [
        (2, "A"),
        (2, "A"),
        (1, "C"),
        (1, "C"),
        (1, "B"),
        (1, "B"),
        (1, "A"),
        (1, None),
    ]
    facts = [
        make_fact("AA", 2, day, house, filename="mixed") for day, house in sittings
    ]
    facts += [make_fact("NULL", None, filename="lost", year=None), make_fact("AA", 1)]
    expected = [
        ("mixed", nth_day(1), "B", 4, 8, 1, 5, 1, 16),
        ("lost", None, None, 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(documents.catalogue(validated(spark, facts)), expected)

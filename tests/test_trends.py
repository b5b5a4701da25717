import math

import numpy as np

from taxotrend.operators import trends
from taxotrend.operators.sittings import ROOT_DEPTH, SITTING_KEY, aggregate_mentions
from taxotrend.queries import sql, themes
from tests.support import (
    assert_same_rows,
    nth_day,
    to_sorted_rows,
    run_sql,
    series,
    validated,
)


def brute_force_periods(shares, start, end):
    def sum_squared_errors(lo, hi):
        return shares[lo:hi].var() * (hi - lo)

    splits = range(start + 10, end - 9) if shares.min() < shares.max() else []
    total_sse = sum_squared_errors(start, end)
    variance = shares.var(ddof=1)
    gains = [
        round(
            (total_sse - sum_squared_errors(start, s) - sum_squared_errors(s, end))
            / variance,
            9,
        )
        for s in splits
    ]
    if not gains or max(gains) <= 2 * math.log(len(shares)):
        return [(start, end)]
    best_split = splits[gains.index(max(gains))]
    return brute_force_periods(shares, start, best_split) + brute_force_periods(
        shares, best_split, end
    )


def test_change_points_match_brute_force_search(spark, data_dir):
    query = f"""WITH {sql.SITTING_ROOTS_CTE}
        SELECT house, tid, list(date ORDER BY date), list(share ORDER BY date)
        FROM shares WHERE present >= 10 GROUP BY ALL"""
    expected = [
        (
            house,
            tid,
            dates[start],
            dates[end - 1],
            end - start,
            float(np.mean(shares[start:end])),
        )
        for house, tid, dates, shares in to_sorted_rows(run_sql(query, data_dir))
        for start, end in brute_force_periods(np.array(shares), 0, len(shares))
    ]
    assert_same_rows(themes.theme_change_points(spark, data_dir), expected)


def test_segmentation_splits_step_change_but_not_constant_series(spark):
    facts = [
        *series("AA", [1] * 30),
        *series("AB", [3] * 12),
        *series("AA", [2] * 25, "Lower"),
    ]
    counts_df = aggregate_mentions(validated(spark, facts), SITTING_KEY, ROOT_DEPTH)
    expected = [
        ("Upper", "AA", nth_day(1), nth_day(12), 12, 0.25),
        ("Upper", "AA", nth_day(13), nth_day(30), 18, 1.0),
        ("Upper", "AB", nth_day(1), nth_day(12), 12, 0.75),
        ("Upper", "AB", nth_day(13), nth_day(30), 18, 0.0),
        ("Lower", "AA", nth_day(1), nth_day(25), 25, 1.0),
    ]
    assert_same_rows(trends.segment_by_change_points(counts_df), expected)


def test_linear_series_fits_exactly_and_constant_series_has_null_r_squared(spark):
    facts = (
        series("AA", range(1, 11))
        + series("AB", range(69, 59, -1))
        + series("AC", [30] * 10)
    )
    expected = [
        ("Upper", "AA", 10, 0.055, 3.6525, 1.0),
        ("Upper", "AB", 10, 0.645, -3.6525, 1.0),
        ("Upper", "AC", 10, 0.3, 0.0, None),
    ]
    counts_df = aggregate_mentions(validated(spark, facts), SITTING_KEY, ROOT_DEPTH)
    assert_same_rows(trends.fit_linear_trends(counts_df), expected)

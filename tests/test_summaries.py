from taxotrend.operators import summaries
from tests.support import assert_same_rows, make_df, nth_day

ANOMALIES_SCHEMA = "level string, date date, house string, tid string, z_score double"


def make_daily_anomalies_df(spark, counts_by_day):
    rows = [
        ("s1", day and nth_day(day), "Upper", f"C{n}", 3.0)
        for day, count in counts_by_day.items()
        for n in range(count)
    ]
    return make_df(spark, rows, ANOMALIES_SCHEMA)


def test_rolling_window_spans_seven_anomaly_dates_not_calendar_days(spark):
    counts = {8: 231, 9: 446, 10: 137, 11: 88, 15: 292, 16: 112, 17: 171, 18: 86}
    expected = [
        (1, nth_day(17), 171, 1477),
        (2, nth_day(18), 86, 1332),
        (3, nth_day(16), 112, 1306),
    ]
    assert_same_rows(
        summaries.get_top_date_windows(make_daily_anomalies_df(spark, counts), k=3),
        expected,
    )


def test_top_weeks_exclude_null_dates_and_break_ties_by_date(spark):
    weeks = summaries.get_top_weeks(
        make_daily_anomalies_df(spark, {1: 1, 7: 1, 8: 3, 21: 2, None: 9}), k=2
    )
    assert_same_rows(
        weeks, [(1, nth_day(8), nth_day(14), 3), (2, nth_day(1), nth_day(7), 2)]
    )


def test_signed_ranking_keeps_ties_and_absolute_ranking_includes_negative_scores(spark):
    scores = {"A": 5.0, "B": 4.0, "C": 4.0 + 1e-12, "D": 3.0, "E": -9.0}
    anomalies = make_df(
        spark, [("s1", None, None, *item) for item in scores.items()], ANOMALIES_SCHEMA
    )
    top_signed = summaries.get_top_by_signed_score(anomalies, k=2).select(
        "position", "tid"
    )
    assert_same_rows(top_signed, [(1, "A"), (2, "B"), (3, "C")])
    top_absolute = summaries.get_top_by_abs_score(anomalies, k=2).select(
        "position", "tid"
    )
    assert_same_rows(top_absolute, [(1, "E"), (2, "A")])


def test_anomaly_rate_rounds_half_to_even(spark):
    rows = [("s1", "AA", 3.0, n < 1) for n in range(800)]
    rows += [("s2", "AA:01", 3.0, n < 3) for n in range(800)]
    scores = make_df(
        spark, rows, "level string, tid string, z_score double, is_anomaly boolean"
    )
    rates = dict(
        summaries.level_summary(scores).select("level", "anomaly_rate").collect()
    )
    assert rates == {
        "s1": "0.12%",
        "s2": "0.38%",
        "s3": "0.00%",
        "s4": "0.00%",
        "s5": "0.00%",
    }

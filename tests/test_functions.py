from datetime import date, datetime

from pyspark.sql import functions as F

from taxotrend.functions import codes, dates, stats
from taxotrend.operators.validation import with_segments
from tests.support import assert_same_rows, make_df

CODE_CASES = [
    ("ZC", "valid", ["ZC"]),
    ("ZA01", "valid", ["ZA01"]),
    ("04:10", "valid", ["04", "10"]),
    ("NA:01", "valid", ["NA", "01"]),
    ("AA:01:a:02:b:09", "valid", ["AA", "01", "a", "02", "b"]),
    ("AA::b", "valid", ["AA", "", "b"]),
    ("AA:", "valid", ["AA", ""]),
    (":", "malformed", ["", ""]),
    ("aa:01", "malformed", ["aa", "01"]),
    ("AA:01:B", "malformed", ["AA", "01", "B"]),
    ("AA\n", "malformed", ["AA\n"]),
    ("AA:٣", "malformed", ["AA", "٣"]),
    ("4:10", "malformed", ["4", "10"]),
    ("04:10:a", "malformed", ["04", "10", "a"]),
    ("NULL:01", "malformed", ["NULL", "01"]),
    ("NULL", "missing", []),
    ("", "missing", []),
    (None, "missing", []),
]


def test_codes_are_classified_split_and_rejoined(spark):
    input_df = make_df(spark, [(code,) for code, _, _ in CODE_CASES], "given string")
    result_df = with_segments(
        input_df.withColumn("tid", codes.null_if_missing("given"))
    ).select(
        "given",
        codes.code_status("given"),
        codes.join_segments(),
        "s1",
        "s2",
        "s3",
        "s4",
        "s5",
    )
    expected = [
        (
            code,
            status,
            ":".join(segments) if segments else None,
            *(segments + [None] * 5)[:5],
        )
        for code, status, segments in CODE_CASES
    ]
    assert_same_rows(result_df, expected)


def test_codes_are_truncated_at_segment_boundaries(spark):
    expected = [
        ("AA", "AA", None, None, 1),
        ("AA:", "AA", "AA:", "AA", 2),
        (":01:a", "", ":01", ":01", 3),
        ("A:1:2:3:4:5:6", "A", "A:1", "A:1:2:3:4:5", 5),
        (None, None, None, None, None),
    ]
    result_df = make_df(spark, [row[:1] for row in expected], "tid string").select(
        "tid",
        codes.code_at("tid", 1),
        codes.code_at("tid", 2),
        codes.parent_code("tid"),
        codes.deepest_level("tid"),
    )
    assert_same_rows(result_df, expected)


def test_sitting_date_matches_python_date_or_is_null_when_invalid(spark):
    def get_expected_date(year, mon, day):
        try:
            return date(year, dates.MONTHS.index(mon) + 1, day)
        except (TypeError, ValueError):
            return None

    date_parts = [
        (year, mon, day)
        for year in (None, -1, 0, 1, 1582, 1900, 2000, 2001, 9999, 10_000, 2**31 - 1)
        for mon in (*dates.MONTHS, None, "", "Apr", "sept", " jun", "10")
        for day in (None, -1, 0, 1, 10, 28, 29, 30, 31, 32, 2**31 - 1)
    ]
    result_df = make_df(spark, date_parts, "year int, mon string, day int").select(
        "*", dates.sitting_date()
    )
    assert_same_rows(result_df, [(*row, get_expected_date(*row)) for row in date_parts])


def test_weeks_run_from_monday_to_sunday(spark):
    expected = [
        (date(2001, 4, 2), "Monday", date(2001, 4, 2)),
        (date(2001, 4, 8), "Sunday", date(2001, 4, 2)),
        (date(2002, 1, 1), "Tuesday", date(2001, 12, 31)),
        (None, None, None),
    ]
    dates_df = make_df(spark, [row[:1] for row in expected], "date date")
    result_df = dates_df.select(
        "date", dates.weekday_name("date"), dates.week_start("date")
    )
    assert_same_rows(result_df, expected)


def test_hour_start_ignores_session_timezone_dst_gap(spark):
    timestamps_df = make_df(
        spark, [(datetime(2016, 3, 13, 2, 59, 59, 999_999),)], "time timestamp_ntz"
    )
    assert_same_rows(
        timestamps_df.select(dates.hour_start("time")), [(datetime(2016, 3, 13, 2),)]
    )


def test_safe_stddev_returns_one_for_constant_values_across_partitions(spark):
    constant_df = spark.range(0, 98, numPartitions=2).select(F.lit(1).alias("count"))
    assert constant_df.agg(stats.safe_stddev("count")).first()[0] == 1.0


def test_threshold_check_tolerates_floating_point_error(spark):
    scores_df = make_df(spark, [(2.0,), (2.0 + 4e-10,), (2.0 + 1e-9,)], "z double")
    assert scores_df.filter(stats.exceeds("z", 2)).collect() == [(2.0 + 1e-9,)]

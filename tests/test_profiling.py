import math
from datetime import date, datetime

import numpy as np
import pytest

from taxotrend.core.quantiles import ColumnStats, exact_quantiles
from taxotrend.operators import profiling
from tests.support import assert_same_rows, make_df


def test_quantiles_are_exact_across_multiple_passes(spark):
    rng = np.random.default_rng(0)
    columns = {
        "distinct": rng.permutation(2000) * 1e9,
        "long_tailed": rng.lognormal(0, 3, 2000) * rng.choice([-1, 1], 2000),
        "mostly_one": np.where(rng.random(2000) < 0.6, 1.0, rng.normal(size=2000)),
        "constant": np.full(2000, 7.0),
    }
    df = make_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    stats = {
        n: ColumnStats(len(v), float(v.min()), float(v.max()))
        for n, v in columns.items()
    }
    probabilities = [0.0, 0.1, 0.5, 1.0]
    result = exact_quantiles(df, stats, probabilities, bins=32)
    for name, column in columns.items():
        assert result[name] == pytest.approx(
            np.quantile(column, probabilities), rel=1e-12
        )


def test_quantile_search_terminates_with_infinite_values(spark):
    df = make_df(
        spark, [(v,) for v in (-math.inf, 1.0, 2.0, 3.0, 10.0, math.inf)], "v double"
    )
    assert exact_quantiles(df, {"v": ColumnStats(6, -math.inf, math.inf)}, [0.5]) == {
        "v": [2.5]
    }


def test_profiling_handles_mixed_types_and_special_column_names(spark):
    rows = [
        (1.0, [1], date(1970, 1, 2), datetime(1970, 1, 1, 12)),
        (math.nan, None, date(1970, 1, 5), None),
        (None, [], None, None),
    ]
    df = make_df(
        spark, rows, "`a.b` double, `c``d` array<int>, day date, time timestamp_ntz"
    )
    expected_profile = [
        ("a.b", 1, "double", 3, 2, 66.67),
        ("c`d", 2, "array<int>", 3, 1, 33.33),
        ("day", 3, "date", 3, 1, 33.33),
        ("time", 4, "timestamp_ntz", 3, 2, 66.67),
    ]
    assert_same_rows(profiling.column_profile(df), expected_profile)
    expected_description = [
        ("a.b", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("day", 2, 2.5, None, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("time", 1, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5),
    ]
    assert_same_rows(profiling.describe(df), expected_description)


def test_describe_falls_back_to_string_columns_when_none_are_numeric(spark):
    rows = [
        ("b", None),
        ("a", None),
        ("b", None),
        ("a", None),
        ("B", None),
        (None, None),
    ]
    expected = [("text", 5, 3, "a", 2), ("count", 0, 0, None, 0)]
    assert_same_rows(
        profiling.describe(make_df(spark, rows, "text string, count string")), expected
    )

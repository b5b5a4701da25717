from pyspark.sql import functions as F

from taxotrend.functions.codes import parent_code
from taxotrend.operators import rollup
from taxotrend.queries import inputs
from tests.support import assert_same_rows, make_fact, nth_day, validated

MIXED_DEPTH_COUNTS = [
    ("AA", 1),
    ("AA:01", 2),
    ("AA:01:a", 4),
    ("AA:02", 8),
    ("AB:01", 16),
    (None, 32),
]


def test_code_is_aggregated_only_at_levels_up_to_its_depth(spark):
    facts = validated(spark, [make_fact(*row) for row in MIXED_DEPTH_COUNTS])
    expected = [("full", *row) for row in MIXED_DEPTH_COUNTS] + [
        ("s1", "AA", 15),
        ("s1", "AB", 16),
        ("s2", "AA:01", 6),
        ("s2", "AA:02", 8),
        ("s2", "AB:01", 16),
        ("s3", "AA:01:a", 4),
    ]
    daily = rollup.compute_daily_totals(facts, with_full=True)
    assert_same_rows(daily.select("level", "tid", "total_count"), expected)

    s3_totals = rollup.select_level(daily, "s3")
    assert s3_totals.columns == ["date", "house", "s1", "s2", "s3", "total_count"]
    assert_same_rows(s3_totals, [(nth_day(1), "Upper", "AA", "01", "a", 4)])


def test_rollup_keeps_null_group_keys_and_treats_null_counts_as_zero(spark):
    facts = [
        make_fact("AA", 1, mon="Jan"),
        make_fact("AA", 2, year=None),
        make_fact("AA", None, house=None),
    ]
    expected = [("s1", None, "Upper", "AA", 3, 2), ("s1", nth_day(1), None, "AA", 0, 1)]
    assert_same_rows(rollup.compute_daily_totals(validated(spark, facts)), expected)


def test_parent_total_equals_child_totals_plus_direct_facts(spark, odd_dir):
    daily = inputs.daily(spark, odd_dir, with_full=True)
    level = F.col("level")
    group_keys = ["date", "house", "tid"]
    parents = daily.filter(level.isin("s1", "s2", "s3", "s4")).drop("level")
    children = daily.filter(level.isin("s2", "s3", "s4", "s5")).withColumn(
        "tid", parent_code("tid")
    )
    direct_totals = daily.filter(
        (level == "full") & F.col("tid").rlike("^[^:]*(:[^:]*){0,3}$")
    )
    assert_same_rows(
        rollup.sum_totals(children.union(direct_totals), group_keys), parents
    )


def test_full_level_preserves_grand_total(spark, odd_dir):
    full_level = inputs.daily(spark, odd_dir, with_full=True).filter("level = 'full'")
    facts = inputs.facts(spark, odd_dir)
    assert_same_rows(
        rollup.sum_totals(full_level, []), facts.agg(F.sum("tot"), F.count("*"))
    )

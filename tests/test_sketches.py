"""Check that sketch estimates match exact values within their documented error bounds."""

import numpy as np
import pytest

from taxotrend.queries import profiles, sql
from taxotrend.schemas import FACT_COLUMNS
from tests.support import to_sorted_rows, run_sql


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    facts = run_sql(f"WITH {sql.FACTS_CTE} FROM facts", data_dir).to_pandas()
    result = to_sorted_rows(profiles.approx_column_cardinalities(spark, data_dir))
    assert sorted(name for name, _, _ in result) == sorted(FACT_COLUMNS)
    for name, value_count, estimate in result:
        assert value_count == facts[name].count()
        assert estimate == pytest.approx(facts[name].nunique(), rel=0.05)


def test_approx_quantiles_are_input_values_within_half_percent_rank_error(
    spark, data_dir
):
    query = f"""WITH {sql.FACTS_CTE}
        SELECT s1, list(tot) FROM facts WHERE s1 IS NOT NULL AND tot IS NOT NULL GROUP BY s1"""
    counts_by_root = dict(to_sorted_rows(run_sql(query, data_dir)))
    result = to_sorted_rows(profiles.approx_count_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(counts_by_root)
    for root, value_count, min_value, max_value, *estimates in result:
        values = np.array(counts_by_root[root])
        assert (value_count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (values <= estimate).sum() >= (probability - 0.005) * value_count - 1
            assert (values < estimate).sum() <= (probability + 0.005) * value_count + 1


def test_nearly_all_document_counts_per_code_are_within_five_percent(spark, data_dir):
    query = f"""WITH {sql.FACTS_CTE}
        SELECT level, tid, year(date), count(*), count(DISTINCT filename) FROM coded
        WHERE tot > 0 AND filename IS NOT NULL AND date IS NOT NULL
        GROUP BY level, tid, ROLLUP (year(date))"""
    exact = to_sorted_rows(run_sql(query, data_dir))
    approx = to_sorted_rows(profiles.approx_documents_per_theme(spark, data_dir))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    exact_counts = np.array([row[-1] for row in exact])
    errors = np.abs(np.array([row[-1] for row in approx]) - exact_counts)
    assert (errors <= np.maximum(0.05 * exact_counts, 2)).mean() >= 0.99
    assert (errors <= np.maximum(0.15 * exact_counts, 4)).all()

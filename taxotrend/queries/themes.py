"""Queries for theme trends, comparisons between houses, and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.operators import comparison, sittings, trends
from taxotrend.plans import publish
from taxotrend.queries import inputs, sql
from taxotrend.sources.warehouse import Warehouse


def export_theme_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gap-filled, smoothed time series per house and root code and return its points."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_series(warehouse, inputs.facts(spark, data_dir))
    return warehouse.theme_series.read().select("house", "tid", F.inline("points"))


EXPORT_THEME_SERIES_SQL = f"""
WITH {sql.SITTING_ROOTS_CTE}
SELECT house, tid, date, count, share, avg(count) OVER (series ROWS 6 PRECEDING) AS moving_mean,
    (sum(count) OVER series)::BIGINT AS running_total
FROM shares WINDOW series AS (PARTITION BY house, tid ORDER BY date)
"""


def monthly_theme_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five increases and top five decreases in theme share per house and month."""
    return trends.get_top_monthly_changes(
        inputs.load_sitting_theme_counts(spark, data_dir)
    )


MONTHLY_THEME_MOVERS_SQL = f"""
WITH {sql.SITTING_THEMES_CTE},
monthly AS (
    SELECT house, date_trunc('month', date)::DATE AS month_start, tid,
        sum(count) / sum(total) AS share
    FROM shares JOIN sittings USING (date, house) GROUP BY ALL),
changes AS (
    SELECT *, lag(share) OVER (PARTITION BY house, tid ORDER BY month_start) AS previous_share,
        share - previous_share AS share_change, if(share_change > 0, 'up', 'down') AS direction
    FROM monthly)
SELECT house, month_start, direction, row_number() OVER (
    PARTITION BY house, month_start, direction ORDER BY round(abs(share_change), 9) DESC, tid
)::INTEGER AS position, tid, share, previous_share, share_change
FROM changes WHERE round(share_change, 9) <> 0 QUALIFY position <= 5
"""


def theme_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each theme's share of debate, per house."""
    return trends.fit_linear_trends(inputs.load_sitting_theme_counts(spark, data_dir))


THEME_TRENDS_SQL = f"""
WITH {sql.SITTING_THEMES_CTE}
SELECT house, tid, present AS sittings_present, avg(share) AS mean_share,
    regr_slope(share, years) AS slope_per_year,
    CASE WHEN min(share) < max(share) THEN regr_r2(share, years) END AS r_squared
FROM (SELECT *, (date - DATE '1970-01-01') / 365.25 AS years FROM shares)
WHERE present >= 10 GROUP BY ALL
"""


def theme_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the time series for each house and root code at its change points."""
    return trends.segment_by_change_points(
        inputs.load_sitting_root_counts(spark, data_dir)
    )


def house_distinctive_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's 20 most over-represented codes relative to the other houses."""
    return comparison.find_distinctive_codes(
        sittings.aggregate_mentions(inputs.facts(spark, data_dir), ["house"])
    )


HOUSE_DISTINCTIVE_THEMES_SQL = """
WITH counts AS (
    SELECT house, tid, sum(tot) AS a FROM tag_counts
    WHERE tot > 0 AND house IS NOT NULL AND tid NOT IN ('', 'NULL') GROUP BY ALL),
sized AS (
    SELECT *, sum(a) OVER (PARTITION BY tid) - a AS b, sum(a) OVER (PARTITION BY house) AS c,
        sum(a) OVER () - c AS d
    FROM counts),
favoured AS (
    SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
        + if(b = 0, 0, b * ln(b / (d * (a + b) / (c + d))))) AS log_likelihood
    FROM sized WHERE d > 0 AND a * d > b * c)
SELECT house, row_number() OVER (
    PARTITION BY house ORDER BY round(log_likelihood, 6) DESC, tid
)::INTEGER AS position, tid, a::BIGINT AS house_count, b::BIGINT AS other_count, log_likelihood
FROM favoured QUALIFY position <= 20
"""


def theme_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each house and theme, return the five other themes with the highest share correlation."""
    return comparison.find_correlated_codes(
        inputs.load_sitting_theme_counts(spark, data_dir)
    )


THEME_SERIES_CORRELATION_SQL = f"""
WITH {sql.SITTING_THEMES_CTE},
vectors AS (
    SELECT house, tid, list(centred ORDER BY date) AS vector
    FROM (SELECT *, share - avg(share) OVER (PARTITION BY house, tid) AS centred FROM shares)
    WHERE present >= 10 GROUP BY ALL HAVING min(share) < max(share)),
pairs AS (
    SELECT house, a.tid, b.tid AS other_tid,
        list_cosine_similarity(a.vector, b.vector) AS correlation
    FROM vectors a JOIN vectors b USING (house) WHERE a.tid <> b.tid)
SELECT house, tid, row_number() OVER (
    PARTITION BY house, tid ORDER BY round(correlation, 9) DESC, other_tid
)::INTEGER AS position, other_tid, correlation
FROM pairs QUALIFY position <= 5
"""


def similar_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sitting's five nearest neighbours by cosine similarity of theme counts."""
    return comparison.similar_sittings(
        inputs.load_sitting_theme_counts(spark, data_dir)
    )


SIMILAR_SITTINGS_SQL = f"""
WITH {sql.SITTING_THEMES_CTE},
units AS (
    SELECT *, count / sqrt(sum(count ** 2) OVER (PARTITION BY date, house)) AS unit
    FROM sitting_counts),
pairs AS (
    SELECT a.date, a.house, b.date AS other_date, b.house AS other_house,
        sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b USING (tid) WHERE a.date <> b.date OR a.house <> b.house GROUP BY ALL)
SELECT date, house, row_number() OVER (
    PARTITION BY date, house ORDER BY round(similarity, 9) DESC, other_date, other_house
)::INTEGER AS position, other_date, other_house, similarity
FROM pairs QUALIFY position <= 5
"""

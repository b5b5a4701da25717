"""Queries on individual documents and the theme co-occurrence network."""

from pyspark.sql import DataFrame, SparkSession

from taxotrend.core.joins import join_lookup
from taxotrend.operators import documents, network, taxonomy
from taxotrend.plans import publish
from taxotrend.queries import inputs, sql
from taxotrend.sources.warehouse import Warehouse


def document_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each document's sitting, totals and counts of inconsistent rows."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_catalogue(warehouse, inputs.facts(spark, data_dir))
    return warehouse.catalogue.read()


DOCUMENT_CATALOGUE_SQL = f"""
WITH {sql.FACTS_CTE},
chosen AS (
    SELECT filename, date, house, count(*) OVER (PARTITION BY filename) AS sittings
    FROM facts WHERE date IS NOT NULL AND house IS NOT NULL GROUP BY filename, date, house
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY count(*) DESC, date, house) = 1)
SELECT filename, c.date, c.house, coalesce(sittings, 0) AS sitting_count, count(*) AS row_count,
    count(*) FILTER (f.date IS NULL OR f.house IS NULL) AS unplaced_rows,
    row_count - unplaced_rows - count(*) FILTER (f.date = c.date AND f.house = c.house)
        AS stray_rows,
    count(DISTINCT tid) AS code_count, coalesce(sum(tot), 0)::BIGINT AS total_count
FROM facts f LEFT JOIN chosen c USING (filename)
WHERE filename IS NOT NULL GROUP BY filename, c.date, c.house, sittings
"""


def document_top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five codes by TF-IDF weight, with labels."""
    top_codes = documents.get_top_tfidf_codes(inputs.facts(spark, data_dir))
    labels = taxonomy.labels(inputs.headings(spark, data_dir))
    return join_lookup(top_codes, labels, ["tid"], "left").select(
        "filename", "position", "tid", "label", "count", "weight"
    )


DOCUMENT_TOP_THEMES_SQL = f"""
WITH {sql.LABELS_CTE},
counts AS (
    SELECT filename, tid, sum(tot)::BIGINT AS count FROM tag_counts
    WHERE tot > 0 AND filename IS NOT NULL AND tid NOT IN ('', 'NULL') GROUP BY ALL),
weighted AS (
    SELECT *, count / sum(count) OVER (PARTITION BY filename) * ln(
        (SELECT count(DISTINCT filename) FROM counts) / count(*) OVER (PARTITION BY tid)) AS weight
    FROM counts)
SELECT filename,
    row_number() OVER (PARTITION BY filename ORDER BY round(weight, 9) DESC, tid)::INTEGER
        AS position,
    tid, label, count, weight
FROM weighted LEFT JOIN labels USING (tid) QUALIFY position <= 5
"""


def document_theme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose count for a code is an outlier among documents with that code."""
    return documents.code_outliers(inputs.facts(spark, data_dir))


DOCUMENT_THEME_OUTLIERS_SQL = f"""
WITH counts AS (
    SELECT filename, tid, coalesce(sum(tot), 0)::BIGINT AS count FROM tag_counts
    WHERE filename IS NOT NULL AND tid NOT IN ('', 'NULL') GROUP BY ALL),
usual AS (
    SELECT tid, avg(count) AS mean, {sql.STD_DEV_EXPR} AS std_dev,
        quantile_cont(count, 0.95) AS percentile_95
    FROM counts GROUP BY tid HAVING count(*) >= 10)
SELECT *, (count - mean) / std_dev AS z_score FROM counts JOIN usual USING (tid)
WHERE round(abs(z_score), 9) > 2
"""


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return theme pairs that co-occur in at least five documents, with their lift."""
    return network.compute_cooccurrence(
        network.build_theme_network(inputs.facts(spark, data_dir))
    )


THEME_COOCCURRENCE_SQL = f"""
WITH {sql.FACTS_CTE},
raised AS (
    SELECT *, count(*) OVER (PARTITION BY theme) AS holders FROM (
        SELECT DISTINCT filename, s1 || ':' || s2 AS theme FROM facts
        WHERE tot > 0 AND filename IS NOT NULL AND s2 IS NOT NULL))
SELECT a.theme AS tid_a, b.theme AS tid_b, count(*) AS shared_documents, a.holders AS documents_a,
    b.holders AS documents_b,
    (SELECT count(DISTINCT filename) FROM raised) * count(*) / (a.holders * b.holders) AS lift
FROM raised a JOIN raised b USING (filename) WHERE a.theme < b.theme
GROUP BY a.theme, b.theme, a.holders, b.holders HAVING count(*) >= 5
"""


def theme_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's centrality in the co-occurrence network."""
    return network.compute_centrality(
        network.build_theme_network(inputs.facts(spark, data_dir))
    )


def theme_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring themes, regardless of the taxonomy hierarchy."""
    return network.communities(
        network.build_theme_network(inputs.facts(spark, data_dir))
    )

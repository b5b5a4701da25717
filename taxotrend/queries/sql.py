"""Common table expressions (CTEs) shared by the DuckDB SQL queries.

Each CTE constant defines the CTEs it is named after, preceded by their dependencies.
"""

DATE_EXPR = """CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, list_position(
    ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], mon
), day)) END"""

CODE_STATUS_EXPR = """CASE
    WHEN coalesce(tid, '') IN ('', 'NULL') THEN 'missing'
    WHEN regexp_full_match(tid, '[A-Z]{2}[:0-9a-z]*|[0-9]{2}:[0-9]{2}') THEN 'valid'
    ELSE 'malformed' END"""

FACT_COLUMNS = "id, filename, house, year, mon, day, tid, tot"
STD_DEV_EXPR = "CASE WHEN min(count) < max(count) THEN stddev_samp(count) ELSE 1 END"
LEVELS_SUBQUERY = "(SELECT unnest(['s1', 's2', 's3', 's4', 's5']) AS level)"


def build_fact_ctes(source: str) -> str:
    """Build the ``facts`` (validated rows) and ``coded`` (facts exploded by level) CTEs."""
    return f"""
facts AS (
    SELECT id, filename, house, year, mon, day, {DATE_EXPR} AS date, code AS tid,
        parts[1] AS s1, parts[2] AS s2, parts[3] AS s3, parts[4] AS s4, parts[5] AS s5, tot
    FROM (
        SELECT *, CASE WHEN tid NOT IN ('', 'NULL') THEN tid END AS code,
            string_split(code, ':') AS parts
        FROM {source})),
coded AS (
    SELECT 's' || depth AS level, date, house, array_to_string(parts[1:depth], ':') AS tid,
        depth = len(parts) AS is_deepest, filename, tot
    FROM (
        SELECT *, unnest(generate_series(1, len(parts))) AS depth
        FROM (SELECT *, string_split(tid, ':')[1:5] AS parts FROM facts)))"""


def build_daily_ctes(source: str) -> str:
    """Build the ``daily`` (totals per level) and ``observations`` (per-house scoring input) CTEs."""
    return f"""{build_fact_ctes(source)},
daily AS (
    SELECT level, date, house, tid, coalesce(sum(tot), 0)::BIGINT AS count
    FROM coded GROUP BY ALL),
observations AS (
    SELECT * FROM daily
    SEMI JOIN (SELECT level, date FROM daily GROUP BY ALL HAVING sum(count) > 0) USING (level, date)
    WHERE house IS NOT NULL)"""


def _build_variant_ctes(
    prefix: str, counts_table: str, series_key: str, min_observations: int
) -> str:
    return f"""
{prefix}baselines AS (
    SELECT {series_key}, count(*) AS observation_count, max(date) AS last_date, avg(count) AS mean,
        {STD_DEV_EXPR} AS std_dev, quantile_cont(count, 0.5) AS median,
        quantile_cont(count, 0.95) AS percentile_95, count(*) >= {min_observations} AS supported
    FROM {counts_table} GROUP BY {series_key}),
{prefix}scores AS (
    SELECT level, date, house, tid, count, mean, std_dev, median, percentile_95,
        (count - mean) / std_dev AS z_score, round(abs(z_score), 9) > 2 AS is_anomaly
    FROM {counts_table} JOIN {prefix}baselines USING ({series_key}) WHERE supported),
{prefix}anomalies AS (
    SELECT level, date, house, tid, count, mean, z_score FROM {prefix}scores WHERE is_anomaly)"""


def build_score_ctes(source: str) -> str:
    """Build per-house ``baselines``, ``scores`` and ``anomalies`` CTEs and ``pooled_`` variants."""
    by_house_ctes = _build_variant_ctes("", "observations", "level, house, tid", 10)
    return f"{build_daily_ctes(source)},{by_house_ctes},{_build_variant_ctes('pooled_', 'daily', 'level, tid', 2)}"


def build_sitting_ctes(code_expr: str) -> str:
    """Build ``sitting_counts``, ``sittings`` and zero-filled ``shares`` CTEs for ``code_expr``."""
    return f"""{FACTS_CTE},
sitting_counts AS (
    SELECT date, house, {code_expr} AS tid, sum(tot)::BIGINT AS count FROM facts
    WHERE tot > 0 AND date IS NOT NULL AND house IS NOT NULL AND ({code_expr}) IS NOT NULL
    GROUP BY 1, 2, 3),
sittings AS (SELECT date, house, sum(count) AS total FROM sitting_counts GROUP BY ALL),
shares AS (
    SELECT house, tid, date, present, coalesce(c.count, 0) AS count,
        coalesce(c.count, 0) / total AS share
    FROM (SELECT house, tid, count(*) AS present FROM sitting_counts GROUP BY ALL)
    JOIN sittings USING (house) LEFT JOIN sitting_counts c USING (date, house, tid))"""


def csv_fields_cte(source: str) -> str:
    """Build the ``split_lines`` CTE, which parses each CSV line into a ``fields`` list."""
    return f"""
split_lines AS (
    SELECT *, [
        nullif(nullif(
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'NULL')
        FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM {source})"""


def labels_cte(source: str, name: str = "labels") -> str:
    """Build a CTE that deduplicates the source headings, keeping the last entry per code."""
    return f"""
{name} AS (
    SELECT *, thematicheading AS label, count(*) OVER (PARTITION BY tid) AS entry_count
    FROM (
        SELECT *, array_to_string([s FOR s IN [s1, s2, s3, s4, s5] IF s <> ''], ':') AS tid
        FROM {source})
    WHERE tid <> '' QUALIFY row_number() OVER (PARTITION BY tid ORDER BY ord DESC) = 1)"""


FACTS_CTE = build_fact_ctes("tag_counts")
DAILY_CTE = build_daily_ctes("tag_counts")
SCORES_CTE = build_score_ctes("tag_counts")
LABELS_CTE = labels_cte("theme_headings")
SITTING_ROOTS_CTE = build_sitting_ctes("s1")
SITTING_THEMES_CTE = build_sitting_ctes("s1 || ':' || s2")
DISTINCT_FEED_SUBQUERY = f"(SELECT DISTINCT {FACT_COLUMNS} FROM tag_feed)"

DAILY_TABLES_CTE = f"""{DAILY_CTE},
daily_tables AS (
    SELECT level, date, house, tid, parts[1] AS s1, parts[2] AS s2, parts[3] AS s3,
        parts[4] AS s4, parts[5] AS s5, count AS total_count
    FROM (
        SELECT *, string_split(tid, ':') AS parts FROM (
            FROM daily UNION ALL
            SELECT 'full', date, house, tid, coalesce(sum(tot), 0)::BIGINT
            FROM facts GROUP BY ALL)))"""

EXPORT_RECORDS_CTE = f"""{csv_fields_cte("tag_export_lines")},
classified AS (
    SELECT export_name, len(fields) AS field_count, try_cast(fields[1] AS BIGINT) AS id,
        fields[2] AS filename, fields[3] AS house, try_cast(fields[4] AS INTEGER) AS year,
        fields[5] AS mon, try_cast(fields[6] AS INTEGER) AS day, fields[7] AS tid,
        try_cast(fields[8] AS BIGINT) AS tot,
        [fields[1], fields[4], fields[6], fields[8]] AS numerals,
        CASE WHEN line_text = '' THEN 'empty'
            WHEN line_text = 'id,filename,house,year,mon,day,tid,tot' THEN 'header'
            WHEN field_count > 8 THEN 'long'
            WHEN list_count(numerals) > list_count([id, year, day, tot])
                OR len([n FOR n IN numerals IF NOT regexp_full_match(n, '[+-]?[0-9]+')]) > 0
                THEN 'bad_number'
            ELSE 'accepted' END AS line_class
    FROM split_lines),
export_records AS (SELECT {FACT_COLUMNS} FROM classified WHERE line_class = 'accepted')"""

NEXT_EDITION_CTE = f"""{csv_fields_cte("heading_export_lines")},
next_edition AS (
    SELECT line_no AS ord, fields[1] AS s1, fields[2] AS s2, fields[3] AS s3, fields[4] AS s4,
        fields[5] AS s5, fields[6] AS thematicheading
    FROM split_lines WHERE line_text NOT IN ('', 's1,s2,s3,s4,s5,thematicheading,remark'))"""

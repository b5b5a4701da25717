"""Publish front-end data: the theme hierarchy, labels, chart series, period totals and manifest."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core import files
from taxotrend.core.concurrency import run_concurrently
from taxotrend.core.ranking import (
    as_array_subquery,
    as_struct_subquery,
    create_single_row_df,
)
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.text import to_json_value
from taxotrend.operators import rollup, taxonomy, tree, trends
from taxotrend.operators.documents import catalogue
from taxotrend.operators.sittings import ROOT_DEPTH, SITTING_KEY, aggregate_mentions
from taxotrend.operators.validation import validate
from taxotrend.plans.detect import find_missing_levels
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.schemas import DAILY_LEVELS, FACTS_SCHEMA, FULL_LEVEL, LEVELS
from taxotrend.sources import documents
from taxotrend.sources.warehouse import Warehouse

HIERARCHY_FILE = "hierarchy.json"
LABELS_FILE = "tid_labels.json"
MANIFEST_FILE = "data_manifest.json"

_MANIFEST_LEVELS_SCHEMA = """
    levels array<struct<level: string, row_count: bigint, distinct_codes: bigint,
        first_date: date, last_date: date, total_count: bigint>>
"""


def publish_hierarchy(warehouse: Warehouse, headings: DataFrame) -> int:
    """Write a JSON tree mapping each segment to its label and children, and return its depth."""
    nodes = checkpoint(tree.build_tree_nodes(taxonomy.labels(headings)))
    documents.write_json_object(
        tree.render_json_lines(nodes), ["place"], warehouse.path(HIERARCHY_FILE)
    )
    return nodes.agg(F.max("depth")).first()[0] or 0


def read_hierarchy(warehouse: Warehouse, depth: int = len(LEVELS)) -> DataFrame:
    """Read the published hierarchy's nodes down to ``depth`` and add their subtree sizes."""
    roots = documents.read_json_object(
        warehouse.spark, warehouse.path(HIERARCHY_FILE), tree.NODE_SCHEMA
    )
    return tree.with_subtree_sizes(
        checkpoint(tree.build_tree_nodes(tree.extract_json_labels(roots, depth)))
    )


def publish_labels(warehouse: Warehouse, headings: DataFrame) -> None:
    """Write a JSON object mapping codes (without separators) to labels, including null labels."""
    labels = checkpoint(taxonomy.flat_labels(headings))
    is_last = F.col("flat_key") == labels.agg(F.max("flat_key")).scalar()
    comma = F.when(is_last, "").otherwise(",")
    line = F.format_string(
        "  %s: %s%s", to_json_value("flat_key"), to_json_value("label"), comma
    )
    documents.write_json_object(
        labels.withColumn("line", line), ["flat_key"], warehouse.path(LABELS_FILE)
    )


def read_labels(warehouse: Warehouse) -> DataFrame:
    """Read the published labels into ``flat_key`` and ``label`` columns."""
    entries = documents.read_json_object(
        warehouse.spark, warehouse.path(LABELS_FILE), "string"
    )
    return entries.toDF("flat_key", "label")


def publish_series(warehouse: Warehouse, facts: DataFrame) -> None:
    """Build chart series per house and root code from validated facts and overwrite the table."""
    warehouse.theme_series.overwrite(
        trends.build_chart_series(aggregate_mentions(facts, SITTING_KEY, ROOT_DEPTH))
    )


def publish_periods(warehouse: Warehouse, daily: DataFrame) -> None:
    """Roll up daily totals by month, quarter and year, and overwrite the periods table."""
    warehouse.periods.overwrite(rollup.compute_period_totals(daily))


def export_levels(
    warehouse: Warehouse, output_dir: str, rule: ScoringRule = BY_HOUSE
) -> list[str]:
    """Export the daily totals, and the scores if present, as one plain Parquet table per level.

    Existing tables with the same names are overwritten. Returns the table names, such as
    ``daily_full_tid.parquet``, ``daily_s2.parquet`` and ``anomalies_s2.parquet``.
    """
    daily = warehouse.daily.read()
    scores = warehouse.scores(rule)
    tables = {"daily_full_tid.parquet": rollup.select_level(daily, FULL_LEVEL)}
    sources = {"daily": daily} | (
        {"anomalies": scores.read()} if scores.version() else {}
    )
    for prefix, df in sources.items():
        tables |= {
            f"{prefix}_{level}.parquet": rollup.select_level(df, level)
            for level in LEVELS
        }
    write_tasks = (
        partial(write_plain, df, f"{output_dir}/{name}", warehouse.compression)
        for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, *write_tasks)
    return list(tables)


def write_plain(rows: DataFrame, path: str, compression: str) -> None:
    """Write ``rows`` as Parquet, overwriting any existing data at ``path``."""
    rows.write.parquet(path, mode="overwrite", compression=compression)


def publish_catalogue(warehouse: Warehouse, facts: DataFrame) -> None:
    """Build the source document catalogue from validated facts and overwrite the table."""
    warehouse.catalogue.overwrite(catalogue(facts))


def publish_manifest(warehouse: Warehouse) -> dict:
    """Write and return the manifest, which summarises each daily table and lists missing ones."""
    missing_tables = [
        f"daily/level={level}" for level in find_missing_levels(warehouse)
    ]
    if warehouse.daily.version():
        daily = warehouse.daily.read()
    else:
        daily = rollup.compute_daily_totals(
            validate(warehouse.spark.createDataFrame([], FACTS_SCHEMA))
        )
    manifest = build_manifest(daily, _get_table_sizes(warehouse), missing_tables)
    return documents.write_report(manifest, warehouse.path(MANIFEST_FILE))


def build_manifest(
    daily: DataFrame, table_sizes: dict[str, int], missing_tables: list[str]
) -> DataFrame:
    """Build a single-row manifest of daily total statistics, table sizes and missing tables."""
    level_stats = checkpoint(rollup.compute_level_stats(daily))
    date_range = level_stats.agg(
        F.min("first_date").alias("first"), F.max("last_date").alias("last")
    )
    category = F.struct("tid", "total_count")
    top_categories = (
        as_array_subquery(rollup.get_top_categories(daily, [level]), category).alias(
            level
        )
        for level in LEVELS[:2]
    )
    return create_single_row_df(
        daily.sparkSession,
        generated_at=F.lit(documents.current_timestamp_iso()),
        missing_tables=F.lit(missing_tables).cast("array<string>"),
        date_range=as_struct_subquery(date_range),
        levels=as_array_subquery(level_stats, F.struct("*"), order="level"),
        stored_bytes=F.create_map(
            *(F.lit(item) for entry in table_sizes.items() for item in entry)
        ),
        top_categories=F.struct(*top_categories),
    )


def read_manifest_levels(warehouse: Warehouse) -> DataFrame:
    """Read the per-level statistics from the published manifest."""
    manifest = documents.read_report(
        warehouse.spark, warehouse.path(MANIFEST_FILE), _MANIFEST_LEVELS_SCHEMA
    )
    return manifest.select(F.inline("levels"))


def _get_table_sizes(warehouse: Warehouse) -> dict[str, int]:
    """Return the size in bytes of each existing main table and daily snapshot level partition."""
    tables = [
        warehouse.validated,
        warehouse.daily,
        *map(warehouse.scores, (BY_HOUSE, POOLED)),
    ]
    sizes = {
        t.path.removeprefix(warehouse.path("")): sum(t.folder_bytes()) for t in tables
    }
    for snapshot, level in product(warehouse.daily.folders()[:1], DAILY_LEVELS):
        partition = f"level={level}"
        sizes[f"daily/{partition}"] = files.stored_bytes(
            warehouse.spark, f"{snapshot}/{partition}"
        )
    return {name: size for name, size in sizes.items() if size}

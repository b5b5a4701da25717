"""Enrich facts and run data quality checks. Invalid rows are reported but never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.functions.codes import code_status, null_if_missing, segment_columns
from taxotrend.functions.dates import sitting_date
from taxotrend.functions.stats import total
from taxotrend.schemas import FACT_COLUMNS, VALIDATED_COLUMNS


def validate(facts: DataFrame) -> DataFrame:
    """Add the ``date`` and code segment columns, and normalise missing codes to null.

    An invalid date becomes null without affecting other rows. Extra input columns are placed last.
    """
    extra_columns = [name for name in facts.columns if name not in VALIDATED_COLUMNS]
    normalised = facts.withColumns(
        {"date": sitting_date(), "tid": null_if_missing("tid")}
    )
    return with_segments(normalised).select(*VALIDATED_COLUMNS, *extra_columns)


def fact_digest() -> Column:
    """Return a SHA-256 hash of all eight fact columns, for use as a deduplication key."""
    return F.unhex(F.sha2(F.to_json(F.struct(*FACT_COLUMNS)), 256))


def with_segments(df: DataFrame) -> DataFrame:
    """Add the segments of ``tid``, one column per level."""
    return df.withColumns(segment_columns("tid"))


def invalid_codes(facts: DataFrame) -> DataFrame:
    """Return rows with an invalid code and a ``reason`` of ``missing`` or ``malformed``."""
    return facts.select(
        "id",
        "filename",
        null_if_missing("tid").alias("tid"),
        code_status("tid").alias("reason"),
    ).filter(F.col("reason") != "valid")


def find_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return duplicate ids, classified as ``repeat`` if all rows are identical, else ``conflict``.

    ``excess_count`` is the amount by which exact duplicates inflate the totals.
    """
    versions = facts.filter(F.col("id").isNotNull()).groupBy(*FACT_COLUMNS).count()
    id_stats = versions.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.when(F.count("*") == 1, "repeat").otherwise("conflict").alias("kind"),
        total((F.col("count") - 1) * F.col("tot")).alias("excess_count"),
    )
    return id_stats.filter(F.col("row_count") > 1)

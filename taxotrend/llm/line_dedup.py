"""Boilerplate removal: drop lines that appear on a large fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup
from taxotrend.llm.keys import (
    join_groups_salted,
    salt_bitmask,
    unpack_row,
    row_key,
    pack_row,
)

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3
_WHITESPACE = " \t\r\x0b\x0c"


def drop_boilerplate(
    pages: DataFrame,
    host_column: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from each page's text and add ``n_lines`` and ``n_dropped``.

    A line is boilerplate for a host if it appears on more than ``ratio`` of the host's pages and on
    at least ``min_pages`` pages. The minimum protects the content of very small sites. Text is
    split on line feeds and lines are trimmed for comparison; blank lines are always kept. A line is
    counted once per page, but every occurrence is removed.

    Every row counts as a page, including duplicates and rows with a null id or text. Null hosts are
    grouped as one site. Null text stays null and has zero lines. Other columns pass through unless
    an output column has the same name. Counting uses only line hashes, and the text is shuffled
    once, by page.
    """
    keyed_pages = pages.select(
        pack_row(pages),
        row_key(id_column, host_column, text_column).alias("page"),
        F.xxhash64(host_column).alias("host"),
        F.split(text_column, "\n").alias("lines"),
    )
    lines = keyed_pages.select(
        "page", "host", F.posexplode(_line_hashes()).alias("position", "line")
    )
    dropped_positions = (
        join_groups_salted(
            lines,
            _find_boilerplate(keyed_pages, ratio, min_pages),
            ["host", "line"],
            "page",
        )
        .groupBy("page")
        .agg(F.collect_set("position").alias("dropped"))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.col("row").getField(text_column)
    return unpack_row(
        keyed_pages.select("row", "page")
        .join(dropped_positions.hint("merge"), "page", "left")
        .withColumn("lines", F.split(text, "\n")),
        **{text_column: F.coalesce(cleaned_text, text)},
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_dropped=F.zeroifnull(F.array_size("dropped")).cast("long"),
    )


def _find_boilerplate(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Return each boilerplate (``host``, ``line``) pair with the salt bitmask of its pages."""
    frequent_lines = (
        pages.select(
            "page", "host", F.explode(F.array_distinct(_line_hashes())).alias("line")
        )
        .filter(F.col("line").isNotNull())
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"), salt_bitmask("page"))
        .filter(F.col("pages") >= min_pages)
    )
    host_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        join_lookup(
            frequent_lines,
            host_counts.filter(F.col("host_pages") >= min_pages),
            ["host"],
        )
        .filter(F.col("pages") / F.col("host_pages") > ratio)
        .select("host", "line", "lanes")
    )


def _line_hashes() -> Column:
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))

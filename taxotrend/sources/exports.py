"""Read and classify CSV fact exports, distinguishing malformed lines from dirty values."""

from dataclasses import replace
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from taxotrend.core import files
from taxotrend.functions.columns import with_pushdown_barrier
from taxotrend.functions.text import has_unpaired_quote, parse_strict_integer
from taxotrend.schemas import FACT_COLUMNS, FACTS_SCHEMA
from taxotrend.sources.csv_layout import CsvLayout
from taxotrend.sources.csv_records import RECORD_SEPARATOR, read_quoted_records
from taxotrend.sources.tables import FILES_PER_BATCH

EXPORT_LAYOUT = CsvLayout(FACT_COLUMNS, header=",".join(FACT_COLUMNS))
# Line classes in order of precedence. Each line is assigned the first matching class.
LINE_CLASSES = ("empty", "header", "long", "bad_number", "broken_quote", "accepted")
REJECTED_CLASSES = ("long", "bad_number", "broken_quote")

_NUMBER_TYPES = {
    f.name: f.dataType for f in FACTS_SCHEMA if isinstance(f.dataType, IntegralType)
}
_MAX_FOLDER_NAME_LENGTH = 200


class Dialect(Enum):
    """Strategy for splitting files into records and resolving their columns.

    ``LINES`` expects one record per line in the declared layout. A header mismatch fails the job,
    and both halves of a record split by a line break are rejected. ``BY_HEADER`` resolves columns
    from each file's header and supports multiline quoted fields. ``RESTORED`` reads the output of
    ``write_export_files`` using the declared layout, regardless of any headers in the files.
    """

    LINES = "lines"
    BY_HEADER = "by_header"
    RESTORED = "restored"

    @property
    def separator(self) -> str | None:
        """The record separator, or None to split on any line break."""
        return RECORD_SEPARATOR if self is Dialect.RESTORED else None


def read_export_lines(
    spark: SparkSession, path: str, dialect: Dialect = Dialect.LINES
) -> DataFrame:
    """Read lines and their ``export_name`` from a CSV file, or recursively from a folder."""
    files.require(spark, path, "Fact exports")
    return _to_export_lines(
        spark.read.text(path, lineSep=dialect.separator, recursiveFileLookup=True),
        dialect,
    )


def stream_export_lines(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect.LINES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read lines like ``read_export_lines``, but as a stream that picks up new files."""
    files.require(spark, path, "Fact exports")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_export_lines(
        reader.text(path, lineSep=dialect.separator, recursiveFileLookup=True), dialect
    )


def fingerprint_exports(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when an export is added, removed or rewritten.

    Only file metadata is read.
    """
    files.require(spark, path, "Fact exports")
    listing_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{} files, digest {}".format(*listing_df.agg(F.count("*"), digest).first())


def write_export_files(lines_df: DataFrame, path: str) -> None:
    """Write a table of raw lines back to CSV files, partitioned by export, without a shuffle."""
    folder = F.regexp_replace("export_name", r"[^\w.-]", "_").substr(
        1, _MAX_FOLDER_NAME_LENGTH
    )
    writer = lines_df.select(folder.alias("export"), "line_text").write.partitionBy(
        "export"
    )
    writer.text(path, lineSep=RECORD_SEPARATOR)


def classify_lines(lines_df: DataFrame, layout: CsvLayout = EXPORT_LAYOUT) -> DataFrame:
    """Add typed fact columns, ``line_class`` and an ``is_short`` flag for missing trailing fields."""
    line = F.col("line_text")
    parse_exprs = {
        f"{name}_value": parse_strict_integer(name, dtype)
        for name, dtype in _NUMBER_TYPES.items()
    }
    parsed_cols = {
        name: F.col(alias) for name, alias in zip(_NUMBER_TYPES, parse_exprs)
    }
    parse_failures = (
        F.col(name).isNotNull() & value.isNull() for name, value in parsed_cols.items()
    )
    line_class = (
        F.when(line == "", "empty")
        .when(line == layout.header_text, "header")
        .when(F.col("field_count") > layout.width, "long")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(has_unpaired_quote(line), "broken_quote")
        .otherwise("accepted")
    )
    return (
        layout.with_fields(lines_df)
        .withColumns(parse_exprs)
        .withColumn("line_class", with_pushdown_barrier(line_class))
        .withColumns(parsed_cols | {"is_short": F.col("field_count") < layout.width})
        .drop("field_count", *parse_exprs)
    )


def classify_exports(
    spark: SparkSession, path: str, dialect: Dialect = Dialect.LINES
) -> DataFrame:
    """Read and classify lines from a CSV file, or recursively from a folder."""
    if dialect is not Dialect.BY_HEADER:
        return classify_lines(read_export_lines(spark, path, dialect))
    files.require(spark, path, "Fact exports")
    layout = replace(EXPORT_LAYOUT, header=None)
    records_df = layout.with_own_headers(read_quoted_records(spark, path))
    return classify_lines(records_df.withColumnRenamed("file", "export_name"), layout)


def drop_accepted_text(classified_df: DataFrame) -> DataFrame:
    """Keep only the data that ``get_accepted_facts`` and ``rejected_lines`` need, for storage."""
    text = F.when(F.col("line_class").isin(*REJECTED_CLASSES), F.col("line_text"))
    return classified_df.select(
        *FACT_COLUMNS, "line_class", "export_name", text.alias("line_text")
    )


def get_accepted_facts(classified_df: DataFrame) -> DataFrame:
    """Return the facts from accepted lines, including dirty values and duplicates."""
    return classified_df.filter(F.col("line_class") == "accepted").select(*FACT_COLUMNS)


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return malformed lines with their rejection ``reason``."""
    rejected_df = classified_df.filter(F.col("line_class").isin(*REJECTED_CLASSES))
    return rejected_df.select(
        "export_name", "line_text", F.col("line_class").alias("reason")
    )


def count_lines_by_class(classified_df: DataFrame) -> DataFrame:
    """Count each export's lines by class, plus accepted lines with missing trailing fields.

    ``broken_quote`` lines are counted as ``bad_number`` because their fields are unreliable.
    """
    raw_class = F.col("line_class")
    line_class = F.when(raw_class == "broken_quote", "bad_number").otherwise(raw_class)
    reported_classes = [name for name in LINE_CLASSES if name != "broken_quote"]
    return classified_df.groupBy("export_name").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(line_class == name).alias(f"{name}_lines")
            for name in reported_classes
        ),
        F.count_if((line_class == "accepted") & F.col("is_short")).alias(
            "padded_lines"
        ),
    )


def _to_export_lines(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    if dialect is Dialect.BY_HEADER:
        raise ValueError(
            "Files that are read by their headers cannot be read line by line"
        )
    file_path = F.col("_metadata.file_path")
    line = F.col("value")
    if dialect is Dialect.LINES:
        message = F.format_string(
            "The header of %s is not %s but %s",
            file_path,
            EXPORT_LAYOUT.header_text,
            line,
        )
        # Nearly every record starts with a digit, which short-circuits the header check.
        is_bad_header = ~line.substr(1, 1).between(
            "0", "9"
        ) & EXPORT_LAYOUT.is_other_header(line)
        line = with_pushdown_barrier(
            F.when(is_bad_header, F.raise_error(message)).otherwise(line)
        )
    return text_df.select(file_path.alias("export_name"), line.alias("line_text"))

"""Map CSV fields to columns using either a declared header or each file's own header."""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import join_lookup
from taxotrend.core.scratch import checkpoint
from taxotrend.functions.codes import MISSING_TOKENS, null_if_missing
from taxotrend.functions.text import parse_csv_fields


@dataclass(frozen=True)
class CsvLayout:
    """The ``fields`` to extract from each CSV record and the tokens to treat as null.

    If ``header`` is set, it applies to all records. Otherwise, call ``with_own_headers`` first.
    """

    fields: Sequence[str]
    header: str | None = None
    null_tokens: Sequence[str] = MISSING_TOKENS

    @property
    def header_text(self) -> Column:
        """The header used to parse each record."""
        return F.col("header") if self.header is None else F.lit(self.header)

    @property
    def width(self) -> Column:
        """The number of columns in the header."""
        return F.col("width") if self.header is None else F.lit(len(self._names))

    def with_own_headers(self, records_df: DataFrame) -> DataFrame:
        """Add header metadata to each record from its ``file``'s first record, ordered by ``place``.

        Raises ``ValueError`` with the file and column name if a header lacks a required field.
        """
        index_cols = {
            f"place_of_{name}": F.array_position("names", name) - 1
            for name in self.fields
        }
        # Numeric min uses hash aggregation; a string or struct min would sort all records.
        header_positions_df = (
            records_df.filter(F.col("line_text") != "")
            .groupBy("file", F.col("place.block").alias("block"))
            .agg(F.min("place.read_order").alias("read_order"))
            .groupBy("file")
            .agg(F.min(F.struct("block", "read_order")).alias("place"))
        )
        headers_df = checkpoint(
            join_lookup(records_df, header_positions_df, ["file", "place"])
            .select("file", F.col("line_text").alias("header"))
            .withColumn("names", parse_csv_fields("header"))
            .withColumns(index_cols | {"width": F.size("names")})
        )
        missing_field = F.explode(
            F.array_except(F.lit(list(self.fields)), "names")
        ).alias("absent")
        for file, name in (
            headers_df.select("file", missing_field).orderBy("file", "absent").take(1)
        ):
            raise ValueError(f"The header of {file} lacks the column {name}")
        return join_lookup(records_df, headers_df.drop("names"), ["file"])

    def with_fields(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's ``field_count`` and extract the configured fields as raw strings.

        Null tokens, quoted or unquoted, and missing trailing fields become null.
        """
        field_cols = {
            name: F.get("fields", self._place_of(name)) for name in self.fields
        }
        return (
            lines_df.withColumn("fields", parse_csv_fields("line_text"))
            .withColumns(field_cols | {"field_count": F.size("fields")})
            .withColumns(
                {name: null_if_missing(name, self.null_tokens) for name in self.fields}
            )
            .drop("fields")
        )

    def is_other_header(self, line: Column) -> Column:
        """Check if a line has at least half the field names but differs from the declared header."""
        names = parse_csv_fields(line)
        match_count = F.size(F.array_intersect(names, F.lit(list(self.fields))))
        return (2 * match_count >= len(self.fields)) & (names != F.lit(self._names))

    @property
    def _names(self) -> list[str]:
        return next(csv.reader([self.header]))

    def _place_of(self, field_name: str) -> Column:
        if self.header is None:
            return F.col(f"place_of_{field_name}").cast("int")
        return F.lit(self._names.index(field_name))

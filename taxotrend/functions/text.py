"""Expressions for CSV records (RFC 4180) and JSON fragments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from taxotrend.functions.columns import ColumnOrName, as_column

# Matches a comma-terminated field, either quoted (with embedded quotes doubled) or unquoted.
_CSV_FIELD = '("(?:[^"]++|"")*+"|[^,]*+),'


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array of unquoted fields.

    ``from_csv`` is unsuitable: it cannot report a line's field count, and it misparses valid
    fields whose text begins with two quotes.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(_strip_outer_chars(field), F.lit('""'), F.lit('"'))
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def has_unpaired_quote(line: ColumnOrName) -> Column:
    """Check whether the line has an odd number of quotes, which indicates an incomplete record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_strict_integer(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def to_json_value(value: ColumnOrName) -> Column:
    """Serialise the value as JSON. Strings are quoted and escaped, and null becomes ``null``."""
    return _strip_outer_chars(F.to_json(F.array(value)))


def _strip_outer_chars(text: Column) -> Column:
    return text.substr(F.lit(2), F.length(text) - 2)

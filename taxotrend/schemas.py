"""Schemas and key columns for the input and stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Hierarchy levels, broadest first. Also used as the column names of a code's segments.
LEVELS = ("s1", "s2", "s3", "s4", "s5")
# Pseudo-level for full, untruncated codes, including missing ones.
FULL_LEVEL = "full"
DAILY_LEVELS = (FULL_LEVEL, *LEVELS)
PERIOD_GRAINS = ("month", "quarter", "year")


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_FACT_TYPES = {
    "id": LongType(),
    "filename": StringType(),
    "house": StringType(),
    "year": IntegerType(),
    "mon": StringType(),
    "day": IntegerType(),
    "tid": StringType(),
    "tot": LongType(),
}

FACTS_SCHEMA = _schema(**_FACT_TYPES)
FEED_SCHEMA = _schema(**_FACT_TYPES, received_at=TimestampNTZType())
CORRECTIONS_SCHEMA = _schema(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    **_FACT_TYPES
)
HEADINGS_SCHEMA = _schema(
    ord=LongType(), **dict.fromkeys(LEVELS, StringType()), thematicheading=StringType()
)
EXPORT_LINES_SCHEMA = _schema(
    line_id=LongType(), export_name=StringType(), line_text=StringType()
)
HEADING_LINES_SCHEMA = _schema(line_no=LongType(), line_text=StringType())

FACT_COLUMNS = tuple(FACTS_SCHEMA.names)
VALIDATED_COLUMNS = (
    "id",
    "filename",
    "house",
    "year",
    "mon",
    "day",
    "date",
    "tid",
    *LEVELS,
    "tot",
)

# Identifies a daily count: one per code, house and date.
DAILY_KEY = ("level", "date", "house", "tid")
# Identifies a time series: one per code and house.
HOUSE_SERIES_KEY = ("level", "house", "tid")

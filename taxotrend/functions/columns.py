"""Helpers for referencing and constructing columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: list, data_type: str) -> Column:
    """Build one literal from a long or nested list; ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap the column in a single-row generator to block predicate pushdown.

    Spark pushes a filter on an ordinary column down through every projection, inlining the column's
    full expression at each reference. Filters on generator output are not pushed down.
    """
    return F.explode(F.array(column))

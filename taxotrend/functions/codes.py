"""Expressions for theme codes such as ``KA:02:b``: colon-separated segments, broadest first."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName, as_column
from taxotrend.schemas import LEVELS

SEPARATOR = ":"
# Sentinel strings that represent a missing value.
MISSING_TOKENS = ("", "NULL")
# Two uppercase letters followed by digits, lowercase letters and colons, or two digit pairs.
CODE_PATTERN = "[A-Z]{2}[:0-9a-z]*|[0-9]{2}:[0-9]{2}"


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def code_status(code: ColumnOrName) -> Column:
    """Classify a code as ``missing``, ``valid`` or ``malformed``. Case-sensitive; no trimming."""
    code = as_column(code)
    return (
        F.when(null_if_missing(code).isNull(), "missing")
        .when(code.rlike(rf"\A(?:{CODE_PATTERN})\z"), "valid")
        .otherwise("malformed")
    )


def segment_count(code: ColumnOrName) -> Column:
    """Return the number of segments, including empty ones, or null for a null code."""
    return F.octet_length(code) - F.octet_length(F.replace(code, F.lit(SEPARATOR))) + 1


def deepest_level(code: ColumnOrName) -> Column:
    """Return the code's depth, capped at the hierarchy depth, or null for a null code."""
    return segment_count(code_prefix(code, len(LEVELS)))


def code_prefix(code: ColumnOrName, depth: Column | int) -> Column:
    """Return the first ``depth`` segments of the code, or the whole code if it has fewer."""
    return F.call_function(
        "substring_index", as_column(code), F.lit(SEPARATOR), F.lit(depth)
    )


def code_prefixes(code: ColumnOrName) -> Column:
    """Return an array of the code's prefixes, one per hierarchy level it reaches."""
    return F.transform(
        F.sequence(F.lit(1), deepest_level(code)), lambda n: code_prefix(code, n)
    )


def code_at(code: ColumnOrName, depth: int) -> Column:
    """Return the first ``depth`` segments of the code, or null if it has fewer."""
    prefix = code_prefix(code, depth)
    return (
        prefix
        if depth == 1
        else F.when(code_prefix(code, depth - 1) != as_column(code), prefix)
    )


def parent_code(code: ColumnOrName) -> Column:
    """Return the code without its last segment, or null for a root code."""
    depth = segment_count(code)
    return F.when(depth > 1, code_prefix(code, depth - 1))


def segment_columns(code: ColumnOrName) -> dict[str, Column]:
    """Split a code into one column per level. Empty segments stay empty; absent ones are null."""
    segments = F.split(code, SEPARATOR, len(LEVELS) + 1)
    return {level: F.get(segments, index) for index, level in enumerate(LEVELS)}


def join_segments() -> Column:
    """Join the level columns into a code, keeping empty segments. Reverses ``segment_columns``."""
    return F.when(F.col(LEVELS[0]).isNotNull(), F.concat_ws(SEPARATOR, *LEVELS))


def heading_code(separator: str = SEPARATOR) -> Column:
    """Join a heading's non-empty level columns into its code, or return null if there are none."""
    code = F.concat_ws(
        separator, *(F.when(F.col(level) != "", F.col(level)) for level in LEVELS)
    )
    return F.when(code != "", code)


def level_name(depth: ColumnOrName) -> Column:
    """Return the level name for a depth, e.g. ``s1`` for depth 1."""
    return F.get(F.lit(list(LEVELS)), as_column(depth) - 1)


def qualified_code(level: ColumnOrName, code: ColumnOrName) -> Column:
    """Prefix the code with its level, e.g. ``s2:KA:01``."""
    return F.concat_ws(SEPARATOR, level, code)

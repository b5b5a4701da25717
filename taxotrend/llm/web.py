"""Column expressions on web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName

# HTML elements that start a new line when rendered.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_BLOCK_TAG_PATTERN = rf"(?i)</?+(?:{_BLOCK_ELEMENTS})\b[^<>]*+>"
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[/!a-z][^<>]*+>)"
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: ColumnOrName) -> Column:
    """Extract a URL's lower-case host without ``www.``, port or trailing dot; null if absent."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), r"^www\.|\.$", ""
    )
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: ColumnOrName) -> Column:
    """Extract text, one line per block element, stripping tags, scripts, styles and comments."""
    text = F.regexp_replace(
        F.regexp_replace(html, _BLOCK_TAG_PATTERN, "\n"), _MARKUP_PATTERN, ""
    )
    return F.array_join(F.array_remove(F.split(text, "\n"), ""), "\n")

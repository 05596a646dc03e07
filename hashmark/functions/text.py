"""Text normalization for names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE_CHARS = "".join(map(chr, WHITESPACE_CODE_POINTS))
# Regex for the same characters, for patterns that allow surrounding whitespace.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for name comparisons."""
    return F.lower(trimmed(text))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))

"""Numeric parsing for dirty feeds. Invalid and non-finite values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.text import WHITESPACE_PATTERN

# Validate before casting, because the cast also accepts "3d", "0x1p3" and "inf".
DECIMAL_PATTERN = rf"^{WHITESPACE_PATTERN}([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?){WHITESPACE_PATTERN}\z"


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, allowing surrounding whitespace, a sign and an exponent."""
    number = F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def nearest_int(number: Column | str) -> Column:
    """Round half away from zero and cast to int, returning null on overflow."""
    return F.round(number).try_cast("int")


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def zero_if_negligible(number: Column, tolerance: float = 1e-9) -> Column:
    """Set values within ``tolerance`` of zero to zero, to suppress floating-point error."""
    return F.when(F.abs(number) <= tolerance, 0.0).otherwise(number)

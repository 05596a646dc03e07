"""ISO 8601 parsing and UTC timestamp arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.text import WHITESPACE_PATTERN

# Group 1 captures the date and optional time, group 2 the optional UTC offset. An offset
# requires a time and cannot exceed 18 hours.
ISO_TIMESTAMP_PATTERN = (
    f"^{WHITESPACE_PATTERN}"
    r"(\d{4}-\d{2}-\d{2}(?:(?![Z+-])|[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))"
    r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?"
    rf"{WHITESPACE_PATTERN}\z"
)
ZERO_TIMESTAMP = "0000-00-00 00:00:00"


def parse_wall_clock(text: Column | str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring any UTC offset. Return null for invalid input."""
    return F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp. The time defaults to midnight and the offset to UTC."""
    local_datetime = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1)
    utc_offset = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 2)
    # Spark only parses an offset after the seconds field, so pad any missing time fields.
    padded = F.concat(
        F.overlay(F.lit(ZERO_TIMESTAMP), local_datetime, 1),
        F.overlay(F.lit("Z"), utc_offset, 1),
    )
    return padded.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window of length ``duration``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date as days since the Unix epoch, so differences are in calendar days."""
    return period_number(timestamp, timedelta(days=1))

"""Formats and parsing for the ISO-8601 event timestamps in messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format: date, 'T' or a space, time with optional fractional seconds, and an optional UTC offset.
# Spark's cast alone would also accept date-only and time-only strings, zone names and surrounding whitespace.
DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

# Output formats for UTC timestamps.
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MICROSECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC. Return null for malformed strings and invalid dates."""
    text_with_offset = F.when(
        text.rlike(rf"{DATETIME_PATTERN}{TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_offset.try_cast("timestamp_ltz")

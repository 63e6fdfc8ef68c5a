"""Unit conversions, ratios and conditional aggregates for usage metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTES_PER_TERABYTE = 1024 * 1024

# Approximate variance of the square root of a Poisson count, used as a floor for historical variance.
SQRT_COUNT_VARIANCE = 0.25


def to_terabytes(megabytes: Column) -> Column:
    """Convert megabytes to terabytes."""
    return megabytes / MEGABYTES_PER_TERABYTE


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_type(event_type: str) -> Column:
    """Return whether an event has the given type. A null type yields false rather than null."""
    return F.col("event_type").eqNullSafe(event_type)


def count_of_type(event_type: str) -> Column:
    """Count the events of the given type in a group."""
    return F.count_if(is_type(event_type))


def sum_of_type(event_type: str, column: str) -> Column:
    """Sum ``column`` over events of the given type, ignoring values on other event types."""
    return sum_or_zero(F.when(is_type(event_type), F.col(column)))

"""Date and time helpers for UTC and local business time.

All calculations are epoch-based, so results do not depend on the session or system time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# UTC offset of the network's local time.
LOCAL_OFFSET_HOURS = 6

TimestampLike = dt.datetime | dt.date | str
DateLike = dt.date | str


def as_day(day: DateLike) -> dt.date:
    """Convert a date or ISO string to a date. Raise ``ValueError`` for any other input."""
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime) or not isinstance(day, dt.date):
        raise ValueError(f"not a date: {day!r}")
    return day


def as_instant(moment: TimestampLike) -> dt.datetime:
    """Convert a date, datetime or ISO string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    elif not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return moment.astimezone(dt.UTC) if moment.tzinfo else moment.replace(tzinfo=dt.UTC)


def days_between(start: TimestampLike, end: TimestampLike) -> list[dt.date]:
    """List the UTC dates that overlap ``[start, end)``."""
    first_day = as_instant(start).date()
    last_day = (as_instant(end) - dt.timedelta(microseconds=1)).date()
    return [
        first_day + dt.timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def now() -> dt.datetime:
    """Return the current UTC time."""
    return dt.datetime.now(dt.UTC)


def format_interval(seconds: int) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{seconds} seconds"


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period of length ``seconds``."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return whether ``end`` is at most ``seconds`` after ``start``."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND


def in_range(time_column: str, start: TimestampLike, end: TimestampLike) -> Column:
    """Build a ``[start, end)`` filter on ``time_column`` that supports predicate pushdown."""
    return (F.col(time_column) >= as_instant(start)) & (
        F.col(time_column) < as_instant(end)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def day_literal(day: dt.date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which an unset clock can produce."""
    return F.lit(day.isoformat()).cast("date")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def local_date(
    timestamp: Column | str, offset_hours: float = LOCAL_OFFSET_HOURS
) -> Column:
    """Return the local date of a timestamp."""
    return utc_date(add_seconds(timestamp, offset_hours * HOUR))


def local_hour(
    timestamp: Column | str, offset_hours: float = LOCAL_OFFSET_HOURS
) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return F.pmod(
        period_index(add_seconds(timestamp, offset_hours * HOUR), HOUR), 24
    ).cast("int")

"""Table definitions: names, schemas, keys and partitioning."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.functions import clock
from cellmeter.functions.keys import hash_bucket

# Session configs with this prefix, e.g. spark.cellmeter.table.subscriber_events, override a table's name.
TABLE_NAME_CONF_PREFIX = "spark.cellmeter.table."


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by a date column. If ``few_rows`` is set, each partition is written by a single task."""

    column: str
    few_rows: bool = True
    label: ClassVar[str] = "day"

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.col(self.column)

    def holds(self, days: Collection[dt.date]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.part().isin([*map(clock.day_literal, days)])


@dataclass(frozen=True)
class TimestampDayPartitioning:
    """Partitioning by the UTC date of a timestamp column, with a separate partition for nulls."""

    column: str
    label: ClassVar[str] = "day"

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return clock.utc_date(self.column)

    def holds(self, days: Collection[dt.date | None]) -> Column:
        """Return a predicate matching rows in the given partitions.

        The range condition enables data skipping through statistics and indexes.
        """
        timestamp = F.col(self.column)
        dates = [clock.day_literal(day) for day in sorted(filter(None, days))]
        in_null_partition = timestamp.isNull() if None in days else F.lit(False)
        if not dates:
            return in_null_partition
        in_range = (timestamp >= clock.day_start(dates[0])) & (
            timestamp < clock.day_start(F.date_add(dates[-1], 1))
        )
        return in_null_partition | (in_range & self.part().isin(dates))


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning into a fixed number of evenly sized buckets, for tables without a time dimension."""

    column: str
    buckets: int
    label: ClassVar[str] = "bucket"

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return hash_bucket(self.buckets, self.column)

    def holds(self, buckets: Collection[int]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.part().isin(list(buckets))


@dataclass(frozen=True)
class Layout:
    """A table's schema, keys and partitioning.

    Jobs identify rows by ``key``. Databases also enforce ``primary_key`` and ``unique``, plus text widths for tables
    with a primary key. A file-based table without partitioning (``division``) is append-only, unless
    ``changes_often`` is set, in which case it is stored as a change log.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    division: DatePartitioning | TimestampDayPartitioning | HashPartitioning | None = (
        None
    )
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    changes_often: bool = False

    def stored_name(self, spark: SparkSession) -> str:
        """Return the physical table name, applying any session config override."""
        return spark.conf.get(TABLE_NAME_CONF_PREFIX + self.name, self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        return df.select(*self.schema.names).to(self.schema)

    def parts_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``: at most one per calendar day or bucket."""
        return [
            partition
            for (partition,) in df.select(self.division.part()).distinct().collect()
        ]


_POSITION_KEY = ("topic_partition", "topic_offset")
_WINDOW_KEY = ("window_start", "event_type", "region")
_DAILY_KEY = ("date", "event_type", "region")

MESSAGES = Layout(
    "topic_messages",
    schemas.MESSAGE,
    _POSITION_KEY,
    TimestampDayPartitioning("broker_time"),
)
QUARANTINE = Layout(
    "quarantine",
    schemas.QUARANTINED_MESSAGE,
    _POSITION_KEY,
    TimestampDayPartitioning("broker_time"),
)
ROUTED_EVENTS = Layout(
    "routed_events",
    schemas.POSITIONED_EVENT,
    _POSITION_KEY,
    TimestampDayPartitioning("broker_time"),
)
EVENTS = Layout(
    "subscriber_events",
    schemas.STORED_EVENT,
    ("event_id",),
    TimestampDayPartitioning("timestamp"),
    "event_id",
)

METRICS = Layout(
    "real_time_metrics",
    schemas.STORED_METRIC,
    _WINDOW_KEY,
    TimestampDayPartitioning("window_start"),
    "id",
)
COMPACTED_METRICS = Layout(
    "compacted_metrics",
    schemas.COMPACTED_METRIC,
    ("id",),
    TimestampDayPartitioning("window_start"),
)
DAILY_STATS = Layout(
    "daily_stats",
    schemas.STORED_DAILY_STAT,
    _DAILY_KEY,
    DatePartitioning("date"),
    "id",
    unique=_DAILY_KEY,
)

REJECTED_ROWS = Layout("refused_rows", schemas.REJECTED_ROW, ("table_name", "row_key"))
EXPIRED_TOTALS = Layout("expired_totals", schemas.EXPIRED_TOTALS, _DAILY_KEY)

EVENT_FACTS = Layout(
    "event_facts",
    schemas.EVENT_FACT,
    ("event_id",),
    TimestampDayPartitioning("timestamp"),
)
SUBSCRIBER_WEEKS = Layout(
    "subscriber_weeks",
    schemas.SUBSCRIBER_WEEK,
    ("week", "msisdn"),
    DatePartitioning("week", few_rows=False),
)
SUBSCRIBER_VERSIONS = Layout(
    "subscriber_versions",
    schemas.SUBSCRIBER_VERSION,
    ("msisdn",),
    HashPartitioning("msisdn", 16),
)

ANOMALIES = Layout(
    "anomalies", schemas.ANOMALY, ("event_id", "anomaly_type"), primary_key="id"
)
REGIONS = Layout("region_weights", schemas.REGION_WEIGHT, ("region",))

HOURLY_AUDIENCE = Layout(
    "hourly_audience",
    schemas.HOURLY_AUDIENCE,
    ("hour_start", "region"),
    TimestampDayPartitioning("hour_start"),
)
AUDIENCE_SKETCHES = Layout(
    "audience_sketches",
    schemas.AUDIENCE_SKETCH,
    ("date", "region"),
    DatePartitioning("date"),
)

SPIKE_ALERTS = Layout("spike_alerts", schemas.SPIKE_ALERT, ("region", "hour_start"))
BURST_ALERTS = Layout(
    "burst_alerts", schemas.BURST_ALERT, ("msisdn", "event_type", "window_start")
)
HOP_ALERTS = Layout("region_hop_alerts", schemas.HOP_ALERT, ("event_id",))
FRAUD_SCORES = Layout(
    "fraud_scores",
    schemas.FRAUD_SCORE,
    ("event_id",),
    TimestampDayPartitioning("timestamp"),
)

SESSIONS = Layout(
    "subscriber_sessions",
    schemas.ACTIVITY_SESSION,
    ("msisdn", "session_start"),
    TimestampDayPartitioning("last_event_at"),
)
SUBSCRIBER_STATES = Layout(
    "subscriber_state", schemas.SUBSCRIBER_STATE, ("msisdn",), changes_often=True
)
RECENT_RUNS = Layout(
    "recent_runs",
    schemas.RECENT_RUN,
    ("msisdn", "event_type", "event_subtype"),
    changes_often=True,
)

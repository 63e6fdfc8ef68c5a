"""Storage-agnostic table interface used by the jobs."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.sources.layouts import Layout
from cellmeter.workspace import broadcast_if_small, cached


class Table(ABC):
    """A table with a known layout. All writes except ``append`` are idempotent."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark = spark
        self.layout = layout

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist, and complete any interrupted write."""

    @abstractmethod
    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only the given partitions (days or buckets). Fails if the table does not exist."""

    @abstractmethod
    def last_day(self) -> dt.date | None:
        """Return the latest day with data, if it can be determined without a full scan."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""

    @abstractmethod
    def append_batch(self, df: DataFrame, batch_id: str, row_count: int) -> None:
        """Append a micro-batch of ``row_count`` rows exactly once. ``batch_id`` has the form ``<stream>-<number>``."""

    @abstractmethod
    def replace_parts(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. Key comparison is null-safe."""

    @abstractmethod
    def delete(self, df: DataFrame) -> None:
        """Delete rows whose keys appear in ``df``, which must also include the column used for partitioning."""

    def read_span(
        self,
        since: clock.TimestampLike | None = None,
        until: clock.TimestampLike | None = None,
    ) -> DataFrame:
        """Read rows in the range ``[since, until)`` from a timestamp-partitioned table."""
        return self._within(self.read(), since, until)

    def read_latest(self, days: int) -> DataFrame:
        """Read the latest ``days`` calendar days, or the whole table if the latest day is unknown."""
        latest_day = self.last_day()
        return self.read(
            None
            if latest_day is None
            else [latest_day - dt.timedelta(days=i) for i in range(days)]
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. ``df`` should be cached or read from storage.

        Only the table's key columns are read. Incoming keys are broadcast when small enough, which avoids
        shuffling the existing data.
        """
        key_cols = list(self.layout.key)
        existing_keys = (
            self.read()
            .select(*key_cols)
            .join(broadcast_if_small(df.select(*key_cols)), key_cols, "left_semi")
        )
        return df.join(existing_keys, key_cols, "left_anti")

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose keys are not yet in the table."""
        self.create()
        with cached(self.layout.conform(df)) as incoming_df:
            self.append(self.missing(incoming_df))

    def _within(
        self,
        df: DataFrame,
        since: clock.TimestampLike | None,
        until: clock.TimestampLike | None,
    ) -> DataFrame:
        timestamp = F.col(self.layout.division.column)
        df = df.where(
            timestamp.isNotNull()
            if since is None
            else timestamp >= clock.as_instant(since)
        )
        return df if until is None else df.where(timestamp < clock.as_instant(until))

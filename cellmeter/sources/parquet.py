"""Parquet-backed tables, partitioned by day or bucket."""

import datetime as dt
import math
import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellmeter.filesystem import AtomicCounter, HadoopDirectory, WriteAheadLog
from cellmeter.functions import clock
from cellmeter.functions.keys import null_safe_join_condition
from cellmeter.sources.layouts import DatePartitioning, Layout
from cellmeter.sources.table import Table
from cellmeter.workspace import broadcast_if_small, cached

MIN_ROWS_PER_TASK = 50_000

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DAY_PARTITION_GLOB = "day=????-??-??"


def replacing(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces the partitions in ``df`` once all tasks succeed."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def create_append_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return an append writer that commits its files once all tasks succeed.

    A random attempt id gives each append its own temporary directory. With a shared one, an append would also
    commit files left behind by a killed run.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return (
        df.write.mode("append").options(**attempt_options).partitionBy(*partition_cols)
    )


class ParquetTable(Table):
    """A table stored in partition directories such as ``path/day=2025-03-01/``. Supports one writer at a time.

    Data files contain every column of the layout, so any Parquet file or directory with these columns can be
    read as the table, regardless of its partitioning. Files written by a stream also have a ``batch`` column.

    Partition overwrite is not atomic, so changes that retain existing rows first write the new partition contents to
    a write-ahead log (WAL). If the overwrite is interrupted, readers use the WAL until the next write completes it.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        super().__init__(spark, layout)
        self.path = path.rstrip("/")
        self._folder = HadoopDirectory(spark, self.path)
        self._journal = WriteAheadLog(spark, self.path)
        self._labels = [layout.division.label] if layout.division else []

    def create(self) -> None:
        self._folder.create()
        self._journal.resume(self._swap_in_entry)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        if partitions is None:
            return self._with_pending(self._scan([self.path]))
        return self._with_pending(self._scan(self._paths_of(partitions))).where(
            self.layout.division.holds(partitions)
        )

    def read_span(
        self,
        since: clock.TimestampLike | None = None,
        until: clock.TimestampLike | None = None,
    ) -> DataFrame:
        days = [
            dt.date.fromisoformat(name.removeprefix("day="))
            for name in self._folder.names(_DAY_PARTITION_GLOB)
        ]
        days = [
            day
            for day in days
            if since is None or day >= clock.as_instant(since).date()
        ]
        days = [
            day
            for day in days
            if until is None or clock.as_instant(day) < clock.as_instant(until)
        ]
        return self._within(
            self._with_pending(self._scan(self._paths_of(days))), since, until
        )

    def last_day(self) -> dt.date | None:
        latest_dir = (
            None if self._journal.pending() else self._folder.last(_DAY_PARTITION_GLOB)
        )
        return (
            dt.date.fromisoformat(latest_dir.removeprefix("day="))
            if latest_dir
            else None
        )

    def stream(self, **options: str) -> DataFrame:
        """Read existing and newly added files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "recursiveFileLookup", True
        )
        return reader.options(**options).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self.create()
        create_append_writer(self._gathered(df), *self._labels).parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: str, row_count: int) -> None:
        self.create()
        stream_id, _, batch_number = batch_id.rpartition("-")
        last_started_batch = AtomicCounter(
            self.spark, f"{self.path}/_batches/{stream_id}"
        )
        if int(batch_number) > last_started_batch.read(default=-1):
            last_started_batch.write(int(batch_number))
        else:
            # On replay, append only the missing rows. Downstream streams would treat rewritten files as new data.
            paths = (
                self._paths_of(self.layout.parts_of(df))
                if self._labels
                else [self.path]
            )
            existing_df = self._scan(paths, StructField("batch", StringType()))
            df = self._without_keys_of(
                existing_df.where(F.col("batch") == batch_id), df
            )
        # Stateful streams run without adaptive query execution, so coalesce explicitly to avoid many small files.
        coalesced_df = self._labelled(df).coalesce(
            math.ceil(row_count / MIN_ROWS_PER_TASK) or 1
        )
        create_append_writer(
            coalesced_df.withColumn("batch", F.lit(batch_id)), *self._labels
        ).parquet(self.path)

    def replace_parts(self, df: DataFrame) -> None:
        self._refuse_if_undivided()
        self.create()
        self._swap_in(df)

    def upsert(self, df: DataFrame) -> None:
        # The key determines a row's partition, so only partitions with incoming rows are read and rewritten.
        self._refuse_if_undivided()
        self.create()
        with cached(df):
            partitions = self.layout.parts_of(df)
            if self.read(partitions).inputFiles():
                self._rewrite(
                    self._others(df, partitions).unionByName(self.layout.conform(df))
                )
            else:
                self._swap_in(df)

    def delete(self, df: DataFrame) -> None:
        self._refuse_if_undivided()
        self.create()
        partitions = self.layout.parts_of(df)
        remaining_df = self._others(df, partitions)
        empty_partitions = set(partitions) - set(self.layout.parts_of(remaining_df))
        self._rewrite(remaining_df)
        for path in self._folders_of(empty_partitions):
            self._scan([]).write.mode("overwrite").parquet(path)

    def _others(self, df: DataFrame, partitions: Collection) -> DataFrame:
        """Return the existing rows in ``partitions`` whose keys are not in ``df``."""
        return self._without_keys_of(
            broadcast_if_small(df.select(*self.layout.key)), self.read(partitions)
        )

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions through the WAL, since they may hold the only copy of rows in ``df``."""
        self._journal.run(
            lambda entry: self._labelled(df).write.parquet(f"{entry}/rows"),
            self._swap_in_entry,
        )

    def _swap_in_entry(self, entry: str) -> None:
        self._swap_in(self._scan([f"{entry}/rows"]))

    def _swap_in(self, df: DataFrame) -> None:
        replacing(self._gathered(df), *self._labels).parquet(self.path)

    def _with_pending(self, existing_df: DataFrame) -> DataFrame:
        entry = self._journal.pending()
        if entry is None:
            return existing_df
        pending_df = self._scan([f"{entry}/rows"])
        is_replaced = self.layout.division.holds(self.layout.parts_of(pending_df))
        return existing_df.where(~is_replaced.eqNullSafe(True)).unionByName(pending_df)

    def _refuse_if_undivided(self) -> None:
        if not self._labels:
            raise ValueError(
                f"{self.layout.name} is not divided into parts that could be replaced"
            )

    def _scan(self, paths: Collection[str], *extra_fields: StructField) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.layout.schema, *extra_fields])
        )
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _paths_of(self, partitions: Collection) -> list[str]:
        """Return the paths to scan for ``partitions``, pruning other directories to avoid listing the whole table."""
        return (
            self._folders_of(partitions)
            if self._folder.has(f"{self.layout.division.label}=*")
            else [self.path]
        )

    def _folders_of(self, partitions: Collection) -> list[str]:
        partition_col = self.layout.division.label
        dir_names = {
            f"{partition_col}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [f"{self.path}/{name}" for name in dir_names if self._folder.has(name)]

    def _without_keys_of(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        return df.alias("own").join(
            keys_df.alias("other"),
            null_safe_join_condition("own", "other", self.layout.key),
            "left_anti",
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition column, if any."""
        df = self.layout.conform(df)
        partitioning = self.layout.division
        if partitioning is None:
            return df
        if not self._folder.has(f"{partitioning.label}=*") and self._folder.has(
            "[^_.]*"
        ):
            raise ValueError(
                f"{self.path} is not divided by {partitioning.label}; copy it to a new table first"
            )
        return df.withColumn(partitioning.label, partitioning.part())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition to limit the number of files per partition."""
        output_df = self._labelled(df)
        if (
            isinstance(self.layout.division, DatePartitioning)
            and self.layout.division.few_rows
        ):
            return output_df.repartition(
                self.spark.sparkContext.defaultParallelism, *self._labels
            )
        # Rebalancing sends a small partition to a single task and splits a large one across many.
        return output_df.hint("rebalance", *self._labels)

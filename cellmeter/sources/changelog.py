"""A Parquet table with one row per key, for workloads where each batch updates a few scattered rows."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellmeter.filesystem import AtomicCounter, HadoopDirectory
from cellmeter.functions.keys import null_safe_join_condition
from cellmeter.sources.layouts import Layout
from cellmeter.sources.table import Table
from cellmeter.workspace import broadcast_if_small

COMPACTION_INTERVAL = 32


class ChangeLogTable(Table):
    """Merge-on-read table: each upsert writes a delta as a new version, and reads return the latest row per key.

    Every ``compact_every``-th version is a full snapshot that supersedes all earlier versions. Versions rotate through
    a fixed set of directories, so a write only overwrites obsolete data, and it is committed once the version counter
    is updated. A write that fails at any point therefore leaves the table unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, layout)
        self.path = path.rstrip("/")
        self._version = AtomicCounter(spark, f"{self.path}/_version")
        self._compact_every = compact_every

    def create(self) -> None:
        HadoopDirectory(self.spark, self.path).create()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        return self._newest(self._live_rows())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the given keys. A small key set is broadcast, so only matching rows are shuffled."""
        lookup_keys_df = broadcast_if_small(
            keys_df.select(*self.layout.key).distinct()
        ).alias("wanted")
        stored_df = self._live_rows().alias("stored")
        return self._newest(
            stored_df.join(
                lookup_keys_df,
                null_safe_join_condition("stored", "wanted", self.layout.key),
                "left_semi",
            )
        )

    def last_day(self) -> dt.date | None:
        return None

    def upsert(self, df: DataFrame) -> None:
        self.create()
        version = self._version.read(default=-1) + 1
        df = self.layout.conform(df).withColumn("version", F.lit(version).cast("long"))
        if version and version % self._compact_every == 0:
            df = self._newest(self._live_rows().unionByName(df)).withColumn(
                "version", F.lit(version).cast("long")
            )
        df.write.mode("overwrite").parquet(self._folder_of(version))
        self._version.write(version)

    def append(self, df: DataFrame) -> None:
        self.upsert(df)

    def append_batch(self, df: DataFrame, batch_id: str, size: int) -> None:
        self.upsert(df)

    def replace_parts(self, df: DataFrame) -> None:
        raise ValueError(
            f"{self.layout.name} is not divided into parts that could be replaced"
        )

    def delete(self, df: DataFrame) -> None:
        raise ValueError(f"{self.layout.name} keeps every key that it was given")

    def _live_rows(self) -> DataFrame:
        """Read the latest snapshot and all subsequent deltas."""
        if not HadoopDirectory(self.spark, self.path).exists():
            raise FileNotFoundError(self.path)
        latest_version = self._version.read(default=-1)
        versions = range(
            max(0, latest_version - latest_version % self._compact_every),
            latest_version + 1,
        )
        schema = StructType([*self.layout.schema, StructField("version", LongType())])
        return self.spark.read.schema(schema).parquet(*map(self._folder_of, versions))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.layout.schema.names), "version").alias(
            "row"
        )
        return df.groupBy(*self.layout.key).agg(latest_row).select("row.*")

    def _folder_of(self, version: int) -> str:
        snapshot_index, delta_index = divmod(version, self._compact_every)
        return (
            f"{self.path}/changes-{delta_index}"
            if delta_index
            else f"{self.path}/whole-{snapshot_index % 2}"
        )

"""Helpers for locating a query's input and output tables."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.filesystem import HadoopDirectory
from cellmeter.sources import Layout, ParquetTable, Table, table_in
from cellmeter.sources.layouts import MESSAGES
from cellmeter.sources.topic import read_topic
from cellmeter.streaming.runner import StreamOptions
from cellmeter.workspace import generate_folder_path


def table(spark: SparkSession, data_dir: str, layout: Layout) -> Table:
    """Return an input table: ``<name>.parquet`` in a directory, or the named table at a JDBC URL."""
    return table_in(spark, data_dir, layout)


def read(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read all rows of an input table."""
    return table(spark, data_dir, layout).read()


def stream(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read an input table as a stream. All existing rows arrive in the first batch, so none are late."""
    return ParquetTable(spark, _path(spark, data_dir, layout), layout).stream()


def topic_messages(
    spark: SparkSession, data_dir: str, *, streaming: bool = False
) -> DataFrame:
    """Read the archived topic messages for decoding."""
    return read_topic(spark, _path(spark, data_dir, MESSAGES), streaming=streaming)


def _path(spark: SparkSession, data_dir: str, layout: Layout) -> str:
    return f"{data_dir.rstrip('/')}/{layout.stored_name(spark)}.parquet"


class OutputFolder:
    """A query's output directory: ``out_dir`` if given, otherwise a new one in the session's shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None, purpose: str):
        self._spark = spark
        self.folder = out_dir or generate_folder_path(spark, purpose)

    def table(self, layout: Layout) -> Table:
        """Return a table in this directory."""
        return table_in(self._spark, self.folder, layout)

    def copy_of(self, data_dir: str, layout: Layout) -> Table:
        """Return a writable copy of an input table, reusing the copy from a previous run if it exists."""

        def copy_table(path: str) -> None:
            ParquetTable(self._spark, path, layout).append(
                read(self._spark, data_dir, layout)
            )

        HadoopDirectory(self._spark, self.folder).add_once(
            f"{layout.stored_name(self._spark)}.parquet", copy_table
        )
        return self.table(layout)

    def until_caught_up(self) -> StreamOptions:
        """Return stream options to process all available data and stop, checkpointing in this directory."""
        return StreamOptions(f"{self.folder}/checkpoint", every_seconds=None)

"""Data sources and sinks: Parquet directories, JDBC databases and the event topic."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cellmeter.sources.changelog import ChangeLogTable
from cellmeter.sources.jdbc import JdbcTable
from cellmeter.sources.layouts import Layout
from cellmeter.sources.parquet import ParquetTable
from cellmeter.sources.table import Table

__all__ = [
    "ChangeLogTable",
    "JdbcTable",
    "Layout",
    "ParquetTable",
    "Table",
    "open_table",
    "table_in",
]


def open_table(
    spark: SparkSession,
    location: str,
    layout: Layout,
    options: Mapping[str, str] | None = None,
) -> Table:
    """Open the table at a ``jdbc:`` URL or Parquet path; ``options`` are the JDBC connection options."""
    if location.startswith("jdbc:"):
        return JdbcTable(spark, location, layout, options)
    return (ChangeLogTable if layout.changes_often else ParquetTable)(
        spark, location, layout
    )


def table_in(
    spark: SparkSession,
    store: str,
    layout: Layout,
    options: Mapping[str, str] | None = None,
    name: str | None = None,
) -> Table:
    """Open a table in a store: ``<name>.parquet`` in a directory, or the named table at a ``jdbc:`` URL."""
    if store.startswith("jdbc:"):
        return open_table(
            spark,
            store,
            layout,
            {**(options or {}), **({"dbtable": name} if name else {})},
        )
    return open_table(
        spark,
        f"{store.rstrip('/')}/{name or layout.stored_name(spark)}.parquet",
        layout,
    )

"""Queries that initialise a store, load the warehouse layer or expire old records, then report what they wrote."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.jobs import retention, store_setup
from cellmeter.jobs.warehouse import Warehouse
from cellmeter.plans.folders import OutputFolder, read
from cellmeter.sources import layouts
from cellmeter.sources.layouts import ANOMALIES, EVENTS


def store_setup_load(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the four tables into a new store (a directory or JDBC URL) and count the loaded and rejected rows."""
    target = OutputFolder(spark, out_dir, "new-store").folder
    return store_setup.initialise_store(
        spark, data_dir, target, names, source_options=options, target_options=options
    )


def usage_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    second_run_from: clock.TimestampLike = "2025-03-20",
    out_dir: str | None = None,
) -> DataFrame:
    """Load the warehouse in two runs, split by ingestion time, and return the usage per subscriber version."""
    warehouse = Warehouse.at(spark, OutputFolder(spark, out_dir, "warehouse").folder)
    events_df = read(spark, data_dir, EVENTS)
    in_first_run = (F.col("created_at") < clock.as_instant(second_run_from)).eqNullSafe(
        True
    )
    warehouse.load(events_df.where(in_first_run))
    warehouse.load(events_df.where(~in_first_run))
    return warehouse.usage_by_version()


def event_store_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.DateLike = "2025-03-01",
    out_dir: str | None = None,
) -> DataFrame:
    """Expire old events in a copy of the event store and report the totals retained, held for anomalies and expired."""
    output = OutputFolder(spark, out_dir, "retention")
    event_table = output.copy_of(data_dir, EVENTS)
    summary_table = output.table(layouts.EXPIRED_TOTALS)
    retention.expire(
        event_table,
        read(spark, data_dir, ANOMALIES),
        summary_table,
        cutoff,
        f"{output.folder}/journal",
    )
    return retention.build_retention_report(
        event_table.read(), summary_table.read(), cutoff
    )

"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.cli.arguments import (
    DATE_ARG,
    DATES_ARG,
    QUARANTINE_ARG,
    REGIONS_ARG,
    SOURCE_TARGET_ARGS,
    START_ARG,
    CliCommand,
    argument,
    numeric_argument,
    get_auxiliary_table,
    key_value_argument,
    get_source_table,
    get_target_table,
)
from cellmeter.functions import clock
from cellmeter.jobs import (
    anomaly_store,
    daily_table,
    event_store,
    minute_table,
    retention,
    store_setup,
)
from cellmeter.jobs.daily_run import RetryPolicy, run_day
from cellmeter.jobs.warehouse import Warehouse
from cellmeter.models import outliers
from cellmeter.operators import conformance
from cellmeter.sources import layouts, topic
from cellmeter.sources.layouts import ANOMALIES, DAILY_STATS, EVENTS, METRICS


def daily_stats(spark: SparkSession, given: Namespace) -> None:
    """Overwrite one day of the daily table with aggregated minute metrics. Do nothing if there are no metrics."""
    daily_table.rebuild_daily_stats(
        get_source_table(spark, given, METRICS),
        get_target_table(spark, given, DAILY_STATS),
        [given.date],
    )


def daily_run(spark: SparkSession, given: Namespace) -> None:
    """Check, build and validate one day with retries, for scheduled runs. Fail if there are no metrics."""
    source = get_source_table(spark, given, METRICS)
    target = get_target_table(spark, given, DAILY_STATS)
    run_day(source, target, given.date, RetryPolicy(given.retries, given.retry_pause))


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Rebuild daily statistics in one pass for every day that has minute metrics."""
    daily_table.rebuild_daily_stats(
        get_source_table(spark, given, METRICS),
        get_target_table(spark, given, DAILY_STATS),
        given.date,
    )


def catch_up(spark: SparkSession, given: Namespace) -> None:
    """Rebuild daily statistics that are missing or older than their minute metrics."""
    daily_table.backfill_daily_stats(
        get_source_table(spark, given, METRICS),
        get_target_table(spark, given, DAILY_STATS),
    )


def repair_metrics(spark: SparkSession, given: Namespace) -> None:
    """Recompute and upsert minute metrics from the topic's retained messages, including late events."""
    minute_table.recompute_windows(
        _read_messages(spark, given),
        get_target_table(spark, given, METRICS),
        given.since,
    )


def compact_metrics(spark: SparkSession, given: Namespace) -> None:
    """Compact minute metrics into a few files per day, dropping duplicates from replayed batches."""
    metrics_df = get_source_table(spark, given, METRICS).read(given.date)
    minute_table.compact(
        metrics_df, get_target_table(spark, given, layouts.COMPACTED_METRICS)
    )


def load_events(spark: SparkSession, given: Namespace) -> None:
    """Insert new events from the topic into the event store and quarantine rejected messages."""
    quarantine = get_auxiliary_table(spark, given, given.quarantine, layouts.QUARANTINE)
    event_store.load_events(
        _read_messages(spark, given), get_target_table(spark, given, EVENTS), quarantine
    )


def archive_events(spark: SparkSession, given: Namespace) -> None:
    """Copy the selected days from the event store to a date-partitioned archive."""
    event_store.archive(
        _read_events(spark, given), get_target_table(spark, given, EVENTS)
    )


def copy_table(spark: SparkSession, given: Namespace) -> None:
    """Copy the selected days of a table, e.g. from a database to Parquet or from unpartitioned files to date partitions."""
    layout = _COPYABLE_TABLES[given.table]
    get_target_table(spark, given, layout).replace_parts(
        get_source_table(spark, given, layout).read(given.date)
    )


def publish_events(spark: SparkSession, given: Namespace) -> None:
    """Publish stored events as JSON messages to a Kafka topic or a directory."""
    event_store.publish(
        _read_events(spark, given), given.target, dict(given.target_option)
    )


def sketch_audience(spark: SparkSession, given: Namespace) -> None:
    """Write a mergeable sketch of active subscribers per day and region."""
    event_store.write_audience_sketches(
        _read_events(spark, given),
        get_target_table(spark, given, layouts.AUDIENCE_SKETCHES),
    )


def check_events(spark: SparkSession, given: Namespace) -> None:
    """Validate stored events and record an anomaly for each rule violation."""
    regions_df = get_auxiliary_table(
        spark, given, given.regions, layouts.REGIONS
    ).read()
    violations_df = conformance.find_violations(_read_events(spark, given), regions_df)
    anomaly_store.append_new_anomalies(
        violations_df, get_target_table(spark, given, ANOMALIES)
    )


def check_usage(spark: SparkSession, given: Namespace) -> None:
    """Record an anomaly for each subscriber-day with unusually high usage."""
    events_df = get_source_table(spark, given, EVENTS).read()
    anomaly_table = get_target_table(spark, given, ANOMALIES)
    anomaly_table.create()
    anomalies_df = outliers.find_new_anomalies(
        outliers.score_subscriber_days(events_df, given.share),
        events_df,
        anomaly_table.read(),
    )
    anomaly_store.append_new_anomalies(anomalies_df, anomaly_table)


def setup_store(spark: SparkSession, given: Namespace) -> None:
    """Create the four tables in a new store and load historical data. Source and target are directories or databases."""
    options = dict(given.option + given.source_option), dict(
        given.option + given.target_option
    )
    report_df = store_setup.initialise_store(
        spark, given.source, given.target, dict(given.target_name), *options
    )
    report_df.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("rows")
    ).sort("table_name", "outcome").show()


def load_warehouse(spark: SparkSession, given: Namespace) -> None:
    """Load stored events into the warehouse in the target directory or database, keeping its history consistent."""
    Warehouse.at(spark, given.target, dict(given.option + given.target_option)).load(
        _read_events(spark, given)
    )


def expire_events(spark: SparkSession, given: Namespace) -> None:
    """Delete expired source events not referenced by an anomaly and add their daily totals to the target."""
    anomalies_df = get_auxiliary_table(spark, given, given.anomalies, ANOMALIES).read()
    summary_table = get_target_table(spark, given, layouts.EXPIRED_TOTALS)
    retention.expire(
        get_source_table(spark, given, EVENTS),
        anomalies_df,
        summary_table,
        given.before,
        given.journal,
    )


def _read_messages(spark: SparkSession, given: Namespace) -> DataFrame:
    return topic.read_topic(spark, given.source, given.start, dict(given.source_option))


def _read_events(spark: SparkSession, given: Namespace) -> DataFrame:
    return get_source_table(spark, given, EVENTS).read(given.date)


_COPYABLE_TABLES = {
    layout.name: layout for layout in (layouts.MESSAGES, EVENTS, METRICS, DAILY_STATS)
}
_TABLE_ARG = argument(
    "--table", required=True, choices=_COPYABLE_TABLES, help="which table it is"
)
_SINCE_ARG = argument(
    "--since",
    type=clock.as_instant,
    help="the instant from which the topic is complete",
)
_RETRY_ARGS = (
    numeric_argument(
        "--retries", RetryPolicy.times, "how often to try a failed step again"
    ),
    numeric_argument(
        "--retry-pause", RetryPolicy.pause_seconds, "seconds between two tries"
    ),
)
_SHARE_ARG = numeric_argument(
    "--share", outliers.OUTLIER_FRACTION, "the share of all subscriber days to file"
)
_TARGET_NAMES_ARG = key_value_argument(
    "--target-name", "what the target calls a table, such as anomalies=cases"
)
_RETENTION_ARGS = (
    argument(
        "--before", required=True, type=clock.as_day, help="the first UTC day to keep"
    ),
    argument(
        "--anomalies", required=True, help="the anomaly table, whose events are spared"
    ),
    argument(
        "--journal",
        required=True,
        help="a durable folder that belongs to this job alone",
    ),
)

COMMANDS = (
    CliCommand(daily_stats, (DATE_ARG, *SOURCE_TARGET_ARGS)),
    CliCommand(daily_run, (DATE_ARG, *SOURCE_TARGET_ARGS, *_RETRY_ARGS)),
    CliCommand(backfill, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(catch_up, SOURCE_TARGET_ARGS),
    CliCommand(repair_metrics, (*SOURCE_TARGET_ARGS, START_ARG, _SINCE_ARG)),
    CliCommand(compact_metrics, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(load_events, (*SOURCE_TARGET_ARGS, QUARANTINE_ARG, START_ARG)),
    CliCommand(archive_events, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(copy_table, (_TABLE_ARG, *SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(publish_events, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(sketch_audience, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(check_events, (*SOURCE_TARGET_ARGS, REGIONS_ARG, DATES_ARG)),
    CliCommand(check_usage, (*SOURCE_TARGET_ARGS, _SHARE_ARG)),
    CliCommand(setup_store, (*SOURCE_TARGET_ARGS, _TARGET_NAMES_ARG)),
    CliCommand(load_warehouse, (*SOURCE_TARGET_ARGS, DATES_ARG)),
    CliCommand(expire_events, (*SOURCE_TARGET_ARGS, *_RETENTION_ARGS)),
)

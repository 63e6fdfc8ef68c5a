"""Queries that load, search, validate and export the raw event store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.jobs import anomaly_store, event_store
from cellmeter.operators import conformance, decoding, delays, events, mix
from cellmeter.plans.folders import OutputFolder, read, table, topic_messages
from cellmeter.schemas import CALL, DATA_SESSION, EVENT, EVENT_FIELDS, FINDING
from cellmeter.sources import topic
from cellmeter.sources.layouts import ANOMALIES, EVENTS, QUARANTINE, REGIONS


def event_store_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the event store and return it, flagging the rows inserted by this run."""
    output = OutputFolder(spark, out_dir, "event-store")
    event_table = output.copy_of(data_dir, EVENTS)
    loaded_at = event_store.load_events(
        topic_messages(spark, data_dir), event_table, output.table(QUARANTINE)
    )
    return event_table.read().select(
        *EVENT_FIELDS, F.col("created_at").eqNullSafe(loaded_at).alias("inserted")
    )


def event_search(
    spark: SparkSession,
    data_dir: str,
    *,
    start: clock.TimestampLike = "2025-03-03",
    end: clock.TimestampLike = "2025-03-17",
    event_types: Sequence[str] = (CALL, DATA_SESSION),
    regions: Sequence[str] = ("Velmora", "Korvath"),
) -> DataFrame:
    """The stored events of some types and regions from ``start`` up to ``end``."""
    events_df = table(spark, data_dir, EVENTS).read(clock.days_between(start, end))
    return events.search_events(events_df, start, end, event_types, regions)


def mask_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the trailing digits of each stored event's MSISDN and report its original format."""
    return events.mask_msisdns(read(spark, data_dir, EVENTS)).select(
        "event_id", "msisdn", "status"
    )


def duplicate_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events that repeat another one under a new id, and so would be billed twice."""
    return events.repeated_usage(read(spark, data_dir, EVENTS))


def event_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per day, which indicates how long to wait before archiving a day."""
    return delays.compute_load_delays(read(spark, data_dir, EVENTS))


def event_archive_by_day(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive the events partitioned by day and return a manifest of the files written."""
    archive_table = OutputFolder(spark, out_dir, "event-archive").table(EVENTS)
    event_store.archive(read(spark, data_dir, EVENTS), archive_table)
    return events.build_manifest(archive_table.read())


def publish_events_json(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the stored events as JSON messages for replay, then read them back and decode them."""
    messages_dir = f"{OutputFolder(spark, out_dir, 'published').folder}/messages"
    event_store.publish(read(spark, data_dir, EVENTS), messages_dir)
    decoded_df = decoding.decode(
        topic.read_published(spark, messages_dir), schema=EVENT
    )
    return decoded_df.select(*EVENT_FIELDS, "timestamp_text", "value")


def event_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that violate their type's validation rules, per day and type."""
    return conformance.compute_daily_conformance(
        read(spark, data_dir, EVENTS), read(spark, data_dir, REGIONS)
    )


def anomaly_store_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Record each rule violation in a copy of the anomaly table and return the newly added anomalies."""
    anomaly_table = OutputFolder(spark, out_dir, "anomalies").copy_of(
        data_dir, ANOMALIES
    )
    violations_df = conformance.find_violations(
        read(spark, data_dir, EVENTS), read(spark, data_dir, REGIONS)
    )
    detected_at = anomaly_store.append_new_anomalies(violations_df, anomaly_table)
    return (
        anomaly_table.read()
        .where(F.col("detected_at") == detected_at)
        .select(*FINDING.names)
    )


def anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscribers, traffic and amount affected by recorded anomalies, by anomaly type and region."""
    return conformance.compute_anomaly_impact(
        read(spark, data_dir, ANOMALIES), read(spark, data_dir, EVENTS)
    )


def event_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = mix.TYPE_WEIGHTS,
) -> DataFrame:
    """Compare the observed and expected share of each event type."""
    return mix.compute_type_mix(read(spark, data_dir, EVENTS), weights)


def region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's share of events with its weight, including unknown regions and those with no events."""
    return mix.compare_shares(
        read(spark, data_dir, EVENTS), read(spark, data_dir, REGIONS), "region"
    )


def activity_band_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    offset_hours: float = clock.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Compare the load in the night, morning, lunch and evening bands with the expected daily profile."""
    return mix.compute_band_profile(read(spark, data_dir, EVENTS), offset_hours)

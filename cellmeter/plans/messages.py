"""Queries over the event topic's messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.jobs import event_store
from cellmeter.operators import decoding, events, topic_health
from cellmeter.plans.folders import OutputFolder, read, topic_messages
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.sources.layouts import EVENTS, MESSAGES, QUARANTINE
from cellmeter.streaming.runner import TRIGGER_SECONDS, WATERMARK_DELAY_SECONDS


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event with its partition and offset; unparseable fields are null."""
    return decoding.decode(topic_messages(spark, data_dir)).select(
        *MESSAGES.key, *EVENT_FIELDS
    )


def malformed_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason."""
    quarantine = OutputFolder(spark, out_dir, "quarantine").table(QUARANTINE)
    event_store.quarantine_invalid_messages(topic_messages(spark, data_dir), quarantine)
    n_bytes = F.octet_length("value").cast("long").alias("n_bytes")
    return quarantine.read().select(*QUARANTINE.key, "broker_time", "reason", n_bytes)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic events by ID, keeping the earliest event and the message count for each ID."""
    return events.deduplicate_by_id(decoding.decode(topic_messages(spark, data_dir)))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput per topic partition to reveal partition skew and oversized messages."""
    return topic_health.compute_throughput(read(spark, data_dir, MESSAGES))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return topic_health.find_offset_gaps(read(spark, data_dir, MESSAGES))


def late_data_accounting(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_seconds: int = WATERMARK_DELAY_SECONDS,
    batch_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Compute the event count, data volume and monetary amount that the streaming job drops as late data."""
    events_df = decoding.decode_timestamped_events(
        topic_messages(spark, data_dir), topic_health.ACCOUNTED_FIELDS
    )
    return topic_health.compute_late_data_losses(events_df, wait_seconds, batch_seconds)


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_seconds: Sequence[int] = (0, 60, 120, 300, 900, 3600, 86_400),
    batch_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Compute how much late data the streaming job would drop at each watermark delay."""
    events_df = decoding.decode_timestamped_events(
        topic_messages(spark, data_dir), topic_health.ACCOUNTED_FIELDS
    )
    return topic_health.compute_losses_by_watermark(
        events_df, wait_seconds, batch_seconds
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the messages to detect schema drift."""
    return topic_health.detect_schema_drift(topic_messages(spark, data_dir))


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the event store, reporting matched, mismatched and missing event IDs per day."""
    decoded_df = decoding.decode(
        topic_messages(spark, data_dir), ["event_id", *topic_health.COMPARED_FIELDS]
    )
    return topic_health.reconcile_with_store(decoded_df, read(spark, data_dir, EVENTS))

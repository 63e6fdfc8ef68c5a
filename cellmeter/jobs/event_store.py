"""Ingestion and export jobs for the raw event store."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators import decoding, sketches
from cellmeter.operators.events import deduplicate_by_id
from cellmeter.sources import Table, topic
from cellmeter.workspace import cached


def load_events(messages: DataFrame, store: Table, quarantine: Table) -> dt.datetime:
    """Insert new events, deduplicated by event id, and quarantine messages that fail the store's validation.

    Existing events are never updated. Returns the ``created_at`` of the inserted rows.
    """
    created_at = clock.now()
    with cached(
        decoding.decode_and_validate(messages, decoding.unstorable_reason())
    ) as decoded:
        quarantine.insert_missing(decoded.where(~decoding.is_accepted()))
        events = deduplicate_by_id(decoded.where(decoding.is_accepted()))
        store.insert_missing(events.withColumn("created_at", F.lit(created_at)))
    return created_at


def quarantine_invalid_messages(messages: DataFrame, quarantine: Table) -> None:
    """Quarantine each invalid message with its position, raw payload and rejection reason."""
    decoded = decoding.decode_and_validate(
        messages, decoding.unusable_reason(), ["event_id"]
    )
    quarantine.insert_missing(decoded.where(~decoding.is_accepted()))


def archive(events: DataFrame, target: Table) -> None:
    """Archive complete days of events, overwriting any existing partitions for those days."""
    target.create()
    target.replace_parts(events)


def write_audience_sketches(events: DataFrame, target: Table) -> None:
    """Write mergeable sketches of the active subscribers per region, given complete days of events."""
    target.create()
    target.replace_parts(sketches.build_audience_sketches(events))


def publish(
    events: DataFrame, target: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish complete days of events to a Kafka topic or a directory, as messages keyed by event id."""
    messages = decoding.encode(events).select(
        F.col("event_id").alias("key"),
        "value",
        clock.utc_date("timestamp").alias("day"),
    )
    topic.publish(messages, target, options)

"""Streaming ingestion of topic messages into event-level tables."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.keys import all_not_null
from cellmeter.operators import decoding
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.sources import Table
from cellmeter.streaming.runner import Batch, StreamOptions, start, start_append_stream


def start_routing(
    messages: DataFrame, events: Table, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    """Decode messages, writing valid ones to ``events`` and the rest to ``quarantine`` with a rejection reason."""

    def route_batch(batch: Batch) -> None:
        batch.append_derived(batch.rows.where(decoding.is_accepted()), events)
        batch.append_derived(batch.rows.where(~decoding.is_accepted()), quarantine)

    events.create()
    quarantine.create()
    return start(
        decoding.decode_and_validate(messages, decoding.unusable_reason()),
        route_batch,
        options,
    )


def start_event_feed(
    messages: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate events by ``event_id``, appending each first occurrence to ``target`` immediately.

    There is no watermark, so late events are never dropped and ids never expire. State therefore grows with the
    table on the executors' disks, but each micro-batch looks up only its own ids.
    """
    events = (
        decoding.decode_timestamped_events(messages)
        .where(all_not_null("event_id"))
        .select(*EVENT_FIELDS)
    )
    unique_events = _deduplicate_within_blocks(events).dropDuplicates(["event_id"])
    return start_append_stream(
        unique_events, target, options, lambda df, now: df.withColumn("created_at", now)
    )


def _deduplicate_within_blocks(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow record batch.

    Streaming deduplication has no map-side combine, so without this step a producer that keeps repeating
    one id would send all its messages to a single task.
    """

    def deduplicate(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            event_ids = record_batch["event_id"]
            yield record_batch.take(pc.index_in(event_ids.unique(), event_ids))

    return events.mapInArrow(deduplicate, events.schema)

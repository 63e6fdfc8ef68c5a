"""Streaming sessionization and current state per subscriber."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.keys import all_not_null
from cellmeter.operators import usage
from cellmeter.sources import Table
from cellmeter.streaming.runner import (
    StreamOptions,
    start_append_stream,
    start_upsert_stream,
)


def start_sessions(
    events: DataFrame,
    target: Table,
    options: StreamOptions,
    gap_seconds: int = usage.SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize events by subscriber and append each session once the watermark closes it."""
    valid_df = events.where(all_not_null("msisdn", "timestamp"))
    sessions_df = options.when_closed(
        valid_df, lambda df: usage.sessionize_events(df, gap_seconds)
    )
    return start_append_stream(sessions_df, target, options)


def start_current_state(
    events: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert each subscriber's current state. Out-of-order events add to totals without replacing the latest event."""
    return start_upsert_stream(usage.compute_current_state(events), target, options)

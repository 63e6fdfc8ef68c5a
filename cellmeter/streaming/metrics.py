"""Streaming aggregations by minute, hour and day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions import clock
from cellmeter.functions.keys import null_safe_join_condition
from cellmeter.operators import daily, decoding, sketches, windows
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.sources import ParquetTable, Table
from cellmeter.sources.layouts import DAILY_STATS
from cellmeter.streaming.runner import Batch, StreamOptions, start, start_append_stream


def start_minute_metrics(
    messages: DataFrame,
    target: Table,
    options: StreamOptions,
    *,
    distinct: bool = False
) -> StreamingQuery:
    """Decode topic messages and append totals by minute, event type and region as each window closes.

    Late events for a window that has already been written are dropped. With ``distinct``, redelivered events
    are deduplicated.
    """
    fields = EVENT_FIELDS if distinct else windows.AGGREGATION_FIELDS
    aggregate_fn = (
        windows.distinct_tumbling_totals if distinct else windows.tumbling_totals
    )
    totals_df = options.when_closed(
        decoding.decode_timestamped_events(messages, fields), aggregate_fn
    )
    return start_append_stream(totals_df, target, options, windows.stamped)


def start_hourly_audience(
    messages: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append event counts and approximate distinct subscriber counts by region as each hourly window closes."""
    events_df = decoding.decode_timestamped_events(messages, ["msisdn", "region"])
    return start_append_stream(
        options.when_closed(events_df, sketches.hourly_audience), target, options
    )


def start_daily_totals(
    metrics: ParquetTable,
    target: Table,
    options: StreamOptions,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Upsert daily regional stats as minute metrics arrive. Late rows are never dropped.

    The stream is only used to detect changed keys. Their totals are recomputed from the affected days of the minute
    table, because a repair rewrites a day's files and a running sum would double-count those rows.
    """

    def upsert_daily_stats(batch: Batch) -> None:
        created_at = F.lit(clock.now())
        stats_df = daily.compute_regional_stats(
            metrics.read(DAILY_STATS.parts_of(batch.rows))
        ).alias("fresh")
        changed_keys_df = batch.rows.distinct().alias("changed")
        updates_df = stats_df.join(
            changed_keys_df,
            null_safe_join_condition("fresh", "changed", daily.DAILY_KEY),
        ).select("fresh.*")
        batch.upsert_derived(daily.stamped(updates_df, created_at), target)

    target.create()
    # Files replaced by a repair are safe to skip, since their replacements contain the same keys.
    metrics_stream = metrics.stream(ignoreMissingFiles="true", **(source_options or {}))
    return start(
        metrics_stream.select(daily.metric_date(), "event_type", "region"),
        upsert_daily_stats,
        options,
    )

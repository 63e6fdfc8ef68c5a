"""Event-time window aggregations by event type and region, shared by batch and streaming jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import surrogate_key
from cellmeter.schemas import EVENT_FIELDS, WINDOW_TOTALS

# Maps each summed event field to its column in the minute metrics table.
TOTAL_COLUMNS = {
    "duration_seconds": "total_duration",
    "data_mb": "total_data_mb",
    "amount": "total_amount",
}

# Event fields required for aggregation, in addition to the timestamp.
AGGREGATION_FIELDS = ("event_type", "region", *TOTAL_COLUMNS)


def tumbling_totals(events: DataFrame, seconds: int = clock.MINUTE) -> DataFrame:
    """Count events and sum duration, data volume and amount per tumbling window, skipping null timestamps."""
    return _aggregate_by_window(
        F.window("timestamp", clock.format_interval(seconds)), events
    )


def distinct_tumbling_totals(
    events: DataFrame, seconds: int = clock.MINUTE
) -> DataFrame:
    """Compute ``tumbling_totals`` after deduplicating events on all fields.

    Deduplication uses an initial aggregation. On a stream this combines duplicates before the shuffle,
    which ``dropDuplicates`` does not, and evicts their state as soon as the window closes.
    """
    window_duration = clock.format_interval(seconds)
    dedup_keys = [
        F.unix_micros(name).alias("micros") if name == "timestamp" else name
        for name in EVENT_FIELDS
    ]
    deduplicated = events.groupBy(
        F.window("timestamp", window_duration), *dedup_keys
    ).count()
    return _aggregate_by_window(F.window("window", window_duration), deduplicated)


def compute_sliding_totals(
    events: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Compute totals over sliding windows.

    Events are pre-aggregated into the largest panes that do not cross a window boundary, so only pane
    totals, rather than individual events, are replicated across overlapping windows.
    """
    panes = tumbling_totals(events, math.gcd(window_seconds, slide_seconds))
    window = F.window(
        "window_start",
        clock.format_interval(window_seconds),
        clock.format_interval(slide_seconds),
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("event_count", *TOTAL_COLUMNS.values())
    ]
    return _flatten_window(panes.groupBy(window, "event_type", "region").agg(*sum_aggs))


def stamped(totals: DataFrame, processed_at: Column) -> DataFrame:
    """Convert window totals to minute metrics rows by adding ``processed_at`` and a surrogate key."""
    metrics = totals.withColumn("processed_at", processed_at)
    return metrics.withColumn(
        "id", surrogate_key("window_start", "event_type", "region", "processed_at")
    )


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate rows with identical window totals, keeping the earliest written and counting ``copies``."""
    earliest = F.min(F.struct("processed_at", "id")).alias("first")
    return (
        metrics.groupBy(*WINDOW_TOTALS.names)
        .agg(earliest, F.count("*").alias("copies"))
        .select("first.id", *WINDOW_TOTALS.names, "first.processed_at", "copies")
    )


def _aggregate_by_window(window: Column, events: DataFrame) -> DataFrame:
    sum_aggs = [
        F.sum(field).alias(total_col) for field, total_col in TOTAL_COLUMNS.items()
    ]
    grouped = events.groupBy(window, "event_type", "region")
    return _flatten_window(grouped.agg(F.count("*").alias("event_count"), *sum_aggs))


def _flatten_window(windowed: DataFrame) -> DataFrame:
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return windowed.withColumns(bounds).select(*WINDOW_TOTALS.names)

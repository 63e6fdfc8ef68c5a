"""Queries that run a streaming job over all available input and return its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions import clock
from cellmeter.jobs import daily_table
from cellmeter.models import fraud
from cellmeter.operators import topic_health
from cellmeter.operators.alerts import REGION_HOP_SECONDS, BurstRule
from cellmeter.operators.usage import SESSION_GAP_SECONDS
from cellmeter.plans.folders import OutputFolder, read, stream, table, topic_messages
from cellmeter.schemas import DAILY_STAT, WINDOW_TOTALS, WIRE_EVENT
from cellmeter.sources import layouts
from cellmeter.sources.layouts import DAILY_STATS, EVENTS, MESSAGES, METRICS
from cellmeter.sources.topic import replay_messages
from cellmeter.streaming import alerts, ingest, metrics, subscribers


def stream_minute_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the topic into totals per closed minute window, event type and region."""
    output = OutputFolder(spark, out_dir, "minute-metrics")
    target = output.table(METRICS)
    messages = topic_messages(spark, data_dir, streaming=True)
    metrics.start_minute_metrics(
        messages, target, output.until_caught_up()
    ).awaitTermination()
    return target.read().select(*WINDOW_TOTALS.names)


def stream_deduped_minute_metrics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the minute metrics job, deduplicating redelivered events."""
    output = OutputFolder(spark, out_dir, "minute-metrics")
    target = output.table(METRICS)
    messages = topic_messages(spark, data_dir, streaming=True)
    metrics.start_minute_metrics(
        messages, target, output.until_caught_up(), distinct=True
    ).awaitTermination()
    return target.read().select(*WINDOW_TOTALS.names)


def stream_minute_metrics_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    stops: Sequence[clock.TimestampLike] = ("2025-04-01",),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the minute metrics job, restarting it at each broker time in ``stops``."""
    output = OutputFolder(spark, out_dir, "restarted-metrics")
    target = output.table(METRICS)
    for messages in replay_messages(
        read(spark, data_dir, MESSAGES), stops, f"{output.folder}/inbox"
    ):
        metrics.start_minute_metrics(
            messages, target, output.until_caught_up()
        ).awaitTermination()
    return target.read().select(*WINDOW_TOTALS.names)


def topic_to_daily_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: stream the topic into minute metrics, then backfill daily statistics."""
    output = OutputFolder(spark, out_dir, "topic-to-days")
    metrics_table = output.table(METRICS)
    stats_table = output.table(DAILY_STATS)
    messages = topic_messages(spark, data_dir, streaming=True)
    metrics.start_minute_metrics(
        messages, metrics_table, output.until_caught_up()
    ).awaitTermination()
    daily_table.backfill_daily_stats(metrics_table, stats_table)
    return stats_table.read().select(*DAILY_STAT.names)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update daily statistics per event type and region as minute metrics arrive."""
    output = OutputFolder(spark, out_dir, "running-days")
    target = output.table(DAILY_STATS)
    metrics_table = table(spark, data_dir, METRICS)
    metrics.start_daily_totals(
        metrics_table, target, output.until_caught_up()
    ).awaitTermination()
    return target.read().select(*DAILY_STAT.names)


def stream_approx_active_subscribers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct subscribers in the topic per closed hourly window and region."""
    output = OutputFolder(spark, out_dir, "hourly-audience")
    target = output.table(layouts.HOURLY_AUDIENCE)
    messages = topic_messages(spark, data_dir, streaming=True)
    metrics.start_hourly_audience(
        messages, target, output.until_caught_up()
    ).awaitTermination()
    return target.read()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into an event table, deduplicating by event id."""
    output = OutputFolder(spark, out_dir, "event-feed")
    target = output.table(EVENTS)
    messages = topic_messages(spark, data_dir, streaming=True)
    ingest.start_event_feed(
        messages, target, output.until_caught_up()
    ).awaitTermination()
    return target.read().to(WIRE_EVENT)


def stream_route_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Route topic messages to a typed event table or quarantine, and summarize outcomes per partition."""
    output = OutputFolder(spark, out_dir, "routed-messages")
    events_table = output.table(layouts.ROUTED_EVENTS)
    quarantine_table = output.table(layouts.QUARANTINE)
    messages = topic_messages(spark, data_dir, streaming=True)
    ingest.start_routing(
        messages, events_table, quarantine_table, output.until_caught_up()
    ).awaitTermination()
    return topic_health.summarize_routing_outcomes(
        events_table.read(), quarantine_table.read()
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Emit alerts for closed hourly windows in which a region's data traffic far exceeds its recent baseline."""
    output = OutputFolder(spark, out_dir, "spike-alerts")
    target = output.table(layouts.SPIKE_ALERTS)
    events = stream(spark, data_dir, EVENTS)
    alerts.start_spike_alerts(
        events, target, output.until_caught_up()
    ).awaitTermination()
    return target.read().drop("detected_at")


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_events: int = BurstRule.min_events,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit alerts for subscribers with at least ``min_events`` events of one type within ten minutes."""
    output = OutputFolder(spark, out_dir, "burst-alerts")
    target = output.table(layouts.BURST_ALERTS)
    events = stream(spark, data_dir, EVENTS)
    alerts.start_burst_alerts(
        events, target, output.until_caught_up(), BurstRule(min_events)
    ).awaitTermination()
    return target.read().drop("detected_at")


def stream_region_hop_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = REGION_HOP_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit alerts for impossible travel between regions, which may indicate a cloned SIM card."""
    output = OutputFolder(spark, out_dir, "hop-alerts")
    target = output.table(layouts.HOP_ALERTS)
    events = stream(spark, data_dir, EVENTS)
    regions = read(spark, data_dir, layouts.REGIONS)
    alerts.start_hop_alerts(
        events, regions, target, output.until_caught_up(), within_seconds
    ).awaitTermination()
    return target.read().drop("detected_at")


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.TimestampLike = "2025-03-17",
    out_dir: str | None = None,
) -> DataFrame:
    """Score streaming events for fraud from ``cutoff`` onward, using a model trained on earlier events."""
    output = OutputFolder(spark, out_dir, "fraud-scores")
    target = output.table(layouts.FRAUD_SCORES)
    historical_events = read(spark, data_dir, EVENTS)
    anomalies = read(spark, data_dir, layouts.ANOMALIES)
    alerts.start_fraud_scoring(
        stream(spark, data_dir, EVENTS),
        lambda: fraud.train(historical_events, anomalies, cutoff, hindsight=False),
        target,
        output.until_caught_up(),
        since=cutoff,
    ).awaitTermination()
    return target.read()


def stream_subscriber_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Sessionize the event stream and return each subscriber's closed sessions."""
    output = OutputFolder(spark, out_dir, "sessions")
    target = output.table(layouts.SESSIONS)
    events = stream(spark, data_dir, EVENTS)
    subscribers.start_sessions(
        events, target, output.until_caught_up(), gap_seconds
    ).awaitTermination()
    return target.read()


def stream_subscriber_state(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain each subscriber's current state: latest event, event count and recharges."""
    output = OutputFolder(spark, out_dir, "subscriber-state")
    target = output.table(layouts.SUBSCRIBER_STATES)
    events = stream(spark, data_dir, EVENTS)
    subscribers.start_current_state(
        events, target, output.until_caught_up()
    ).awaitTermination()
    return target.read()

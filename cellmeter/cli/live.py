"""CLI commands for streaming jobs that run until interrupted."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cellmeter.cli.arguments import (
    QUARANTINE_ARG,
    REGIONS_ARG,
    SOURCE_TARGET_ARGS,
    START_ARG,
    CliCommand,
    argument,
    numeric_argument,
    get_auxiliary_table,
    get_target_table,
)
from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.models import fraud
from cellmeter.operators import decoding
from cellmeter.operators.alerts import REGION_HOP_SECONDS, BurstRule, SpikeRule
from cellmeter.operators.usage import SESSION_GAP_SECONDS
from cellmeter.sources import ParquetTable, layouts, topic
from cellmeter.streaming import alerts, ingest, metrics, subscribers
from cellmeter.streaming.runner import (
    TRIGGER_SECONDS,
    WATERMARK_DELAY_SECONDS,
    StreamOptions,
    run_until_stopped,
)


def live_metrics(spark: SparkSession, given: Namespace) -> None:
    """Run the main streaming job: append the totals of each closed one-minute window to the minute table."""
    target = get_target_table(spark, given, layouts.METRICS)
    messages_df = _read_message_stream(spark, given)
    run_until_stopped(
        metrics.start_minute_metrics(
            messages_df, target, _build_stream_options(given), distinct=given.distinct
        )
    )


def live_audience(spark: SparkSession, given: Namespace) -> None:
    """Append approximate subscriber counts per region for each closed one-hour window."""
    target = get_target_table(spark, given, layouts.HOURLY_AUDIENCE)
    run_until_stopped(
        metrics.start_hourly_audience(
            _read_message_stream(spark, given), target, _build_stream_options(given)
        )
    )


def live_daily_totals(spark: SparkSession, given: Namespace) -> None:
    """Continuously update a daily table from a Parquet minute table."""
    target = get_target_table(spark, given, layouts.DAILY_STATS)
    minute_table = ParquetTable(spark, given.source, layouts.METRICS)
    run_until_stopped(
        metrics.start_daily_totals(
            minute_table,
            target,
            _build_stream_options(given),
            dict(given.source_option),
        )
    )


def live_events(spark: SparkSession, given: Namespace) -> None:
    """Stream events from the topic into an event table, deduplicated by event ID."""
    target = get_target_table(spark, given, layouts.EVENTS)
    run_until_stopped(
        ingest.start_event_feed(
            _read_message_stream(spark, given), target, _build_stream_options(given)
        )
    )


def live_routing(spark: SparkSession, given: Namespace) -> None:
    """Route topic messages to a typed event table or a quarantine table."""
    target = get_target_table(spark, given, layouts.ROUTED_EVENTS)
    quarantine = get_auxiliary_table(spark, given, given.quarantine, layouts.QUARANTINE)
    run_until_stopped(
        ingest.start_routing(
            _read_message_stream(spark, given),
            target,
            quarantine,
            _build_stream_options(given),
        )
    )


def live_sessions(spark: SparkSession, given: Namespace) -> None:
    """Sessionize subscriber activity and append each closed session."""
    target = get_target_table(spark, given, layouts.SESSIONS)
    run_until_stopped(
        subscribers.start_sessions(
            _read_event_stream(spark, given),
            target,
            _build_stream_options(given),
            given.gap,
        )
    )


def live_subscribers(spark: SparkSession, given: Namespace) -> None:
    """Maintain the current state of each subscriber."""
    target = get_target_table(spark, given, layouts.SUBSCRIBER_STATES)
    run_until_stopped(
        subscribers.start_current_state(
            _read_event_stream(spark, given), target, _build_stream_options(given)
        )
    )


def live_spikes(spark: SparkSession, given: Namespace) -> None:
    """Raise an alert when a region's hourly data traffic spikes."""
    target = get_target_table(spark, given, layouts.SPIKE_ALERTS)
    rule = SpikeRule(deviations=given.deviations)
    run_until_stopped(
        alerts.start_spike_alerts(
            _read_event_stream(spark, given), target, _build_stream_options(given), rule
        )
    )


def live_bursts(spark: SparkSession, given: Namespace) -> None:
    """Raise an alert when a subscriber has a burst of events of one type."""
    target = get_target_table(spark, given, layouts.BURST_ALERTS)
    rule = BurstRule(min_events=given.min_events)
    run_until_stopped(
        alerts.start_burst_alerts(
            _read_event_stream(spark, given), target, _build_stream_options(given), rule
        )
    )


def live_hops(spark: SparkSession, given: Namespace) -> None:
    """Raise an impossible-travel alert when a subscriber changes region too quickly."""
    target = get_target_table(spark, given, layouts.HOP_ALERTS)
    regions_df = get_auxiliary_table(
        spark, given, given.regions, layouts.REGIONS
    ).read()
    run_until_stopped(
        alerts.start_hop_alerts(
            _read_event_stream(spark, given),
            regions_df,
            target,
            _build_stream_options(given),
            given.within,
        )
    )


def live_fraud(spark: SparkSession, given: Namespace) -> None:
    """Score events for fraud as they arrive. The first run trains the model on historical data."""

    def train_model():
        history_df = get_auxiliary_table(
            spark, given, given.history, layouts.EVENTS
        ).read()
        anomalies_df = get_auxiliary_table(
            spark, given, given.anomalies, layouts.ANOMALIES
        ).read()
        return fraud.train(history_df, anomalies_df, given.cutoff, hindsight=False)

    target = get_target_table(spark, given, layouts.FRAUD_SCORES)
    run_until_stopped(
        alerts.start_fraud_scoring(
            _read_event_stream(spark, given),
            train_model,
            target,
            _build_stream_options(given),
            given.cutoff,
        )
    )


def _build_stream_options(given: Namespace) -> StreamOptions:
    return StreamOptions(
        given.checkpoint, None if given.once else given.every, given.wait, given.preview
    )


def _read_message_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return topic.read_topic(
        spark, given.source, given.start, dict(given.source_option), streaming=True
    )


def _read_event_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.from_topic:
        return decoding.decode_timestamped_events(
            _read_message_stream(spark, given)
        ).where(all_not_null("event_id"))
    return ParquetTable(spark, given.source, layouts.EVENTS).stream(
        **dict(given.source_option)
    )


_STREAM_ARGS = (
    *SOURCE_TARGET_ARGS,
    argument(
        "--checkpoint",
        required=True,
        help="a durable folder that belongs to this stream alone",
    ),
    numeric_argument("--every", TRIGGER_SECONDS, "seconds between batches"),
    argument("--once", action="store_true", help="take what is there, then stop"),
    numeric_argument(
        "--wait", WATERMARK_DELAY_SECONDS, "seconds to wait for late events"
    ),
    argument(
        "--preview", action="store_true", help="log the first five rows of each batch"
    ),
)
_TOPIC_STREAM_ARGS = (*_STREAM_ARGS, START_ARG)
_EVENT_STREAM_ARGS = (
    *_TOPIC_STREAM_ARGS,
    argument(
        "--from-topic",
        action="store_true",
        help="the source is the topic, not a Parquet event table",
    ),
)
_DISTINCT_ARG = argument(
    "--distinct",
    action="store_true",
    help="count an event that is delivered again once",
)
_GAP_ARG = numeric_argument(
    "--gap", SESSION_GAP_SECONDS, "the longest pause within a session, in seconds"
)
_DEVIATIONS_ARG = numeric_argument(
    "--deviations", SpikeRule.deviations, "standard deviations that make a spike"
)
_MIN_EVENTS_ARG = numeric_argument(
    "--min-events", BurstRule.min_events, "events in ten minutes that make a burst"
)
_WITHIN_ARG = numeric_argument(
    "--within", REGION_HOP_SECONDS, "seconds within which a change of region is suspect"
)
_TRAINING_ARGS = (
    argument("--history", required=True, help="the event table to train on"),
    argument(
        "--anomalies", required=True, help="the anomaly table with the confirmed fraud"
    ),
    argument(
        "--cutoff",
        required=True,
        type=clock.as_instant,
        help="train before this instant, score from it",
    ),
)

COMMANDS = (
    CliCommand(live_metrics, (*_TOPIC_STREAM_ARGS, _DISTINCT_ARG)),
    CliCommand(live_audience, _TOPIC_STREAM_ARGS),
    CliCommand(live_daily_totals, _STREAM_ARGS),
    CliCommand(live_events, _TOPIC_STREAM_ARGS),
    CliCommand(live_routing, (*_TOPIC_STREAM_ARGS, QUARANTINE_ARG)),
    CliCommand(live_sessions, (*_EVENT_STREAM_ARGS, _GAP_ARG)),
    CliCommand(live_subscribers, _EVENT_STREAM_ARGS),
    CliCommand(live_spikes, (*_EVENT_STREAM_ARGS, _DEVIATIONS_ARG)),
    CliCommand(live_bursts, (*_EVENT_STREAM_ARGS, _MIN_EVENTS_ARG)),
    CliCommand(live_hops, (*_EVENT_STREAM_ARGS, REGIONS_ARG, _WITHIN_ARG)),
    CliCommand(live_fraud, (*_EVENT_STREAM_ARGS, *_TRAINING_ARGS)),
)

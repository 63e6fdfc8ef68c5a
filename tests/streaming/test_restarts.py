"""Tests that streaming jobs produce the same output regardless of restarts and write failures."""

import functools
import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from cellmeter.jobs import daily_table, minute_table
from cellmeter.models import fraud
from cellmeter.sources import ParquetTable, layouts
from cellmeter.sources.layouts import EVENTS, MESSAGES, METRICS
from cellmeter.streaming import alerts, ingest, metrics, subscribers
from tests.builders import (
    DAY,
    at,
    make_anomaly,
    make_anomalies_df,
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    make_metric,
    regions,
)
from tests.compare import assert_same, values
from tests.flaky import FlakyTable

AUDIT_COLUMNS = ("id", "processed_at", "created_at", "detected_at")


@functools.cache
def usage() -> list[dict]:
    """Generate 15 hours of time-ordered events, 40 in the first minutes of each hour, with two traffic spikes."""
    rng = random.Random(0)
    return [
        event(
            at("16:00", hours=hour, seconds=10 * step),
            rng.choice(["data_session", "data_session", "balance_recharge"]),
            msisdn=rng.choice("aab"),
            region=rng.choice(["North", "North", "South", None]),
            data_mb=rng.randrange(8) + {7: 100.0, 13: 900.0}.get(hour, 1.0),
        )
        for hour in range(15)
        for step in range(40)
    ]


@functools.cache
def fraud_model():
    anomalies_df = make_anomalies_df(
        *(
            make_anomaly(row["event_id"])
            for row in usage()
            if row["timestamp"].minute > 3
        )
    )
    return fraud.train(
        make_events_df(*usage()), anomalies_df, "2025-04-01", hindsight=False
    )


def start_fraud_scoring(stream, target, options):
    return alerts.start_fraud_scoring(
        stream, fraud_model, target, options, since=at("17:03")
    )


def start_hop_alerts(stream, target, options):
    return alerts.start_hop_alerts(stream, regions(North=1, South=1), target, options)


JOBS = {
    "minute totals": (metrics.start_minute_metrics, MESSAGES, METRICS),
    "distinct minute totals": (
        functools.partial(metrics.start_minute_metrics, distinct=True),
        MESSAGES,
        METRICS,
    ),
    "hourly audience": (
        metrics.start_hourly_audience,
        MESSAGES,
        layouts.HOURLY_AUDIENCE,
    ),
    "daily totals": (metrics.start_daily_totals, METRICS, layouts.DAILY_STATS),
    "event feed": (ingest.start_event_feed, MESSAGES, EVENTS),
    "sessions": (subscribers.start_sessions, EVENTS, layouts.SESSIONS),
    "subscriber state": (
        subscribers.start_current_state,
        EVENTS,
        layouts.SUBSCRIBER_STATES,
    ),
    "spikes": (alerts.start_spike_alerts, EVENTS, layouts.SPIKE_ALERTS),
    "bursts": (alerts.start_burst_alerts, EVENTS, layouts.BURST_ALERTS),
    "hops": (start_hop_alerts, EVENTS, layouts.HOP_ALERTS),
    "fraud scores": (start_fraud_scoring, EVENTS, layouts.FRAUD_SCORES),
}


def make_source_rows(source_layout: layouts.Layout) -> list[dict]:
    if source_layout is METRICS:
        return [
            make_metric(
                row["timestamp"], region=row["region"], total_data_mb=row["data_mb"]
            )
            for row in usage()
        ]
    if source_layout is MESSAGES:
        return [message(row, row["timestamp"]) for row in usage() for _ in range(2)]
    return usage()


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_runs_match_single_run_output(live_job, name):
    rows = make_source_rows(JOBS[name][1])
    baseline_job = live_job(*JOBS[name])
    interrupted_job = live_job(*JOBS[name])
    baseline_job.deliver(rows)

    # Split the input partway through an hour's events, and between a message and its duplicate.
    first_split = len(rows) * 3 // 10 + 1
    second_split = len(rows) * 7 // 10 + 1
    interrupted_job.deliver(rows[:first_split])
    for batch_rows, after_writing in (
        (rows[first_split:second_split], True),
        (rows[second_split:], False),
    ):
        with pytest.raises(StreamingQueryException, match="connection lost"):
            interrupted_job.deliver(
                batch_rows,
                FlakyTable(interrupted_job.target, after_writing=after_writing),
            )
        interrupted_job.deliver()

    assert_same(
        interrupted_job.target.read().drop(*AUDIT_COLUMNS),
        baseline_job.target.read().drop(*AUDIT_COLUMNS),
    )


def test_messages_are_routed_exactly_once_when_either_sink_fails(
    spark, live_job, tmp_path
):
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), layouts.QUARANTINE)
    sinks = {}

    def start(stream, _, options):
        return ingest.start_routing(
            stream, sinks["events"], sinks["quarantine"], options
        )

    job = live_job(start, MESSAGES, layouts.ROUTED_EVENTS)
    tables, valid_rows, invalid_rows = (
        {"events": job.target, "quarantine": quarantine},
        [],
        [],
    )
    for failing_sink, after_writing in itertools.product(tables, (True, False)):
        valid_rows += [message(event()), message(event())]
        # These messages are intentionally malformed.
        invalid_rows += [message("{cut"), message(None), message(event(None))]
        sinks |= tables | {
            failing_sink: FlakyTable(tables[failing_sink], after_writing=after_writing)
        }
        with pytest.raises(StreamingQueryException, match="connection lost"):
            job.deliver(valid_rows[-2:] + invalid_rows[-3:])
        sinks |= tables
        job.deliver()
    assert values(job.target.read(), "topic_offset") == [
        (row["topic_offset"],) for row in valid_rows
    ]
    assert values(quarantine.read(), "topic_offset", "value") == [
        (row["topic_offset"], row["value"]) for row in invalid_rows
    ]


def test_batch_replayed_after_backfill_makes_daily_stats_stale(
    spark, live_job, tmp_path
):
    job = live_job(metrics.start_minute_metrics, MESSAGES, METRICS)
    daily_stats_table = ParquetTable(spark, str(tmp_path / "days"), layouts.DAILY_STATS)
    job.deliver([message(event("10:00")), message(event("10:05"))])
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.deliver(
            [message(event("10:10"))], FlakyTable(job.target, after_writing=False)
        )
    daily_table.backfill_daily_stats(job.target, daily_stats_table)
    job.deliver()
    assert daily_table.backfill_daily_stats(job.target, daily_stats_table) == {
        DAY: "refreshed"
    }
    assert values(daily_stats_table.read().where("region = 'ALL'"), "total_events") == [
        (2,)
    ]


def test_minute_table_repair_does_not_double_count_streaming_daily_totals(live_job):
    job = live_job(metrics.start_daily_totals, METRICS, layouts.DAILY_STATS)
    job.source.append(
        make_df(METRICS.schema, [make_metric("10:00", 1), make_metric("11:00", 3)])
    )
    metrics.start_daily_totals(job.source, job.target, job.options).awaitTermination()
    minute_table.recompute_windows(
        make_messages_df(message(event("10:00")), message(event("10:00"))), job.source
    )
    metrics.start_daily_totals(job.source, job.target, job.options).awaitTermination()
    assert values(job.target.read(), "total_events") == [(5,)]

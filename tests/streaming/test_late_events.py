"""Tests for when streaming results are finalized and how late events are handled."""

import pytest

from cellmeter.models import fraud
from cellmeter.sources import layouts
from cellmeter.sources.layouts import EVENTS, MESSAGES, METRICS
from cellmeter.streaming import alerts, ingest, metrics, subscribers
from tests.builders import (
    MSISDN,
    OTHER_MSISDN,
    at,
    make_anomaly,
    make_anomalies_df,
    list_data_files,
    event,
    make_events_df,
    message,
    regions,
)
from tests.compare import assert_same, values


def make_messages(*times: str) -> list[dict]:
    return [message(event(time)) for time in times]


def test_minute_window_is_finalized_after_two_minute_watermark_delay(live_job):
    job = live_job(metrics.start_minute_metrics, MESSAGES, METRICS)
    job.deliver(make_messages("10:00:30", "10:02:59.999"))
    assert not list_data_files(job.target.path)

    job.deliver(make_messages("10:00:05", "10:03:00"))
    assert values(job.target.read(), "window_start", "event_count") == [
        (at("10:00"), 2)
    ]

    job.deliver(make_messages("10:00:06", "10:01:00", "10:04:00"))
    assert values(job.target.read(), "window_start", "event_count") == [
        (at("10:00"), 2),
        (at("10:01"), 1),
    ]


def test_event_feed_stores_late_events_and_deduplicates_by_id(live_job):
    job = live_job(ingest.start_event_feed, MESSAGES, EVENTS)
    job.deliver([message(event(event_id="a")), message(event(event_id=None))])
    job.deliver(
        [
            message(event("2000-01-01", event_id="b")),
            message(event("2025-03-03", event_id="a"), "2025-03-03"),
        ]
    )
    assert values(job.target.read(), "event_id", "timestamp") == [
        ("a", at("10:00")),
        ("b", at("2000-01-01")),
    ]


def test_event_feed_deduplicates_without_expiry_and_accepts_lagging_partition(live_job):
    job = live_job(ingest.start_event_feed, MESSAGES, EVENTS)
    job.deliver(
        [
            message(event(event_id="a"), "2025-03-01"),
            message(event(event_id="b"), "2025-03-20"),
        ]
    )
    job.deliver(
        [
            message(event(event_id="a"), "2025-03-21"),
            message(event(event_id="c"), "2025-03-05"),
        ]
    )
    assert values(job.target.read(), "event_id") == [("a",), ("b",), ("c",)]


def test_pre_epoch_events_are_not_dropped_as_late_in_first_batch(live_job):
    times = ["0001-01-02T00:00", "1970-01-01T00:00+06:00"]
    metrics_job = live_job(metrics.start_minute_metrics, MESSAGES, METRICS)
    sessions_job = live_job(subscribers.start_sessions, EVENTS, layouts.SESSIONS)
    metrics_job.deliver(make_messages(*times, "10:00"))
    sessions_job.deliver(map(event, [*times, "10:00"]))
    expected = [(at(time),) for time in times]
    assert (
        values(metrics_job.target.read(), "window_start")
        == values(sessions_job.target.read(), "session_start")
        == expected
    )


def test_session_closing_within_watermark_millisecond_is_emitted_in_next_batch(
    live_job,
):
    job = live_job(subscribers.start_sessions, EVENTS, layouts.SESSIONS)
    job.deliver(
        [event("10:00:00.000500"), event("10:32:00.000500", msisdn=OTHER_MSISDN)]
    )
    assert not list_data_files(job.target.path)
    job.deliver([event("10:32:00.001", msisdn=OTHER_MSISDN)])
    assert values(job.target.read(), "session_start") == [(at("10:00:00.000500"),)]


def test_late_event_updates_subscriber_totals_but_not_latest_event(live_job):
    job = live_job(subscribers.start_current_state, EVENTS, layouts.SUBSCRIBER_STATES)
    job.deliver([event(event_id="b", region=None), event(event_id="a")])
    job.deliver([event("2025-01-01", "balance_recharge", amount=500.0)])
    assert values(job.target.read()) == [
        (MSISDN, "b", at("10:00"), "sms", None, 3, at("2025-01-01"), 500.0)
    ]


def test_out_of_order_event_within_watermark_merges_sessions(live_job):
    job = live_job(subscribers.start_sessions, EVENTS, layouts.SESSIONS)
    job.deliver([event("10:00"), event("10:31")])
    job.deliver([event("10:30"), event("11:03", msisdn=OTHER_MSISDN)])
    assert values(job.target.read(), "session_start", "last_event_at", "events") == [
        (at("10:00"), at("10:31"), 3)
    ]


def test_hop_alerts_use_event_time_not_arrival_order(live_job):
    def start(stream, target, options):
        return alerts.start_hop_alerts(stream, regions(A=1, B=1, C=1), target, options)

    job = live_job(start, EVENTS, layouts.HOP_ALERTS)
    job.deliver([event("10:00", region="A"), event("10:03", region="C")])
    job.deliver(
        [
            event("10:02", region="B"),
            event("10:02:30", region="unknown"),
            event("10:30", region="A"),
        ]
    )
    assert values(job.target.read(), "previous_region", "region") == [
        ("A", "B"),
        ("B", "C"),
    ]


@pytest.fixture(scope="module")
def burst() -> list[dict]:
    return [event(at("10:08", seconds=step)) for step in range(300)]


@pytest.fixture(scope="module")
def burst_model(burst):
    anomalies_df = make_anomalies_df(
        *(make_anomaly(row["event_id"]) for row in burst[9:])
    )
    return fraud.train(
        make_events_df(*burst), anomalies_df, "2026-01-01", hindsight=False
    )


@pytest.fixture
def fraud_job(live_job, burst_model):
    """Return a fraud scoring job that can train only once, so restarts must load the saved model."""
    models = [burst_model]

    def start(stream, target, options):
        return alerts.start_fraud_scoring(
            stream, models.pop, target, options, since=at("10:00")
        )

    return live_job(start, EVENTS, layouts.FRAUD_SCORES)


@pytest.mark.parametrize("others", [2, 20, 200])
def test_fraud_scores_are_unaffected_by_later_events_or_clock_skew(
    fraud_job, burst, burst_model, others
):
    later_events = [
        event("2025-03-09"),
        *(event("10:40", msisdn=f"{number}") for number in range(others)),
    ]
    fraud_job.deliver([*burst[:200], *later_events])
    fraud_job.deliver(burst[200:])
    expected_df = fraud.score(
        fraud.select_scoring_input(make_events_df(*burst, *later_events)),
        burst_model,
        hindsight=False,
    )
    assert_same(fraud_job.target.read(), layouts.FRAUD_SCORES.conform(expected_df))


def test_out_of_order_event_is_scored_using_preceding_events(
    fraud_job, burst, burst_model
):
    delayed_events = [burst[index] for index in (3, 12, 121, 250)]
    fraud_job.deliver(row for row in burst if row not in delayed_events)
    fraud_job.deliver(delayed_events)
    expected_df = fraud.score(
        fraud.select_scoring_input(make_events_df(*burst)), burst_model, hindsight=False
    )
    actual, expected = (
        dict(values(df, "event_id", "fraud_score"))
        for df in (fraud_job.target.read(), expected_df)
    )
    assert all(
        actual[row["event_id"]] == pytest.approx(expected[row["event_id"]])
        for row in delayed_events
    )

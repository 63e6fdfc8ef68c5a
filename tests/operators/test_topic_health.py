import itertools
import random

import pytest

from cellmeter.operators import decoding, topic_health
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    event,
    make_events_df,
    message,
    make_messages_df,
)
from tests.compare import values


@pytest.mark.parametrize("block", [1, 7, 16_384])
def test_offset_gaps_match_sorted_offsets_reference(block):
    rng = random.Random(0)
    offsets = {
        partition: sorted(rng.sample(range(200), size))
        for partition, size in enumerate([150, 10, 1])
    }
    offsets[3] = [
        *range(64),
        *range(65, 127),
        *range(128, 200),
        *range(1000, 1100),
        2**32,
    ]
    messages_df = make_messages_df(
        *(
            message(
                None,
                at("10:00", seconds=-offset),
                topic_partition=partition,
                topic_offset=offset,
            )
            for partition in offsets
            for offset in offsets[partition]
        )
    )
    assert values(topic_health.find_offset_gaps(messages_df, block)) == [
        (
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            at("10:00", seconds=-low),
            at("10:00", seconds=-high),
        )
        for partition in offsets
        for low, high in itertools.pairwise(offsets[partition])
        if high - low > 1
    ]


def test_duplicate_offset_does_not_mask_gap():
    messages_df = make_messages_df(
        *(message(None, topic_offset=offset) for offset in (5, 5, 7))
    )
    assert values(
        topic_health.find_offset_gaps(messages_df), "first_missing", "missing"
    ) == [(6, 1)]


def test_message_is_late_when_earlier_batch_watermark_closed_its_window():
    messages_df = make_messages_df(
        message(event("10:03:00"), "12:00:00", topic_partition=1),
        message(event("09:00:00", data_mb=1.0), "12:00:29.999999"),
        message(event("10:00:59", data_mb=2.0), "12:00:30"),
        message(event("10:01:00", data_mb=4.0), "12:00:30"),
        message(event("10:00:00", amount=8.0), "2025-03-02"),
        message("no event", "2025-03-02"),
    )
    assert values(
        topic_health.compute_late_data_losses(
            decoding.decode_timestamped_events(messages_df), 120, 30
        )
    ) == [
        (DAY, "North", 4, 1, 2.0, 0.0),
        (NEXT_DAY, "North", 1, 1, 0.0, 8.0),
    ]


def test_schema_drift_reports_json_types_of_top_level_keys():
    payloads = [
        {"amount": value}
        for value in (1, 1.5, 1e40, "1", True, None, [1], {"region": 1})
    ]
    messages_df = make_messages_df(
        *map(message, payloads),
        message({"Amount": 1}, "13:00"),
        message("[1]"),
        message('{"amount": 1'),
    )
    drift_df = topic_health.detect_schema_drift(messages_df).where(
        "field in ('amount', 'Amount', 'region')"
    )
    assert values(drift_df, "field", "kind", "expected", "messages", "last_seen") == [
        ("Amount", "number", False, 1, at("13:00")),
        ("amount", "absent", True, 1, at("13:00")),
        ("amount", "array", True, 1, at("12:00")),
        ("amount", "boolean", True, 1, at("12:00")),
        ("amount", "null", True, 1, at("12:00")),
        ("amount", "number", True, 3, at("12:00")),
        ("amount", "object", True, 1, at("12:00")),
        ("amount", "string", True, 1, at("12:00")),
        ("region", "absent", True, 9, at("13:00")),
    ]


def test_reconciliation_matches_id_if_any_message_equals_stored_event():
    matching = event()
    differing = event(None)
    store_only = event()
    topic_only = event("2025-03-02")
    sent_events = [
        matching,
        matching | {"region": "South"},
        differing | {"timestamp": at("10:00")},
    ]
    messages_df = make_messages_df(
        *map(
            message,
            [
                *sent_events,
                topic_only,
                topic_only | {"timestamp": None},
                event(event_id=None),
            ],
        )
    )
    assert values(
        topic_health.reconcile_with_store(
            decoding.decode(messages_df),
            make_events_df(matching, differing, store_only),
        )
    ) == [
        (None, "differs", 1, 1),
        (DAY, "only_store", 1, 0),
        (DAY, "same", 1, 2),
        (NEXT_DAY, "only_topic", 1, 2),
    ]


def test_throughput_reports_bytes_and_shares_per_hour_and_partition():
    first_partition = [
        message("é", "10:00"),
        message("abc", "10:59"),
        message(None, "10:30"),
        message("", "11:00"),
    ]
    messages_df = make_messages_df(
        *first_partition, message("a", "10:00", topic_partition=1)
    )
    assert values(topic_health.compute_throughput(messages_df)) == [
        (at("10:00"), 0, 3, 5, 3, 0.75),
        (at("10:00"), 1, 1, 1, 1, 0.25),
        (at("11:00"), 0, 1, 0, 0, 1.0),
    ]


def test_longer_watermark_delay_drops_fewer_events():
    arrivals = [
        ("10:05", "10:05", 1.0),
        ("10:00", "10:06", 2.0),
        ("10:03:30", "10:06", 4.0),
        ("10:06", "10:06", 8.0),
    ]
    messages_df = make_messages_df(
        *(
            message(event(time, amount=amount), received_at)
            for time, received_at, amount in arrivals
        )
    )
    losses_df = topic_health.compute_losses_by_watermark(
        decoding.decode_timestamped_events(messages_df),
        [60, 240, 241],
        batch_seconds=30,
    )
    assert values(
        losses_df, "wait_seconds", "late_events", "late_amount", "late_share"
    ) == [
        (60, 2, 6.0, 0.5),
        (240, 1, 2.0, 0.25),
        (241, 0, 0.0, 0.0),
    ]


def test_routing_outcomes_report_offset_range_per_partition_and_reason():
    payloads = [(0, event()), (0, None), (0, event()), (1, event()), (0, ""), (0, {})]
    messages_df = make_messages_df(
        *(
            message(payload, topic_partition=partition, topic_offset=offset)
            for offset, (partition, payload) in enumerate(payloads)
        )
    )
    validated_df = decoding.decode_and_validate(messages_df, decoding.unusable_reason())
    outcomes_df = topic_health.summarize_routing_outcomes(
        validated_df.where("reason is null"), validated_df.where("reason is not null")
    )
    assert values(outcomes_df) == [
        (0, "accepted", 2, 0, 2),
        (0, "empty", 2, 1, 4),
        (0, "no_event_id", 1, 5, 5),
        (1, "accepted", 1, 3, 3),
    ]

import pytest

from cellmeter.operators import decoding
from cellmeter.operators.events import (
    HOT_KEY_THRESHOLD,
    deduplicate_by_id,
    build_manifest,
    repeated_usage,
    search_events,
)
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


def test_search_uses_exact_matching_and_exclusive_end_date():
    events_df = make_events_df(
        event("00:00", event_id="found"),
        event("2025-03-02"),
        event(None),
        event(region="north"),
        event(region=None),
        event(event_type="call"),
    )
    assert values(
        search_events(events_df, DAY, NEXT_DAY, ["sms"], ["North"]), "event_id"
    ) == [("found",)]
    assert search_events(events_df, DAY, NEXT_DAY, [], ["North"]).isEmpty()


def test_deduplication_takes_all_fields_from_earliest_message_per_id():
    messages_df = make_messages_df(
        message(event(None, event_id="a", region="undated", amount=1.0)),
        message(
            event("10:00", event_id="a", region="later partition", amount=2.0),
            topic_partition=1,
        ),
        message(event("10:00", event_id="a", region="kept")),
        message(event("10:00", event_id="a", region="later offset", amount=3.0)),
        message(event(None, event_id="A", region="alone")),
        message(event(event_id=None)),
    )
    assert values(
        deduplicate_by_id(decoding.decode(messages_df)),
        "event_id",
        "region",
        "amount",
        "copies",
    ) == [
        ("A", "alone", None, 1),
        ("a", "kept", None, 4),
    ]


def test_repeated_usage_treats_first_loaded_event_as_original():
    load_times = {"a": None, "b": at("12:00"), "c": at("11:00"), "d": at("11:00")}
    events_df = make_events_df(
        *(
            event(event_id=event_id, region=None, created_at=time)
            for event_id, time in load_times.items()
        ),
        event(msisdn=None),
        event(msisdn=None),
    )
    assert values(repeated_usage(events_df), "event_id", "original_event_id") == [
        ("a", "c"),
        ("b", "c"),
        ("d", "c"),
    ]


def test_hash_collision_is_not_reported_as_duplicate():
    # Spark's hash skips nulls, so these two events have the same fingerprint.
    assert repeated_usage(
        make_events_df(event(data_mb=5.0), event(amount=5.0))
    ).isEmpty()


@pytest.mark.parametrize("count", [HOT_KEY_THRESHOLD - 1, HOT_KEY_THRESHOLD])
def test_each_duplicate_is_reported_once_around_hot_key_threshold(count):
    rows = [event() for _ in range(count)]
    original_id, *duplicate_ids = (row["event_id"] for row in rows)
    duplicates_df = repeated_usage(make_events_df(*rows))
    assert values(duplicates_df, "event_id", "original_event_id") == [
        (duplicate_id, original_id) for duplicate_id in duplicate_ids
    ]


def test_manifest_distinguishes_null_from_empty_string():
    events_df = make_events_df(
        event(None),
        event("10:00", ""),
        event("11:00", None),
        event("12:00", None, msisdn=None),
    )
    assert values(build_manifest(events_df)) == [
        (None, "sms", 1, 1, None, None),
        (DAY, None, 2, 1, at("11:00"), at("12:00")),
        (DAY, "", 1, 1, at("10:00"), at("10:00")),
    ]

"""Test message encoding and decoding. All corrupted messages are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.operators import decoding
from cellmeter.schemas import EVENT, EVENT_FIELDS
from tests.builders import MSISDN, at, event, make_events_df, message, make_messages_df
from tests.compare import assert_same, collect_records, values

CALL = {
    "event_id": "a",
    "msisdn": MSISDN,
    "event_type": "call",
    "event_subtype": "incoming",
    "duration_seconds": 60,
    "data_mb": 1.5,
    "amount": 500.0,
    "region": "North",
    "cell_tower_id": 1000,
    "timestamp": at("10:00:01.123456"),
}
CALL_TEXT = message(CALL)["value"].decode()


def decode_payloads(*payloads) -> list[dict]:
    decoded_df = decoding.decode(make_messages_df(*map(message, payloads))).orderBy(
        "topic_offset"
    )
    return collect_records(decoded_df.select(*EVENT_FIELDS))


def triage_reasons(reason, *payloads) -> list[str | None]:
    validated_df = decoding.decode_and_validate(
        make_messages_df(*map(message, payloads)), reason
    )
    return [row["reason"] for row in collect_records(validated_df, "topic_offset")]


def test_decode_ignores_key_order_whitespace_and_unknown_keys():
    reformatted_json = json.dumps(dict(reversed(CALL.items())), default=str, indent=2)
    extended_payload = CALL | {
        "Region": "South",
        "nested": {"region": "East"},
        "flawed": 1,
        "end_of_message": False,
    }
    assert (
        decode_payloads(CALL, f" {reformatted_json}\n", extended_payload) == [CALL] * 3
    )


def test_type_mismatch_nulls_only_the_affected_field():
    mismatches = [
        ("duration_seconds", bad_value)
        for bad_value in ("60", 1.5, 2**31, True, [60], {"a": 1}, "")
    ]
    mismatches += [
        ("data_mb", bad_value) for bad_value in ("1.5", "NaN", "Infinity", False, [])
    ]
    assert decode_payloads(
        *(CALL | {name: bad_value} for name, bad_value in mismatches)
    ) == [CALL | {name: None} for name, _ in mismatches]


def test_string_fields_are_unescaped_without_cleaning_and_coerce_numbers():
    (row,) = decode_payloads(CALL | {"region": ' "Nörth"\t🙂 ', "event_id": 17})
    assert (row["region"], row["event_id"]) == (' "Nörth"\t🙂 ', "17")


def test_payload_other_than_single_json_object_decodes_to_nulls():
    truncated = [CALL_TEXT[:-1], CALL_TEXT[:30]]
    trailing_data = [
        f"{CALL_TEXT} junk",
        CALL_TEXT * 2,
        f"{CALL_TEXT},{CALL_TEXT}",
        f"{CALL_TEXT}]",
    ]
    trailing_data += [
        CALL_TEXT + suffix
        for suffix in (
            '],"x":[1',
            '],"end_of_message":true} junk',
            ",{}]}",
            ',{}],"x":[1',
        )
    ]
    invalid_bytes = [b"\x80\x81", CALL_TEXT.encode().replace(b"North", b"N\xffrth")]
    non_objects = [
        " ",
        "null",
        "17",
        '"text"',
        "link ok",
        f"[{CALL_TEXT}]",
        CALL_TEXT.replace('"', "'"),
    ]
    payloads = [*truncated, *trailing_data, *invalid_bytes, *non_objects]
    assert decode_payloads(None, "", *payloads) == [dict.fromkeys(EVENT_FIELDS)] * (
        len(payloads) + 2
    )
    assert set(triage_reasons(decoding.unusable_reason(), *payloads)) == {"not_object"}


def test_reports_first_matching_rejection_reason():
    payloads = [
        None,
        "",
        {},
        CALL | {"event_id": None},
        CALL | {"timestamp": "soon"},
        CALL | {"event_id": ""},
    ]
    expected = ["empty", "empty", "no_event_id", "no_event_id", "bad_timestamp", None]
    assert triage_reasons(decoding.unusable_reason(), *payloads) == expected


@pytest.mark.parametrize(("name", "width"), decoding.COLUMN_WIDTHS.items())
def test_column_widths_count_characters_not_bytes(name, width):
    at_limit = CALL | {name: "🙂" * width}
    too_long = CALL | {name: "x" * (width + 1)}
    assert triage_reasons(decoding.unstorable_reason(), at_limit, too_long) == [
        None,
        f"long_{name}",
    ]


def test_long_value_is_not_truncated():
    region = "long " * 40_000
    assert decode_payloads(CALL | {"region": region})[0]["region"] == region


def test_decode_matches_python_json_parser_on_fuzzed_input():
    rng = random.Random(1)

    def mutate(text: str) -> str:
        start = rng.randrange(len(text))
        return (
            text[:start]
            + rng.choice(["", *"{}[]\",:\\' \t1-.ex"])
            + text[start + rng.randrange(3) :]
        )

    def parse_with_stdlib(text: str) -> tuple[bool, int | None]:
        try:
            duration = json.loads(text).get("duration_seconds")
        except (ValueError, AttributeError):
            return False, None
        return True, duration if isinstance(duration, int) else None

    originals = [CALL_TEXT, CALL_TEXT.replace("1.5", '["1.5", {"a": null}]')]
    texts = [mutate(rng.choice(originals)) for _ in range(4000)]
    texts += [mutate(text) for text in texts]
    decoded_rows = collect_records(
        decoding.decode(make_messages_df(*map(message, texts))), "topic_offset"
    )
    actual_by_text = {
        text: (row["is_object"], row["duration_seconds"])
        for text, row in zip(texts, decoded_rows, strict=True)
    }
    assert [
        text for text in texts if actual_by_text[text] != parse_with_stdlib(text)
    ] == []


def test_decoding_field_subset_matches_full_decode():
    messages_df = make_messages_df(
        *map(
            message,
            [CALL, CALL | {"amount": "x"}, CALL_TEXT[:-1], CALL | {"timestamp": None}],
        )
    )
    columns = ("topic_offset", "region", "timestamp", "is_object")
    assert_same(
        decoding.decode(messages_df, ["region"]).select(*columns),
        decoding.decode(messages_df).select(*columns),
    )


def test_encode_writes_all_keys_in_order_and_omits_zero_fractional_seconds(configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    encoded_df = decoding.encode(
        make_events_df(event("08:15:00.25"), event("08:15:01"), event(None))
    )
    payloads = [
        json.loads(row["value"]) for row in collect_records(encoded_df, "event_id")
    ]
    assert {tuple(payload) for payload in payloads} == {EVENT_FIELDS}
    assert [payload["timestamp"] for payload in payloads] == [
        "2025-03-01T08:15:00.250000Z",
        "2025-03-01T08:15:01Z",
        None,
    ]


def test_round_trip_preserves_edge_case_events():
    multiline_texts = ["two\nlines\r", "\N{LINE SEPARATOR}\x85\x00"]
    texts = [
        "",
        " ",
        "null",
        'a"b\\c',
        *multiline_texts,
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "🙂",
        None,
    ]
    events_df = make_events_df(
        *(event("10:00:00.000001", region=text, msisdn=text) for text in texts),
        event(
            "1969-12-31T23:59:59.5",
            duration_seconds=2**31 - 1,
            data_mb=0.1,
            amount=-1e300,
            cell_tower_id=-(2**31),
        ),
        event(None, None),
    )
    encoded_df = decoding.encode(events_df).select("value")
    assert all(len(text.splitlines()) == 1 for (text,) in values(encoded_df))
    assert collect_records(
        decoding.decode(encoded_df, schema=EVENT).select(*EVENT_FIELDS), "event_id"
    ) == collect_records(events_df.select(*EVENT_FIELDS), "event_id")


EVENT_STRATEGY = st.builds(
    event,
    st.none() | st.datetimes(),
    st.none() | st.text(),
    duration_seconds=st.none() | st.integers(-(2**31), 2**31 - 1),
    data_mb=st.none() | st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(EVENT_STRATEGY, min_size=20, max_size=40))
def test_round_trip_preserves_arbitrary_events(rows):
    decoded_df = decoding.decode(
        decoding.encode(make_events_df(*rows)).select("value"), schema=EVENT
    )
    assert collect_records(decoded_df.select(*rows[0]), "event_id") == rows

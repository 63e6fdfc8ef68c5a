import pytest

from cellmeter.operators import conformance, mix
from cellmeter.operators.regions import with_known_region
from tests.builders import (
    DAY,
    OTHER_MSISDN,
    make_anomaly,
    make_anomalies_df,
    event,
    make_events_df,
    regions,
)
from tests.compare import get_physical_plan, values

VALID_FIELDS_BY_TYPE = {
    "call": {
        "event_subtype": "incoming",
        "duration_seconds": 600,
        "cell_tower_id": 1000,
    },
    "sms": {"event_subtype": "outgoing", "cell_tower_id": 9999},
    "data_session": {"duration_seconds": 60, "data_mb": 500.0, "cell_tower_id": 5000},
    "balance_recharge": {"amount": 10000.0},
    "service_activation": {},
}


def valid(kind: str, **changes) -> dict:
    return event("10:00", kind, **VALID_FIELDS_BY_TYPE[kind]) | changes


def test_valid_events_have_no_violations():
    assert conformance.find_violations(
        make_events_df(*map(valid, VALID_FIELDS_BY_TYPE)), regions(North=1)
    ).isEmpty()


def test_each_violation_is_reported_only_for_the_invalid_column():
    invalid_cases = [
        ("call", "duration_seconds", (9, 601, None)),
        ("call", "event_subtype", ("Incoming", None)),
        ("call", "amount", (500.0,)),
        ("sms", "cell_tower_id", (999, 10000, None)),
        ("sms", "msisdn", ("90000011234", "9000001****\n", "", None)),
        ("sms", "region", ("north", None)),
        ("sms", "timestamp", (None,)),
        ("sms", "event_type", ("SMS", None)),
        ("data_session", "data_mb", (0.99, 500.01, float("nan"), None)),
        ("data_session", "duration_seconds", (59, 7201)),
        ("balance_recharge", "amount", (500.5, None)),
        ("service_activation", "cell_tower_id", (1000,)),
    ]
    invalid_events = [
        (valid(event_type, **{column: value}), column)
        for event_type, column, bad_values in invalid_cases
        for value in bad_values
    ]
    violations_df = conformance.find_violations(
        make_events_df(*(row for row, _ in invalid_events)), regions(North=1)
    )
    assert values(violations_df, "event_id", "anomaly_type") == [
        (row["event_id"], f"bad_{column}") for row, column in invalid_events
    ]
    assert all(
        text and "90000011234" not in text
        for (text,) in values(violations_df, "anomaly_description")
    )


@pytest.mark.parametrize("max_inlined", [1, 2])
def test_joined_and_inlined_region_lookups_give_same_result(max_inlined):
    events_df = make_events_df(
        *(event(region=name) for name in ("North", "north", None, "South"))
    )
    flagged_df = with_known_region(events_df, regions(North=1, South=1), max_inlined)
    assert ("Join" in get_physical_plan(flagged_df)) == (max_inlined == 1)
    assert flagged_df.count() == 4
    assert values(flagged_df.where("region_is_known"), "region") == [
        ("North",),
        ("South",),
    ]


def test_event_with_two_violations_counts_as_one_invalid_event():
    events_df = make_events_df(valid("sms"), valid("sms", msisdn=None, amount=1.0))
    assert values(
        conformance.compute_daily_conformance(events_df, regions(North=1))
    ) == [(DAY, "sms", 2, 1, 2)]


def test_impact_counts_event_with_multiple_anomalies_once():
    events_df = make_events_df(
        event(event_id="a", amount=5.0),
        event(event_id="b", msisdn=OTHER_MSISDN),
        event(amount=9.0),
    )
    anomalies_df = make_anomalies_df(
        make_anomaly("a"),
        make_anomaly("a"),
        make_anomaly("b"),
        make_anomaly("unknown"),
        make_anomaly(None),
    )
    assert values(conformance.compute_anomaly_impact(anomalies_df, events_df)) == [
        ("confirmed_fraud", False, None, 2, 0, 0, 0.0, 0.0),
        ("confirmed_fraud", True, "North", 3, 2, 2, 0.0, 5.0),
    ]


def test_type_mix_includes_missing_and_unexpected_types():
    events_df = make_events_df(event(), event(None), event(), event(event_type=None))
    assert values(mix.compute_type_mix(events_df, {"sms": 1, "call": 3})) == [
        (None, 1, 0.25, 0.0, 0.25),
        ("call", 0, 0.0, 0.75, -0.75),
        ("sms", 3, 0.75, 0.25, 0.5),
    ]


def test_bands_use_local_time():
    events_df = make_events_df(
        event("18:00"), event("23:59:59"), event("00:00"), event("12:00"), event(None)
    )
    profile_df = mix.compute_band_profile(events_df)
    assert values(profile_df, "band", "hours", "events") == [
        ("evening", 4, 1),
        ("lunch", 2, 0),
        ("morning", 2, 0),
        ("night", 6, 2),
        ("normal", 10, 1),
    ]
    assert dict(values(profile_df, "band", "expected_share"))[
        "evening"
    ] == pytest.approx(8 / 25.4)

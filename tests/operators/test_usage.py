import datetime as dt
import random

import pytest

from cellmeter.operators import usage
from cellmeter.operators.slices import SliceConfig
from tests.builders import DAY, MSISDN, OTHER_MSISDN, at, event, make_events_df
from tests.compare import collect_records, values


def test_per_event_averages_ignore_nulls():
    events_df = make_events_df(
        event("10:00", duration_seconds=10),
        event("11:00", duration_seconds=-2),
        event("11:00"),
    )
    assert values(usage.compute_per_event_averages(events_df)) == [
        (DAY, "sms", "North", 3, 4.0, None, None)
    ]


def test_subscriber_in_two_regions_counts_once_overall():
    events_df = make_events_df(
        event(data_mb=6.0),
        event(region=None),
        event(msisdn=OTHER_MSISDN),
        event(msisdn=None, data_mb=9.0),
    )
    assert values(usage.compute_per_subscriber_averages(events_df)) == [
        (DAY, False, None, 1, None, None),
        (DAY, False, "North", 2, 3.0, None),
        (DAY, True, None, 2, 3.0, None),
    ]


def test_daily_usage_ignores_measures_not_applicable_to_event_type():
    measures = {"duration_seconds": 10, "data_mb": 2.0, "amount": 500.0}
    events_df = make_events_df(
        event("10:00", "call", **measures),
        event("10:00", "data_session", **measures),
        event("10:00", None),
    )
    assert values(usage.aggregate_daily_usage(events_df)) == [
        (DAY, MSISDN, 3, 1, 0, 10, 2.0, 0.0)
    ]


def test_home_region_is_most_frequent_non_null_region():
    locations = [
        (None, 1),
        (None, 1),
        (None, None),
        ("South", 2),
        ("South", 2),
        ("East", 2),
        ("East", 1),
        ("A", 1),
    ]
    events_df = make_events_df(
        *(event(region=region, cell_tower_id=tower) for region, tower in locations),
        event("2025-03-05", "call", event_subtype="outgoing", region=None),
        event(msisdn=OTHER_MSISDN, region=None),
    )
    assert values(
        usage.build_subscriber_profiles(events_df),
        "events",
        "active_days",
        "outgoing_calls",
        "towers",
        "home_region",
    ) == [
        (1, 1, 0, 0, None),
        (9, 2, 1, 2, "East"),
    ]


def test_retention_counts_subscriber_returning_after_inactive_week():
    events_df = make_events_df(
        event("2025-03-03"),
        event("2025-03-17"),
        event("2025-03-09T23:59", msisdn=OTHER_MSISDN),
    )
    cohort_week = dt.date(2025, 3, 3)
    assert values(usage.compute_weekly_retention(events_df)) == [
        (cohort_week, 0, 2, 2, 1.0),
        (cohort_week, 2, 2, 1, 0.5),
    ]


def test_inactivity_equal_to_session_gap_does_not_end_session():
    events_df = make_events_df(
        event("10:00"), event("10:00"), event("10:30"), event("11:00:00.000001")
    )
    assert values(
        usage.sessionize_events(events_df), "session_start", "last_event_at", "events"
    ) == [
        (at("10:00"), at("10:30"), 3),
        (at("11:00:00.000001"), at("11:00:00.000001"), 1),
    ]


def reference_cycles(rows: list[dict]) -> list[dict]:
    cycles, open_cycles = [], {}
    for row in sorted(rows, key=lambda row: (row["timestamp"], row["event_id"])):
        cycle = open_cycles.get(row["msisdn"])
        if row["event_type"] == "balance_recharge":
            if cycle:
                cycle["next_recharge_at"] = row["timestamp"]
            new_cycle = {name: row[name] for name in ("event_id", "msisdn", "amount")}
            new_cycle |= {"recharged_at": row["timestamp"], "next_recharge_at": None}
            open_cycles[row["msisdn"]] = new_cycle | {
                "events": 0,
                "call_seconds": 0,
                "data_mb": 0.0,
            }
            cycles.append(open_cycles[row["msisdn"]])
        elif cycle:
            cycle["events"] += 1
            cycle["call_seconds"] += (
                row["event_type"] == "call" and row["duration_seconds"] or 0
            )
            cycle["data_mb"] += (
                row["event_type"] == "data_session" and row["data_mb"] or 0
            )
    return sorted(cycles, key=lambda cycle: cycle["event_id"])


@pytest.mark.parametrize(
    "slicing",
    [
        SliceConfig(),
        SliceConfig(seconds=60),
        SliceConfig(seconds=86_400),
        SliceConfig(piece_rows=1),
    ],
)
def test_recharge_cycles_match_sequential_reference(slicing):
    rng = random.Random(0)
    rows = [
        event(
            at("10:00", minutes=rng.randrange(240)),
            rng.choice(["balance_recharge", "call", "call", "data_session", None]),
            msisdn=rng.choice([MSISDN] * 20 + [OTHER_MSISDN, ""]),
            duration_seconds=rng.choice([None, 2**31 - 1, -7]),
            data_mb=rng.choice([None, 1.5]),
            amount=rng.choice([None, 500.0]),
        )
        for _ in range(800)
    ]
    cycles_df = usage.recharge_cycles(
        make_events_df(*rows, event(None), event(msisdn=None)), slicing
    )
    assert collect_records(cycles_df, "event_id") == reference_cycles(rows)

import datetime as dt
import math
import random

from cellmeter.operators import daily_health, metric_health
from cellmeter.operators.delays import compute_load_delays, compute_write_delays
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    event,
    make_events_df,
    make_metric,
    make_metrics_df,
    regions,
    stat,
    make_stats_df,
)
from tests.compare import values

THIRD_DAY = dt.date(2025, 3, 3)


def test_availability_includes_days_without_rows():
    metrics_df = make_metrics_df(
        make_metric("10:00"),
        make_metric("10:00", region=None),
        make_metric("23:59"),
        make_metric("2025-03-03"),
    )
    assert values(metric_health.compute_availability(metrics_df)) == [
        (DAY, 3, 2, True),
        (NEXT_DAY, 0, 0, False),
        (THIRD_DAY, 1, 1, True),
    ]


def test_outage_requires_min_duration_and_known_region():
    times = ("23:30", "23:45", "23:45", "2025-03-02T00:01")
    metrics_df = make_metrics_df(
        *(
            make_metric(time, region=region)
            for time in times
            for region in ("North", "north", None)
        )
    )
    assert values(metric_health.find_outages(metrics_df, regions(North=1))) == [
        ("North", at("23:46"), at("2025-03-02T00:01"), 15)
    ]


def test_write_delay_percentiles_match_nearest_rank_reference():
    rng = random.Random(0)
    sizes = {
        DAY + dt.timedelta(days=offset): size
        for offset, size in enumerate([1, 2, 20, 21, 500])
    }
    delays = {
        day: sorted(rng.randrange(-8, 40) / 8 for _ in range(size))
        for day, size in sizes.items()
    }
    rows = [
        make_metric(f"{day}", processed_at=at(f"{day}", seconds=60 + delay))
        for day in delays
        for delay in delays[day]
    ]
    assert values(compute_write_delays(make_metrics_df(*rows))) == [
        (
            day,
            size,
            *(
                delays[day][math.ceil(size * percent / 100) - 1]
                for percent in (50, 95, 100)
            ),
            0,
        )
        for day, size in sizes.items()
    ]


def test_row_written_at_daily_run_start_counts_as_missed():
    run_start = at("2025-03-02T02:00")
    metrics_df = make_metrics_df(
        make_metric(processed_at=at(run_start, microseconds=-1)),
        make_metric(processed_at=run_start),
    )
    assert values(compute_write_delays(metrics_df), "missed_daily_run") == [(1,)]


def test_validation_summary_warns_on_day_without_stats():
    stats_df = make_stats_df(
        stat("sms", "ALL"),
        stat("most_active", "North"),
        stat(None, None),
        stat("sms", "A", 1, THIRD_DAY),
    )
    assert values(daily_health.build_validation_summary(stats_df)) == [
        (DAY, 3, 2, 2, "ok"),
        (NEXT_DAY, 0, 0, 0, "warning"),
        (THIRD_DAY, 1, 1, 1, "ok"),
    ]


def test_key_conflicts_ignore_keys_containing_nulls():
    stored_df = make_stats_df(
        stat("sms", "North"), stat("sms", None), stat("call", "North")
    )
    new_df = make_stats_df(
        stat("sms", "North"), stat("sms", None), stat("sms", "ALL"), stat("sms", "ALL")
    )
    assert values(daily_health.find_key_conflicts(stored_df, new_df)) == [
        (DAY, "sms", "ALL", 0, 2),
        (DAY, "sms", "North", 1, 1),
    ]


def test_consistency_accepts_any_tied_top_region_and_detects_missing_rows():
    stats_df = make_stats_df(
        *(
            stat(*row)
            for row in [
                ("sms", "A", 5),
                ("sms", None, 5),
                ("sms", "ALL", 10),
                ("most_active", None, 5),
            ]
        ),
        *(
            stat(*row, NEXT_DAY)
            for row in [("sms", "A", 5), (None, "ALL", 5), ("most_active", "B", 5)]
        ),
        stat("sms", "ALL", 0, THIRD_DAY),
    )
    assert values(daily_health.check_consistency(stats_df)) == [
        (DAY, 10, 10, 0, True),
        (NEXT_DAY, 5, 5, 2, False),
        (THIRD_DAY, 0, 0, 0, False),
    ]


def test_drift_compares_only_days_present_in_both_tables():
    stored_df = make_stats_df(
        stat("sms", None, 2),
        stat("sms", "A", 1),
        stat("sms", "B", 1),
        stat("sms", "ALL", 4, NEXT_DAY),
    )
    metrics_df = make_metrics_df(
        *(
            make_metric("10:00", count, region=region)
            for region, count in [(None, 1), (None, 1), ("A", 3)]
        ),
        make_metric("2025-03-02"),
        make_metric("2025-03-03"),
    )
    assert values(
        daily_health.compute_drift(stored_df, metrics_df), "date", "region", "status"
    ) == [
        (DAY, None, "equal"),
        (DAY, "A", "differs"),
        (DAY, "B", "only_stored"),
        (NEXT_DAY, "North", "only_metrics"),
    ]


def test_load_delays_match_hand_computed_values():
    loaded_events = [
        event("23:00", created_at=at("23:00", seconds=delay))
        for delay in (-1, 2.5, 60, 3 * 3600)
    ]
    delays_df = compute_load_delays(
        make_events_df(
            *loaded_events, event("23:00"), event(None, created_at=at("23:00"))
        )
    )
    assert values(delays_df) == [(DAY, 4, 2.5, 10_800.0, 10_800.0, 1)]

from cellmeter.operators import alerts
from tests.builders import (
    MSISDN,
    OTHER_MSISDN,
    at,
    event,
    make_events_df,
    make_metric,
    make_metrics_df,
)
from tests.compare import values


def spikes_in(traffic: dict[int, float | None]) -> list[tuple]:
    metrics_df = make_metrics_df(
        *(
            make_metric(at("00:00", hours=hour), total_data_mb=size)
            for hour, size in traffic.items()
        )
    )
    spikes_df = alerts.detect_spikes(
        alerts.aggregate_hourly_traffic(metrics_df, "window_start", "total_data_mb")
    )
    return values(spikes_df, "hour_start", "baseline_hours", "baseline_mean")


def test_spike_requires_six_baseline_hours_with_traffic():
    baseline = dict.fromkeys(range(5), 1.0)
    assert spikes_in(baseline | {5: None, 20: 9.0}) == []
    assert spikes_in(baseline | {5: 1.0, 20: 9.0}) == [(at("20:00"), 6, 1.0)]


def test_spike_stays_in_baseline_for_24_hours():
    traffic = dict.fromkeys(range(70), 1.0) | {10: 100.0, 34: 2.0, 59: 2.0}
    assert spikes_in(traffic) == [
        (at("10:00"), 10, 1.0),
        (at("00:00", hours=59), 24, 1.0),
    ]


def test_burst_is_reported_in_each_window_that_fully_contains_it():
    rows = [event(time) for time in ("10:05", "10:05", "10:06", "10:07", "10:09:59")]
    rows += [
        event(time, msisdn=OTHER_MSISDN)
        for time in ("10:00", "10:01", "10:02", "10:03", "10:10")
    ]
    assert values(
        alerts.detect_bursts(make_events_df(*rows)), "msisdn", "window_start", "events"
    ) == [
        (MSISDN, at("10:00"), 5),
        (MSISDN, at("10:05"), 5),
    ]


def test_region_hops_compare_consecutive_events():
    observations = [
        ("10:58", "A"),
        ("10:58", "B"),
        ("11:03", "A"),
        ("11:04", "A"),
        ("11:09:00.000001", "B"),
    ]
    hops_df = alerts.region_hops(
        make_events_df(*(event(time, region=region) for time, region in observations))
    )
    assert values(hops_df, "timestamp", "previous_region", "region") == [
        (at("10:58"), "A", "B"),
        (at("11:03"), "B", "A"),
    ]

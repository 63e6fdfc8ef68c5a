import datetime as dt

from pyspark.sql import functions as F

from cellmeter.operators import daily
from tests.builders import DAY, NEXT_DAY, make_metric, make_metrics_df
from tests.compare import assert_same, values

MB_PER_TB = 1024.0 * 1024


def test_daily_stats_include_regional_overall_and_most_active_rows():
    metrics_df = make_metrics_df(
        make_metric("00:00", 3, total_duration=3600, total_data_mb=MB_PER_TB),
        make_metric("23:59", 2, total_duration=1800),
        make_metric(
            "12:00", 1, region="South", total_duration=5400, total_amount=500.0
        ),
    )
    assert values(daily.daily_stats(metrics_df)) == [
        (DAY, "most_active", "North", 5, 1.5, 1.0, None, 2700.0, MB_PER_TB),
        (DAY, "sms", "ALL", 6, 3.0, 1.0, 500.0, 3600.0, MB_PER_TB),
        (DAY, "sms", "North", 5, 1.5, 1.0, None, 2700.0, MB_PER_TB),
        (DAY, "sms", "South", 1, 1.5, None, 500.0, 5400.0, None),
    ]


def test_most_active_breaks_ties_by_region_then_type_ascending_with_nulls_last():
    tied_pairs = [
        (None, "call"),
        ("north", "call"),
        ("South", None),
        ("South", "sms"),
        ("South", "call"),
    ]
    metrics_df = make_metrics_df(
        *(
            make_metric(region=region, event_type=event_type)
            for region, event_type in tied_pairs
        ),
        make_metric("2025-03-02")
    )
    assert values(
        daily.find_most_active_pairs(metrics_df), "date", "region", "event_type"
    ) == [
        (DAY, "South", "call"),
        (NEXT_DAY, "North", "sms"),
    ]


def test_single_pass_stats_match_union_of_separate_aggregations():
    metrics_df = make_metrics_df(
        *(
            make_metric(
                time,
                len(region or ""),
                region=region,
                event_type=event_type,
                total_duration=seconds,
            )
            for time in ("23:59", "2025-03-02")
            for region, seconds in (
                (None, 1),
                ("ALL", None),
                ("North", 7),
                ("North", 8),
            )
            for event_type in (None, "call")
        )
    )
    most_active_df = daily.find_most_active_pairs(metrics_df).withColumn(
        "event_type", F.lit("most_active")
    )
    assert_same(
        daily.daily_stats(metrics_df),
        daily.compute_regional_stats(metrics_df)
        .union(daily.compute_overall_stats(metrics_df))
        .union(most_active_df),
    )


def test_rollup_level_distinguishes_totals_from_null_keys():
    rollup_df = daily.compute_rollup_stats(
        make_metrics_df(
            make_metric(event_count=1), make_metric(event_count=2, region=None)
        )
    )
    assert values(rollup_df, "level", "event_type", "region", "total_events") == [
        ("day", None, None, 3),
        ("region", None, None, 2),
        ("region", None, "North", 1),
        ("type", "sms", None, 3),
        ("type_region", "sms", None, 2),
        ("type_region", "sms", "North", 1),
    ]


def test_most_active_region_sums_across_event_types():
    metrics_df = make_metrics_df(
        make_metric("10:00", 3),
        make_metric("10:00", 3, event_type="call"),
        make_metric("10:00", 4, region="South"),
        make_metric("2025-03-02", 0),
    )
    assert values(daily.find_most_active_region(metrics_df)) == [
        (DAY, "North", 6, 0.6),
        (NEXT_DAY, "North", 0, None),
    ]


def test_weekly_trend_compares_only_consecutive_weeks():
    counts = {
        "2025-03-01": 1,
        "2025-03-02T23:59": 1,
        "2025-03-03": 6,
        "2025-03-17": 0,
        "2025-03-24": 5,
    }
    trend_df = daily.compute_weekly_trend(
        make_metrics_df(
            *(make_metric(time, count, region=None) for time, count in counts.items())
        )
    )
    assert values(trend_df, "week_start", "days", "total_events", "events_ratio") == [
        (dt.date(2025, 2, 24), 2, 2, None),
        (dt.date(2025, 3, 3), 1, 6, 3.0),
        (dt.date(2025, 3, 17), 1, 0, None),
        (dt.date(2025, 3, 24), 1, 5, None),
    ]

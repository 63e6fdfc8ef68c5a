from cellmeter.operators import reports
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    make_metric,
    make_metrics_df,
    stat,
    make_stats_df,
)
from tests.compare import values


def test_last_hour_has_inclusive_start_and_no_upper_bound():
    metrics_df = make_metrics_df(
        make_metric("09:59", 100),
        make_metric("10:00", 2),
        make_metric("11:00", 2, event_type=None),
    )
    assert values(
        reports.compute_recent_type_totals(metrics_df),
        "rank",
        "event_type",
        "total_events",
    ) == [
        (1, "sms", 2),
        (2, None, 2),
    ]
    assert values(
        reports.compute_recent_type_totals(metrics_df, at("10:30")),
        "rank",
        "windows",
        "total_events",
    ) == [
        (1, 2, 102),
        (2, 1, 2),
    ]


def test_regions_are_ranked_by_rounded_traffic_with_nulls_last():
    traffic = {"A": None, "B": 1048576.0, "C": 1048577.0, "D": 32768.0}
    metrics_df = make_metrics_df(
        *(
            make_metric("2025-03-02", region=region, total_data_mb=size)
            for region, size in traffic.items()
        ),
        make_metric("23:59", total_data_mb=1e9),
    )
    expected = [(1, "B", 1.0), (2, "C", 1.0), (3, "D", 0.0313), (4, "A", None)]
    assert (
        values(
            reports.get_top_regions_by_traffic(metrics_df), "rank", "region", "data_tb"
        )
        == expected
    )
    assert (
        values(
            reports.get_top_regions_by_traffic(metrics_df, k=2),
            "rank",
            "region",
            "data_tb",
        )
        == expected[:2]
    )
    assert values(reports.get_top_regions_by_traffic(metrics_df, DAY), "region") == [
        ("North",)
    ]


def test_most_active_row_appears_in_day_report_but_not_regional_report():
    stats_df = make_stats_df(
        stat("sms", "North", 5),
        stat("most_active", "North", 5),
        stat("sms", "ALL", 6),
        stat("sms", None, 1),
        stat("call", "North", 9, NEXT_DAY),
    )
    assert values(reports.build_day_report(stats_df, DAY), "rank", "event_type") == [
        (1, "most_active"),
        (2, "sms"),
    ]
    assert values(
        reports.build_regional_report(stats_df), "date", "rank", "region"
    ) == [
        (DAY, 1, "North"),
        (DAY, 2, None),
        (NEXT_DAY, 1, "North"),
    ]


def test_day_report_uses_decimal_half_up_rounding():
    stats_df = make_stats_df(
        stat("sms", "North", total_data_tb=0.00015, total_amount=-1.005)
    )
    assert values(reports.build_day_report(stats_df, DAY), "data_tb", "amount") == [
        (0.0002, -1.01)
    ]

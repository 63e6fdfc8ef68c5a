"""Test the sketches on inputs large enough to force approximate results."""

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators import sketches
from cellmeter.schemas import EVENT
from tests.builders import DAY, at, event, make_events_df
from tests.compare import collect_records, values


def generate_events(count: int, **columns: Column) -> DataFrame:
    """Generate events from expressions over ``id``; other columns default to null, except for a fixed timestamp."""
    defaults = {field.name: F.lit(None) for field in EVENT} | {
        "timestamp": F.lit(at("10:00"))
    }
    typed_columns = {
        name: column.cast(EVENT[name].dataType)
        for name, column in (defaults | columns).items()
    }
    return (
        SparkSession.active().range(count, numPartitions=6).withColumns(typed_columns)
    )


def test_distinct_counts_are_within_tolerance_and_unaffected_by_duplicates():
    events_df = generate_events(
        200_000, msisdn=F.col("id") % 90_000, cell_tower_id=F.col("id") % 9000
    )
    ((subscribers, towers),) = values(
        sketches.estimate_daily_audience(events_df), "subscribers", "towers"
    )
    assert (subscribers, towers) == pytest.approx((90_000, 9000), rel=0.05)
    duplicated_df = events_df.union(events_df.where("id % 3 = 0")).repartition(5)
    assert values(
        sketches.estimate_daily_audience(duplicated_df), "subscribers", "towers"
    ) == [(subscribers, towers)]


def test_subscriber_count_includes_empty_string_and_excludes_null():
    events_df = make_events_df(
        event(msisdn=""), event(msisdn=None), event(), event(), event(None)
    )
    assert values(sketches.estimate_daily_audience(events_df)) == [
        (DAY, "sms", "North", 4, 2, 0)
    ]


def test_rolling_counts_span_calendar_days():
    day = F.floor(F.col("id") / 10_000)
    events_df = generate_events(
        400_000,
        timestamp=F.timestamp_seconds(day * clock.DAY),
        msisdn=F.col("id") % 10_000 + 5000 * day,
    ).where(day % 4 != 3)
    subscribers_by_day = {
        day: set(range(5000 * day, 5000 * day + 10_000))
        for day in range(40)
        if day % 4 != 3
    }
    estimates = collect_records(
        sketches.estimate_rolling_audience(sketches.build_audience_sketches(events_df)),
        "date",
    )
    for end_day, row in zip(subscribers_by_day, estimates, strict=True):
        for window_days in sketches.ROLLING_DAYS:
            window_subscribers = set().union(
                *(
                    subscribers_by_day[day]
                    for day in subscribers_by_day
                    if end_day - window_days < day <= end_day
                )
            )
            assert row[f"subscribers_{window_days}d"] == pytest.approx(
                len(window_subscribers), rel=0.05
            )


def test_quantiles_are_input_values_within_rank_error_tolerance():
    events_df = generate_events(
        100_000, data_mb=F.when(F.col("id") % 9 > 0, F.pow(F.hash("id") % 500, 3))
    )
    sizes = np.array(
        [size for (size,) in values(events_df, "data_mb") if size is not None]
    )
    (summary,) = collect_records(sketches.estimate_usage_quantiles(events_df))
    assert (summary["n"], summary["min_value"], summary["max_value"]) == (
        len(sizes),
        sizes[0],
        sizes[-1],
    )
    for name, probability in sketches.QUANTILES.items():
        assert summary[name] in sizes
        assert (
            (sizes < summary[name]).mean() - 0.002
            <= probability
            <= (sizes <= summary[name]).mean() + 0.002
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_finds_all_heavy_hitters_among_many_infrequent_subscribers(configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    bucket = F.col("id") % 3000
    msisdn_expr = (
        F.when(bucket < 1000, "a third")
        .when(bucket < 1006, "just heavy")
        .when(bucket < 1009, "half as heavy")
    )
    heavy_hitters = values(
        sketches.find_heavy_subscribers(
            generate_events(600_000, msisdn=msisdn_expr.otherwise(F.hex("id")))
        )
    )
    assert [(msisdn, total) for msisdn, _, total in heavy_hitters] == [
        ("a third", 600_000),
        ("just heavy", 600_000),
    ]
    assert [estimate for _, estimate, _ in heavy_hitters] == pytest.approx(
        [200_000, 1200], abs=300
    )


def test_rejects_min_share_too_small_to_track():
    with pytest.raises(ValueError, match="min_share"):
        sketches.find_heavy_subscribers(make_events_df(), 1e-9)

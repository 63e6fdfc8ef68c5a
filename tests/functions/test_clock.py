import datetime as dt

import pytest

from cellmeter.functions import clock
from tests.builders import DAY, NEXT_DAY, at, event, make_events_df
from tests.compare import values


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_dates_and_hours_ignore_session_time_zone(configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = make_events_df(
        event("23:59:59.999999"), event("2025-03-02"), event("1969-12-31T23:59:59.5")
    ).select(
        clock.utc_date("timestamp").alias("day"),
        clock.floor_time("timestamp", clock.HOUR).alias("hour"),
        clock.local_date("timestamp").alias("local_day"),
        clock.local_hour("timestamp").alias("local_hour"),
    )
    assert values(df) == [
        (dt.date(1969, 12, 31), at("1969-12-31T23:00"), dt.date(1970, 1, 1), 5),
        (DAY, at("23:00"), NEXT_DAY, 5),
        (NEXT_DAY, at("2025-03-02"), NEXT_DAY, 6),
    ]


def test_local_hour_supports_negative_and_fractional_offsets():
    df = make_events_df(event("03:29:59"), event("03:30"))
    assert values(df.select(clock.local_hour("timestamp", -3.5).alias("hour"))) == [
        (0,),
        (23,),
    ]


@pytest.mark.parametrize(
    "day",
    ["2025-02-30", "", "2025-03-01'; DROP TABLE x", None, dt.datetime(2025, 3, 1)],
)
def test_as_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        clock.as_day(day)


def test_as_instant_treats_naive_values_as_utc():
    midnight = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)
    inputs = [DAY, "2025-03-01", dt.datetime(2025, 3, 1), "2025-03-01T06:00+06:00"]
    assert {clock.as_instant(value) for value in inputs} == {midnight}


def test_days_between_includes_end_date_only_after_midnight():
    assert clock.days_between(DAY, NEXT_DAY) == [DAY]
    assert clock.days_between(at("23:00"), at("2025-03-02", microseconds=1)) == [
        DAY,
        NEXT_DAY,
    ]
    assert clock.days_between(NEXT_DAY, DAY) == []

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.models import forecast, outliers, segments
from cellmeter.plans.folders import read
from cellmeter.schemas import EVENT_TYPES
from cellmeter.sources.layouts import EVENTS
from tests.builders import (
    DAY,
    OTHER_MSISDN,
    at,
    make_anomaly,
    make_anomalies_df,
    event,
    make_events_df,
    regions,
)
from tests.compare import assert_same, values

CUTOFF = at("2025-03-24")


def test_forecast_beats_seasonal_naive_baseline_and_ignores_events_after_cutoff():
    hours = np.arange(-49 * 24, 168)
    counts = np.random.default_rng(0).poisson(
        (1 + hours % 24 / 3) * np.where(hours // 24 % 7 < 5, 1.0, 0.5)
    )
    rows = [
        event(at(CUTOFF, hours=int(hour), minutes=30))
        for hour in np.repeat(hours, counts)
    ]
    known_regions = regions(North=9, Silent=1)

    forecast_df = forecast.hourly_forecast(
        make_events_df(*rows, event(None), event(CUTOFF, region="north")),
        known_regions,
        CUTOFF,
    )
    _, actual, predicted = zip(
        *values(
            forecast_df.where("region = 'North'"), "hour_start", "actual", "forecast"
        )
    )
    assert list(actual) == list(counts[-168:])
    assert np.linalg.norm(counts[-168:] - predicted) < 0.8 * np.linalg.norm(
        counts[-168:] - counts[-336:-168]
    )
    assert (
        values(forecast_df.where("region = 'Silent'"), "actual", "forecast")
        == [(0, 0.0)] * 168
    )

    history_df = make_events_df(*(row for row in rows if row["timestamp"] < CUTOFF))
    assert_same(
        forecast.hourly_forecast(history_df, known_regions, CUTOFF).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_load_anomalies_include_spikes_and_outages_but_not_daily_peaks_or_future_hours():
    hours = np.arange(-49 * 24, 168)
    counts = np.random.default_rng(0).poisson(np.where(hours % 24 == 14, 90, 15))
    counts[hours == 5], counts[hours == 14] = 90, 15
    events_df = make_events_df(
        *(event(at(CUTOFF, hours=int(hour))) for hour in np.repeat(hours, counts))
    )
    anomalies = values(
        forecast.detect_load_anomalies(events_df, regions(North=1), CUTOFF),
        "hour_start",
        "score",
    )
    assert [(hour, score > 0) for hour, score in anomalies] == [
        (at(CUTOFF, hours=5), True),
        (at(CUTOFF, hours=14), False),
    ]

    partial_df = events_df.where(F.col("timestamp") < at(CUTOFF, hours=38, minutes=-30))
    future_dated_df = make_events_df(
        event(at(CUTOFF, days=30), created_at=at(CUTOFF, hours=20))
    )
    midweek_anomalies_df = forecast.detect_load_anomalies(
        partial_df.union(future_dated_df), regions(North=1), CUTOFF
    )
    assert values(midweek_anomalies_df, "hour_start", "score") == anomalies
    for as_of, expected_count in (
        (at(CUTOFF, hours=14, minutes=59), 1),
        (at(CUTOFF, hours=15), 2),
        (at(CUTOFF, hours=39), 3),
    ):
        assert (
            forecast.detect_load_anomalies(
                partial_df, regions(North=1), CUTOFF, as_of=as_of
            ).count()
            == expected_count
        )


def test_forecast_requires_hour_aligned_cutoff():
    with pytest.raises(ValueError, match="full hour"):
        forecast.hourly_forecast(make_events_df(), regions(), at("10:30"))


def test_subscribers_with_same_dominant_event_type_share_a_segment():
    rows = [
        event(None, event_type, msisdn=f"{dominant_type} {subscriber}")
        for dominant_type in EVENT_TYPES
        for subscriber in range(12)
        for event_type in [dominant_type] * (30 + subscriber)
        + [EVENT_TYPES[subscriber % 5], "unheard of"]
    ]
    assignments = values(
        segments.usage_segments(make_events_df(*rows, event(msisdn=None))),
        "msisdn",
        "segment",
    )
    type_segment_pairs = {
        (msisdn.split()[0], segment) for msisdn, segment in assignments
    }
    assert len(assignments) == 60
    assert sorted(segment for _, segment in type_segment_pairs) == [0, 1, 2, 3, 4]


def test_sample_segments_are_compact_and_independent_of_row_order(spark, data_dir):
    events_df = read(spark, data_dir, EVENTS)
    segment_table = segments.usage_segments(events_df).toArrow()
    assert_same(
        segments.usage_segments(
            events_df.repartition(5).sortWithinPartitions("event_id")
        ),
        segment_table,
    )

    points = np.log1p(
        segment_table.select(list(segments.COUNT_FEATURES)).to_pandas().to_numpy()
    )
    labels = segment_table["segment"].to_numpy()
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(segments.NUM_SEGMENTS)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.95
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_assigns_labels_with_fewer_subscribers_than_segments():
    events_df = make_events_df(event(), event(), event(msisdn=OTHER_MSISDN))
    assert values(segments.usage_segments(events_df), "sms", "segment") == [
        (1, 0),
        (2, 1),
    ]


def test_sms_spike_is_an_outlier_but_consistently_high_volume_is_not():
    rng = np.random.default_rng(0)
    sms_counts = {
        (f"{subscriber}", day): 1 + rng.poisson(2)
        for subscriber in range(60)
        for day in range(20)
    }
    sms_counts |= {("machine", day): 80 for day in range(20)} | {("7", 0): 80}
    rows = [
        event(at("10:00", days=day), msisdn=msisdn, event_subtype="outgoing")
        for (msisdn, day), count in sms_counts.items()
        for _ in range(count)
    ]
    invalid_rows = [
        event("10:00", "data_session", data_mb=size) for size in (float("nan"), -1e9)
    ]
    outlier_days_df = outliers.score_subscriber_days(
        make_events_df(*rows, *invalid_rows)
    ).where("score >= 5")
    assert values(outlier_days_df, "date", "msisdn", "measure", "observed") == [
        (DAY, "7", "outgoing_sms", 80.0)
    ]


def test_outlier_scores_are_invariant_to_data_volume_unit():
    rng = np.random.default_rng(0)
    sizes = enumerate(rng.lognormal(4, 1, 600))
    megabytes_df = make_events_df(
        *(
            event(
                at("10:00", days=n % 7), "data_session", msisdn=f"{n % 20}", data_mb=mb
            )
            for n, mb in sizes
        )
    )
    gigabytes_df = megabytes_df.withColumn("data_mb", F.col("data_mb") / 1024)
    scores = [
        values(outliers.score_subscriber_days(df), "date", "msisdn", "score")
        for df in (megabytes_df, gigabytes_df)
    ]
    assert [row[2] for row in scores[0]] == pytest.approx(
        [row[2] for row in scores[1]], abs=1e-6
    )


def test_anomaly_masks_msisdn_and_is_not_duplicated_by_late_event():
    # The phone number is synthetic.
    first_event = event("10:00", msisdn="90000011234")
    late_event = event("09:00", msisdn="90000011234")
    anomalies_df = outliers.find_new_anomalies(
        outliers.score_subscriber_days(make_events_df(first_event)),
        make_events_df(first_event),
        make_anomalies_df(),
    )
    ((event_id, _, anomaly_type, description),) = values(anomalies_df)
    assert "subscriber 9000001**** on 2025-03-01" in description
    all_events_df = make_events_df(first_event, late_event)
    assert outliers.find_new_anomalies(
        outliers.score_subscriber_days(all_events_df),
        all_events_df,
        make_anomalies_df(make_anomaly(event_id, anomaly_type)),
    ).isEmpty()

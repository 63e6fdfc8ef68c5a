import pytest

from cellmeter.jobs import anomaly_store, event_store, minute_table
from cellmeter.schemas import FINDING
from cellmeter.sources import ParquetTable, layouts, topic
from tests.builders import (
    NEXT_DAY,
    at,
    make_anomaly,
    make_anomalies_df,
    list_data_files,
    event,
    make_events_df,
    message,
    make_messages_df,
    make_metric,
    make_metrics_df,
)
from tests.compare import values


@pytest.fixture
def table(spark, tmp_path):
    return lambda layout: ParquetTable(spark, str(tmp_path / layout.name), layout)


def test_load_events_inserts_and_quarantines_idempotently(table):
    store = table(layouts.EVENTS)
    quarantine = table(layouts.QUARANTINE)
    store.append(
        make_events_df(event(event_id="stored", region="old", created_at=at("11:00")))
    )
    valid_events = [
        event(event_id="stored"),
        event("10:01", event_id="new"),
        event("10:00", event_id="new", region="first"),
    ]
    long_region_event = event("09:00", event_id="new", region="x" * 101)
    # The last message is intentionally malformed.
    messages_df = make_messages_df(
        *map(message, [*valid_events, long_region_event, b"\xff"])
    )

    loaded_at = event_store.load_events(messages_df, store, quarantine)
    event_store.load_events(messages_df, store, quarantine)

    assert values(store.read(), "event_id", "region", "created_at") == [
        ("new", "first", loaded_at),
        ("stored", "old", at("11:00")),
    ]
    assert values(quarantine.read(), "reason", "value") == [
        ("long_region", message(long_region_event)["value"]),
        ("not_object", b"\xff"),
    ]


def test_new_anomalies_are_appended_once_with_new_ids(table):
    store = table(layouts.ANOMALIES)
    store.append(
        make_anomalies_df(
            make_anomaly("a", "bad_region", id=90, anomaly_description="by hand"),
            make_anomaly(None, None, id=5),
        )
    )
    findings_df = make_anomalies_df(
        make_anomaly("a", "bad_region"),
        make_anomaly("a", "bad_amount"),
        make_anomaly("b", "bad_region"),
    ).select(*FINDING.names)

    detected_at = anomaly_store.append_new_anomalies(findings_df, store)
    anomaly_store.append_new_anomalies(findings_df, store)

    assert values(store.read().where("id <= 90"), "id", "anomaly_description") == [
        (5, None),
        (90, "by hand"),
    ]
    inserted_df = store.read().where("id > 90")
    assert values(inserted_df, "event_id", "anomaly_type", "detected_at") == [
        ("a", "bad_amount", detected_at),
        ("b", "bad_region", detected_at),
    ]
    assert len(set(values(inserted_df, "id"))) == 2


def test_republishing_a_day_does_not_duplicate_events(spark, tmp_path):
    events = [event(), event("2025-03-02"), event(None)]
    event_store.publish(make_events_df(*events), str(tmp_path))
    event_store.publish(make_events_df(*events[1:]), str(tmp_path))
    published_df = topic.read_published(spark, str(tmp_path))
    assert published_df.count() == published_df.distinct().count() == 3


def test_recompute_counts_late_events_and_rewrites_only_affected_partitions(table):
    metrics_table = table(layouts.METRICS)
    metrics_table.append(
        make_metrics_df(
            make_metric("10:00", 7),
            make_metric("10:00", 8),
            make_metric("10:01", 9),
            make_metric("2025-03-02", 10),
        )
    )
    unaffected_files = list_data_files(f"{metrics_table.path}/day={NEXT_DAY}")
    for _ in range(2):
        minute_table.recompute_windows(
            make_messages_df(
                message(event("10:00:10")), message(event("10:00:20"), "2025-03-03")
            ),
            metrics_table,
        )
    assert values(metrics_table.read(), "event_count") == [(2,), (9,), (10,)]
    assert unaffected_files < list_data_files(metrics_table.path)


def test_recompute_does_not_overwrite_windows_before_since(table):
    metrics_table = table(layouts.METRICS)
    metrics_table.append(
        make_metrics_df(make_metric("09:59", 70), make_metric("10:00", 80))
    )
    minute_table.recompute_windows(
        make_messages_df(message(event("09:59:59")), message(event("10:00"))),
        metrics_table,
        since=at("10:00"),
    )
    assert values(metrics_table.read(), "window_start", "event_count") == [
        (at("09:59"), 70),
        (at("10:00"), 1),
    ]


@pytest.mark.parametrize(
    "time", ["0001-01-01T00:00:00", "1969-12-31T23:59:00", "9999-12-31T12:00:00"]
)
def test_recompute_handles_extreme_timestamps(table, time):
    metrics_table = table(layouts.METRICS)
    for region in ("North", "South", "South"):
        minute_table.recompute_windows(
            make_messages_df(message(event(time, region=region))), metrics_table
        )
    assert values(metrics_table.read(), "window_start", "region") == [
        (at(time), "North"),
        (at(time), "South"),
    ]


def test_compacts_minute_table_in_place(table):
    metrics_table = table(layouts.METRICS)
    for batch_id in range(3):
        metrics_table.append_batch(
            make_metrics_df(
                make_metric("10:00", id=batch_id), make_metric(f"11:0{batch_id}")
            ),
            f"stream-{batch_id}",
            2,
        )
    minute_table.compact(metrics_table.read(), metrics_table)
    assert metrics_table.read().count() == 4
    assert len(list_data_files(metrics_table.path)) == 1

"""Contract tests shared by the Parquet and JDBC table implementations."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellmeter.sources import open_table
from cellmeter.sources.layouts import (
    ANOMALIES,
    DAILY_STATS,
    EVENTS,
    METRICS,
    SUBSCRIBER_STATES,
)
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    make_anomaly,
    make_anomalies_df,
    event,
    make_events_df,
    make_df,
    make_metric,
    make_metrics_df,
    stat,
    make_stats_df,
)
from tests.compare import assert_same, values
from tests.database import create_database


@pytest.fixture(params=["parquet", "jdbc"])
def new_table(request, spark, tmp_path):
    def create_table(layout):
        location = (
            create_database(layout)
            if request.param == "jdbc"
            else str(tmp_path / layout.name)
        )
        table = open_table(spark, location, layout)
        table.create()
        return table

    return create_table


def test_new_table_is_empty_with_expected_schema(new_table):
    table = new_table(METRICS)
    assert_same(table.read(), make_metrics_df())
    assert_same(table.read([DAY]), make_metrics_df())


def test_rows_round_trip_and_can_be_filtered_by_day(new_table):
    table = new_table(EVENTS)
    rows = [
        event("23:59:59.999999", region="", data_mb=0.1),
        event("2025-03-02", None),
        event(None, region="É "),
    ]
    table.append(make_events_df(*rows))
    assert_same(table.read(), make_events_df(*rows))
    assert_same(table.read([DAY]), make_events_df(rows[0]))
    assert_same(table.read([NEXT_DAY, None]), make_events_df(*rows[1:]))
    assert table.read([]).isEmpty()


def test_read_latest_returns_only_most_recent_days(new_table):
    table = new_table(EVENTS)
    assert table.read_latest(1).isEmpty()
    table.append(
        make_events_df(
            *map(event, ["2024-12-31", "2025-02-28", "2025-03-02", "23:59", None])
        )
    )
    assert values(table.read_latest(2), "timestamp") == [
        (at("23:59"),),
        (at("2025-03-02"),),
    ]


def test_partition_overwrite_preserves_other_partitions(new_table):
    table = new_table(DAILY_STATS)
    table.append(
        make_stats_df(
            stat("sms", "old"), stat("call", "old"), stat("sms", "old", date=NEXT_DAY)
        )
    )
    for _ in range(2):
        table.replace_parts(make_stats_df(stat("sms", "new")))
    assert values(table.read(), "date", "region") == [(DAY, "new"), (NEXT_DAY, "old")]


def test_null_timestamps_form_separate_partition(new_table):
    table = new_table(EVENTS)
    table.append(
        make_events_df(
            event(None, region="old"),
            event("00:00", region="old"),
            event("2025-03-02", region="kept"),
        )
    )
    table.replace_parts(
        make_events_df(event(None, region="new"), event("23:59", region="new"))
    )
    assert values(table.read(), "region") == [("kept",), ("new",), ("new",)]


def test_partition_overwrite_rejects_unpartitioned_table(new_table):
    with pytest.raises(ValueError, match="not divided"):
        new_table(ANOMALIES).replace_parts(make_anomalies_df(make_anomaly("a")))


def test_failed_write_leaves_table_unchanged(new_table):
    table = new_table(DAILY_STATS)
    table.append(make_stats_df(stat("sms", "old")))
    failing_expr = F.when(
        F.col("event_type") == "call", F.raise_error("lost")
    ).otherwise("new")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.replace_parts(
            make_stats_df(stat("sms", "new"), stat("call", "new"))
            .repartition(2)
            .withColumn("region", failing_expr)
        )
    assert values(table.read(), "region") == [("old",)]


def test_upsert_replaces_all_rows_with_matching_key_and_preserves_others(new_table):
    table = new_table(METRICS)
    table.append(
        make_metrics_df(
            make_metric("10:00", 1, region=None),
            make_metric("10:00", 2, region=None),
            make_metric("10:00", 3),
        )
    )
    unmatched_rows = table.read().where("event_count = 3").toArrow()
    for _ in range(2):
        table.upsert(
            make_metrics_df(
                make_metric("10:00", 10, region=None), make_metric("2025-03-02", 20)
            )
        )
    assert values(table.read(), "event_count") == [(3,), (10,), (20,)]
    assert_same(table.read().where("event_count = 3"), unmatched_rows)


def test_read_span_includes_start_and_excludes_end(new_table):
    table = new_table(EVENTS)
    table.append(make_events_df(*map(event, ["09:59", "10:00", "2025-03-02", None])))
    assert values(table.read_span(at("10:00"), NEXT_DAY), "timestamp") == [
        (at("10:00"),)
    ]
    assert table.read_span().count() == 3


def test_delete_removes_matching_keys_even_if_partition_becomes_empty(new_table):
    table = new_table(EVENTS)
    rows = [event(), event(), event("2025-03-02"), event(None)]
    table.delete(make_events_df(*rows))
    table.append(make_events_df(*rows))
    for _ in range(2):
        table.delete(make_events_df(*rows[1:]))
    assert_same(table.read(), make_events_df(rows[0]))


def test_upsert_supports_table_without_time_column(new_table):
    table = new_table(SUBSCRIBER_STATES)
    table.upsert(
        make_df(
            SUBSCRIBER_STATES.schema,
            ({"msisdn": f"{n}", "events": 1} for n in range(50)),
        )
    )
    table.upsert(make_df(SUBSCRIBER_STATES.schema, [{"msisdn": "7", "events": 2}]))
    assert dict(values(table.read(), "msisdn", "events")) == {
        f"{n}": 1 for n in range(50)
    } | {"7": 2}


def test_insert_missing_does_not_update_existing_rows(new_table):
    table = new_table(EVENTS)
    table.insert_missing(make_events_df(event(event_id="a", region="first")))
    table.insert_missing(
        make_events_df(
            event("2025-03-02", event_id="a"), event(event_id="A", region="second")
        )
    )
    assert values(table.read(), "event_id", "region") == [
        ("A", "second"),
        ("a", "first"),
    ]


@pytest.mark.parametrize(
    ("layout", "row"),
    [(METRICS, make_metric(region=None)), (ANOMALIES, make_anomaly("a"))],
)
def test_append_batch_is_idempotent_per_batch_name(new_table, layout, row):
    table = new_table(layout)
    for batch_name in ("one-0", "one-0", "other-0", "one-0"):
        table.append_batch(make_df(layout.schema, [row]), batch_name, 1)
    assert table.read().count() == 2

"""Tests for physical plan structure and for query results that have no reference SQL."""

import json
import re

import pytest
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators import alerts, decoding, usage
from cellmeter.operators.events import repeated_usage
from cellmeter.plans import sql
from cellmeter.plans.catalog import QUERIES
from cellmeter.plans.folders import read, topic_messages
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.sources.layouts import ANOMALIES, EVENTS
from tests.builders import at, list_data_files, event, make_events_df, write_table
from tests.compare import (
    assert_same,
    get_physical_plan,
    collect_records,
    run_sql,
    values,
)


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        (
            "event_search",
            [
                "GreaterThanOrEqual(timestamp",
                "LessThan(timestamp",
                "In(event_type",
                "In(region",
            ],
        ),
        (
            "metrics_for_day",
            ["GreaterThanOrEqual(window_start", "LessThan(window_start"],
        ),
        ("daily_report", ["EqualTo(date"]),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, name, filters):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", get_physical_plan(QUERIES[name](spark, data_dir))
    )
    assert all(condition in pushed_filters for condition in filters)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("mask_subscriber", 0),
        ("minute_metrics", 1),
        ("daily_stats_preview", 2),
        ("subscriber_profile", 2),
        ("data_availability", 3),
    ],
)
def test_plan_has_single_column_pruned_scan_and_expected_shuffle_count(
    spark, data_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "created_at" not in read_schema and "processed_at" not in read_schema
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_messages_are_parsed_once_without_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        decoding.decode_timestamped_events(topic_messages(spark, data_dir)).where(
            "region = 'North'"
        )
    )
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "operator", [usage.recharge_cycles, alerts.region_hops, repeated_usage]
)
def test_hot_msisdn_is_spread_across_partitions(configure, operator):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    step = 0 if operator is repeated_usage else 1
    events_df = make_events_df(
        *(
            event(at("00:00", minutes=n * step), "balance_recharge", region=f"{n % 2}")
            for n in range(20_000)
        )
    )
    partition_sizes = [
        size
        for (size,) in values(
            operator(events_df).groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) > 19_990
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_daily_stats_from_events_average_over_minutes_not_events(spark, tmp_path):
    calls = [
        ("10:00:01", 60, "North"),
        ("10:00:59", 120, "North"),
        ("10:01", 540, "North"),
        ("10:00", 1080, "South"),
    ]
    write_table(
        tmp_path,
        EVENTS,
        [
            event(time, "call", duration_seconds=duration, region=region)
            for time, duration, region in calls
        ],
    )
    stats_df = QUERIES["daily_stats_from_events"](spark, str(tmp_path))
    assert values(
        stats_df,
        "event_type",
        "region",
        "total_events",
        "total_duration_hours",
        "avg_duration_seconds",
    ) == [
        ("call", "ALL", 4, 0.5, 600.0),
        ("call", "North", 3, 0.2, 360.0),
        ("call", "South", 1, 0.3, 1080.0),
        ("most_active", "North", 3, 0.2, 360.0),
    ]


def test_published_messages_decode_to_stored_events(spark, data_dir):
    published_df = QUERIES["publish_events_json"](spark, data_dir)
    assert_same(
        published_df.select(*EVENT_FIELDS),
        read(spark, data_dir, EVENTS).select(*EVENT_FIELDS),
    )
    assert all(
        json.loads(row["value"])["timestamp"] == row["timestamp_text"]
        for row in collect_records(published_df)
    )


def test_stream_dedup_keeps_one_intact_record_per_event_id(spark, data_dir):
    events_df = (
        decoding.decode_timestamped_events(topic_messages(spark, data_dir))
        .where("event_id is not null")
        .select(*EVENT_FIELDS)
    )
    deduplicated_df = QUERIES["stream_dedup_events"](spark, data_dir)
    assert_same(
        deduplicated_df.select("event_id"), events_df.select("event_id").distinct()
    )
    assert deduplicated_df.exceptAll(events_df).isEmpty()


def test_approx_active_subscribers_are_within_tolerance_for_closed_windows(
    spark, data_dir
):
    events_df = decoding.decode_timestamped_events(topic_messages(spark, data_dir))
    hourly_groups = events_df.groupBy(
        clock.floor_time("timestamp", clock.HOUR).alias("hour_start"), "region"
    )
    is_closed = (
        clock.add_seconds("hour_start", 62 * clock.MINUTE)
        <= events_df.agg(F.max("timestamp")).scalar()
    )
    exact_df = hourly_groups.agg(
        F.count("*").alias("events"), F.count_distinct("msisdn").alias("subscribers")
    ).where(is_closed)
    assert values(QUERIES["stream_approx_active_subscribers"](spark, data_dir)) == [
        (*row, pytest.approx(subscribers, rel=0.05))
        for *row, subscribers in values(exact_df)
    ]


def test_anomaly_load_stores_all_violations_and_is_idempotent(
    spark, data_dir, tmp_path
):
    violation_count = sum(
        run_sql(sql.load_statement("event_conformance"), data_dir)[
            "violations"
        ].to_pylist()
    )
    inserted_counts = [
        QUERIES["anomaly_store_load"](spark, data_dir, out_dir=str(tmp_path)).count()
        for _ in range(2)
    ]
    assert inserted_counts == [violation_count, 0]


def test_top_one_percent_of_days_is_appended_to_anomalies_and_has_high_fraud_lift(
    spark, data_dir, tmp_path
):
    scored_days_df = QUERIES["unusual_subscriber_days"](
        spark, data_dir, out_dir=str(tmp_path)
    )
    ranked = sorted(
        collect_records(scored_days_df),
        key=lambda day: (-day["score"], day["date"], day["msisdn"]),
    )
    top_n = -(-len(ranked) // 100)
    assert [day["unusual"] for day in ranked] == [True] * top_n + [False] * (
        len(ranked) - top_n
    )
    assert sum(day["is_fraud"] for day in ranked[:top_n]) >= 0.05 * sum(
        day["is_fraud"] for day in ranked
    )

    anomalies_df = read(spark, str(tmp_path), ANOMALIES)
    assert_same(
        anomalies_df.where("not anomaly_type <=> 'unusual_day'"),
        read(spark, data_dir, ANOMALIES),
    )
    inserted_ids = values(
        anomalies_df.where("anomaly_type = 'unusual_day'"), "event_id"
    )
    assert inserted_ids == sorted((day["case_event_id"],) for day in ranked[:top_n])


def test_pipeline_rerun_leaves_data_files_unchanged(spark, data_dir, tmp_path):
    QUERIES["topic_to_daily_stats"](spark, data_dir, out_dir=str(tmp_path))
    files_before = list_data_files(tmp_path)
    QUERIES["topic_to_daily_stats"](spark, data_dir, out_dir=str(tmp_path))
    assert list_data_files(tmp_path) == files_before

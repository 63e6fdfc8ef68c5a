import json

import pytest
from py4j.protocol import Py4JJavaError

from cellmeter.jobs.store_setup import initialise_store
from cellmeter.plans.raw_events import anomaly_impact
from cellmeter.sources import table_in
from cellmeter.sources.layouts import (
    ANOMALIES,
    DAILY_STATS,
    EVENTS,
    METRICS,
    REJECTED_ROWS,
)
from tests.builders import (
    DAY,
    make_anomaly,
    event,
    make_events_df,
    make_metric,
    make_metrics_df,
    stat,
    make_stats_df,
    write_table,
)
from tests.compare import assert_same, values
from tests.database import create_database

DUPLICATE_METRICS = [make_metric(), make_metric()]


@pytest.fixture
def source(tmp_path) -> str:
    source_dir = tmp_path / "old"
    write_table(
        source_dir,
        EVENTS,
        [
            event(event_id="a", region="é" * 100),
            event(None, event_id="b", region="é" * 101),
        ],
    )
    write_table(source_dir, METRICS, DUPLICATE_METRICS)
    write_table(
        source_dir,
        DAILY_STATS,
        [stat("sms", region) for region in ("North", "North", None, None)],
    )
    write_table(
        source_dir,
        ANOMALIES,
        [make_anomaly("a"), make_anomaly("a"), make_anomaly("unknown")],
    )
    return str(source_dir)


@pytest.mark.parametrize("in_database", [False, True])
def test_rows_are_loaded_or_rejected_once_and_store_is_queryable(
    spark, configure, source, tmp_path, in_database
):
    target = create_database() if in_database else str(tmp_path / "new")
    for _ in range(2):
        assert values(
            initialise_store(spark, source, target, {"anomalies": "cases"})
        ) == [
            ("cases", None, "loaded", 3),
            ("daily_stats", DAY, "duplicate_key", 1),
            ("daily_stats", DAY, "loaded", 3),
            ("events", None, "too_long", 1),
            ("events", DAY, "loaded", 1),
            ("real_time_metrics", DAY, "loaded", 2),
        ]
    assert_same(
        table_in(spark, target, METRICS).read(), make_metrics_df(*DUPLICATE_METRICS)
    )
    rejected_by_table = dict(
        values(table_in(spark, target, REJECTED_ROWS).read(), "table_name", "content")
    )
    assert json.loads(rejected_by_table["events"])["region"] == "é" * 101

    configure(
        {
            "spark.cellmeter.table.subscriber_events": "events",
            "spark.cellmeter.table.anomalies": "cases",
        }
    )
    assert "é" * 100 in {
        region for (region,) in values(anomaly_impact(spark, target), "region")
    }


def test_new_database_enforces_unique_keys_and_continues_id_sequence(spark, source):
    target = create_database()
    initialise_store(spark, source, target)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table_in(spark, target, EVENTS, name="events").append(
            make_events_df(event(event_id="a"))
        )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table_in(spark, target, DAILY_STATS).append(make_stats_df(stat("sms", "North")))
    metrics_table = table_in(spark, target, METRICS)
    metrics_table.append(make_metrics_df(make_metric()))
    assert values(metrics_table.read(), "id")[-1] == (DUPLICATE_METRICS[-1]["id"] + 1,)


@pytest.mark.parametrize("names", [{"anomalies": "events"}, {"unknown": "table"}])
def test_rejects_conflicting_or_unknown_table_names(spark, source, tmp_path, names):
    with pytest.raises(ValueError, match="name of its own"):
        initialise_store(spark, source, str(tmp_path / "new"), names)

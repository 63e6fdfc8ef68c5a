import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellmeter.jobs.daily_run import run_day
from cellmeter.sources import JdbcTable
from cellmeter.sources.layouts import DAILY_STATS, METRICS
from tests.builders import DAY, at, make_metric, make_metrics_df, stat, make_stats_df
from tests.compare import get_physical_plan, values
from tests.database import create_database, list_tables


def test_missing_table_is_created_with_given_name_and_generated_ids(spark):
    url = create_database()
    table = JdbcTable(spark, url, DAILY_STATS, {"dbtable": "days"})
    table.replace_parts(make_stats_df(stat("sms", "North"), stat(None, None)))
    assert values(table.read(), "id") == [(1,), (2,)]
    assert list_tables(url) == {"days"}


def test_table_options_override_session_defaults(spark, configure):
    configure({"spark.cellmeter.jdbc.dbtable": "shared"})
    url = create_database()
    JdbcTable(spark, url, DAILY_STATS).create()
    JdbcTable(spark, url, DAILY_STATS, {"dbtable": "own"}).create()
    assert list_tables(url) == {"shared", "own"}


def test_failed_insert_rolls_back_partition_delete(spark):
    url = create_database(DAILY_STATS, constraint='CHECK ("total_events" < 100)')
    table = JdbcTable(spark, url, DAILY_STATS)
    table.append(make_stats_df(stat("sms", "old")))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.replace_parts(make_stats_df(stat("sms", "new", 100)))
    assert values(table.read(), "region") == [("old",)]
    assert list_tables(url) == {"daily_stats"}


def test_failed_batch_is_not_marked_committed(spark):
    table = JdbcTable(
        spark,
        create_database(METRICS, constraint='CHECK ("event_count" < 100)'),
        METRICS,
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.append_batch(make_metrics_df(make_metric(event_count=100)), "stream-0", 1)
    table.append_batch(make_metrics_df(make_metric(event_count=1)), "stream-0", 1)
    assert values(table.read(), "event_count") == [(1,)]


def test_read_by_day_pushes_down_filter_and_uses_multiple_partitions(spark):
    table = JdbcTable(spark, create_database(METRICS), METRICS, {"numPartitions": "4"})
    table.append(
        make_metrics_df(*(make_metric(at("00:00", hours=hour)) for hour in range(48)))
    )
    day_df = table.read([DAY])
    assert "*GreaterThanOrEqual(window_start" in get_physical_plan(day_df)
    assert values(day_df.groupBy(F.spark_partition_id()).count(), "count") == [(6,)] * 4


def test_oversized_row_is_quarantined_once_and_included_in_reads_and_totals(spark):
    url = create_database(METRICS)
    long_name = "far away " * 100
    table = JdbcTable(spark, url, METRICS)
    for _ in range(2):
        table.append_batch(
            make_metrics_df(make_metric(region=None), make_metric(region=long_name)),
            "stream-0",
            2,
        )
    assert values(table.read(), "region") == [(None,), (long_name,)]
    assert values(spark.read.jdbc(url, "real_time_metrics_rejects"), "region") == [
        (long_name,)
    ]

    table.upsert(make_metrics_df(make_metric(event_count=4, region=long_name)))
    stats_table = JdbcTable(spark, url, DAILY_STATS)
    assert (
        run_day(table, stats_table, DAY)
        == run_day(table, stats_table, DAY)
        == (DAY, "ok", 2, 4, 2, 2)
    )
    assert values(spark.read.jdbc(url, "daily_stats"), "region", "total_events") == [
        (None, 1),
        ("ALL", 5),
    ]


@pytest.mark.parametrize(
    ("database", "timeout"), [("postgresql", "600"), ("mysql", "600000")]
)
def test_default_socket_timeout_applies_unless_overridden(
    spark, monkeypatch, database, timeout
):
    captured_options = []
    monkeypatch.setattr(
        "cellmeter.sources.jdbc.Database",
        lambda spark, url, options: captured_options.append(options),
    )
    JdbcTable(spark, f"jdbc:{database}://host/usage", METRICS)
    JdbcTable(spark, f"jdbc:{database}://host/usage", METRICS, {"socketTimeout": "5"})
    assert [options["socketTimeout"] for options in captured_options] == [timeout, "5"]


def test_tasks_that_commit_twice_do_not_duplicate_rows(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice_on_first_call(writer, url, table, mode, options):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, options)
        original_jdbc(writer, url, table, "append", options)

    table = JdbcTable(spark, create_database(METRICS), METRICS)
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_on_first_call)
    table.append(make_metrics_df(make_metric()))
    assert table.read().count() == 1


def test_connection_failure_is_not_treated_as_missing_table(spark):
    with pytest.raises(Py4JJavaError, match="DriverManager.getConnection"):
        JdbcTable(spark, "jdbc:derby:memory:absent", METRICS).create()

import pytest

from cellmeter import cli
from cellmeter.cli import batch, live
from cellmeter.operators import daily
from cellmeter.plans import sql
from cellmeter.schemas import DAILY_STAT
from cellmeter.sources import open_table
from cellmeter.sources.layouts import DAILY_STATS, METRICS
from tests.compare import assert_same, run_sql
from tests.database import create_database

# Maps each command to its source table and any arguments other than source, target and checkpoint.
COMMANDS = {
    "live-metrics": ("topic_messages", "--distinct --wait 60 --preview"),
    "live-audience": ("topic_messages", "--start 2025-03-31"),
    "live-daily-totals": ("real_time_metrics", ""),
    "live-events": ("topic_messages", "--source-option maxFilesPerTrigger=1"),
    "live-routing": ("topic_messages", "--quarantine {out}/quarantine"),
    "live-sessions": ("topic_messages", "--from-topic --gap 600"),
    "live-subscribers": ("subscriber_events", ""),
    "live-spikes": ("subscriber_events", "--deviations 2.5"),
    "live-bursts": ("subscriber_events", "--min-events 4"),
    "live-hops": (
        "subscriber_events",
        "--within 600 --regions {data}/region_weights.parquet",
    ),
    "live-fraud": (
        "topic_messages",
        "--from-topic --cutoff 2025-03-29 "
        "--history {data}/subscriber_events.parquet --anomalies {data}/anomalies.parquet",
    ),
    "daily-stats": ("real_time_metrics", "--date 2025-03-29"),
    "daily-run": ("real_time_metrics", "--date 2025-03-29 --retries 0"),
    "backfill": ("real_time_metrics", ""),
    "catch-up": ("real_time_metrics", ""),
    "repair-metrics": ("topic_messages", "--since 2025-03-29"),
    "compact-metrics": ("real_time_metrics", "--date 2025-03-28 --date 2025-03-29"),
    "load-events": ("topic_messages", "--quarantine {out}/quarantine"),
    "archive-events": ("subscriber_events", "--date 2025-03-29"),
    "copy-table": ("daily_stats", "--table daily_stats --date 2025-03-29"),
    "publish-events": ("subscriber_events", "--date 2025-03-29"),
    "sketch-audience": ("subscriber_events", "--date 2025-03-29"),
    "check-events": ("subscriber_events", "--regions {data}/region_weights.parquet"),
    "check-usage": ("subscriber_events", "--share 0.02"),
    "load-warehouse": ("subscriber_events", "--date 2025-03-29"),
}


@pytest.fixture
def run(data_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output directories."""
    return lambda command_line: cli.main(
        [arg.format(data=data_dir, out=tmp_path) for arg in command_line.split()]
    )


def test_all_commands_are_covered():
    names = {command.name for command in (*live.COMMANDS, *batch.COMMANDS)}
    assert names == {*COMMANDS, "setup-store", "expire-events"}


def test_new_store_supports_queries_with_custom_table_names_and_event_expiry(
    spark, run, tmp_path
):
    assert (
        run("setup-store --source {data} --target {out} --target-name anomalies=cases")
        == 0
    )
    table_name_args = (
        "--table-name subscriber_events=events --table-name anomalies=cases"
    )
    assert run(f"query anomaly_impact --data {{out}} {table_name_args}") == 0
    initial_count = spark.read.parquet(f"{tmp_path}/events.parquet").count()
    table_path_args = "--source {out}/events.parquet --anomalies {out}/cases.parquet --target {out}/totals"
    assert (
        run(
            f"expire-events {table_path_args} --journal {{out}}/journal --before 2025-02-10"
        )
        == 0
    )
    (expired_count,) = (
        spark.read.parquet(f"{tmp_path}/totals").groupBy().sum("events").first()
    )
    assert (
        0
        < expired_count
        == initial_count - spark.read.parquet(f"{tmp_path}/events.parquet").count()
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_job_writes_its_target(run, tmp_path, name):
    source, extra_args = COMMANDS[name]
    stream_args = (
        "--checkpoint {out}/checkpoint --once" if name.startswith("live") else ""
    )
    assert (
        run(
            f"{name} --source {{data}}/{source}.parquet --target {{out}}/target {stream_args} {extra_args}"
        )
        == 0
    )
    assert list((tmp_path / "target").rglob("part-*"))


def test_pipeline_runs_end_to_end_against_database(
    spark, run, data_dir, tmp_path, capsys
):
    url = create_database(METRICS, DAILY_STATS)
    # Dummy password used only for this test.
    (tmp_path / "login").write_text("--option=user=app\n--option=password=made-up\n")
    stream_args = (
        "--source {data}/topic_messages.parquet --checkpoint {out}/checkpoint --once"
    )
    assert run(f"live-metrics {stream_args} --target {url} @{{out}}/login") == 0
    assert (
        run(
            f"daily-run --date 2025-03-30 --source {url} --target {url} --retries 0 @{{out}}/login"
        )
        == 0
    )
    assert run(f"catch-up --source {url} --target {url} @{{out}}/login") == 0

    metrics_df = open_table(spark, url, METRICS).read()
    assert not spark.read.jdbc(url, "real_time_metrics_rejects").isEmpty()
    assert_same(
        metrics_df.drop("id", "processed_at"),
        run_sql(sql.load_statement("stream_minute_metrics"), data_dir),
    )
    assert_same(
        open_table(spark, url, DAILY_STATS).read().select(*DAILY_STAT.names),
        daily.daily_stats(metrics_df),
    )
    assert run(f"query daily_report --data {url} --date 2025-03-30") == 0
    assert "most_active" in capsys.readouterr().out


def test_date_without_metrics_fails_only_scheduled_run(run):
    args = "--date 1999-01-01 --source {data}/real_time_metrics.parquet --target {out}/days"
    assert (run(f"daily-stats {args}"), run(f"daily-run {args}")) == (0, 1)


@pytest.mark.parametrize(
    "wrong", ["", "--date 2025-02-30", "--date 2025-03-01 --option user"]
)
def test_rejects_invalid_arguments(run, wrong):
    with pytest.raises(SystemExit, match="2"):
        run(f"daily-stats --source a --target b {wrong}")


def test_query_accepts_parameters_and_writes_output(spark, run, tmp_path):
    assert (
        run("query top_regions_by_traffic --data {data} --k 2 --output {out}/top") == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2


def test_query_help_shows_description_and_parameters(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query event_search --help")
    help_text = capsys.readouterr().out
    assert "The stored events" in help_text and "--event-types" in help_text
